"""Readers and writers for tables, file directories, CSV, signal archives, audio and images."""
