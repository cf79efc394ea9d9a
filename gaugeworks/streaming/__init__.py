"""Structured Streaming jobs. All resume from their checkpoints without losing or duplicating rows."""
