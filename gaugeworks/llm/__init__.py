"""Text preprocessing for language-model training: filtering, deduplication, scans, chat formatting and packing.

Nothing else in the library depends on this package. Documents are DataFrames with ``doc_id`` and ``text`` columns.
"""
