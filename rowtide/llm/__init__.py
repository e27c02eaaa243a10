"""Text corpus preprocessing for language model training.

The operators identify languages, score quality, detect licenses, deduplicate and decontaminate
text, mix sources, and write token and web archives. Unless documented otherwise, each operator
reads ``doc_id`` and ``text`` and ignores all other columns, regardless of their names.

This package additionally requires regex, tokenizers, xxhash and zstandard.
"""
