"""Corpus preprocessing for language model training.

Operators take documents with ``doc_id`` and ``text`` and ignore any columns they don't reference, so extra columns
cannot cause name collisions. Null text is treated as empty, and invalid UTF-8 is decoded with replacement characters.
Empty input produces empty output. Text is never truncated: each document is processed in full by a single task, with
time and memory proportional to its length.
"""
