"""Prepare a text corpus for training language models: extract, filter, deduplicate, tokenize.

Documents are rows with an integer `doc_id` and a `text`. Invalid UTF-8 bytes are decoded as U+FFFD.
Nothing else in the library depends on this package.
"""
