"""Operators that prepare web text for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``)
or pages: pseudonyms for personal data, main-text extraction, line and
near-duplicate removal, license detection, tokenisation, quality scoring and
benchmark decontamination. ``queries`` applies them to the stored tables.
"""
