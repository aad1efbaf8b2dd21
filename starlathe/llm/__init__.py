"""Preparation of text corpora for language-model training: language, copies, leaks, personal data, packing.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any
other columns) and the job that runs it over a data folder.
"""
