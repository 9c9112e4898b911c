"""Operators that prepare text corpora for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text`` and
any further columns); :mod:`basketry.llm.jobs` applies them to stored tables.
"""
