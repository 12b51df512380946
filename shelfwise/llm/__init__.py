"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator over tables of documents (``doc_id``, ``text``,
``lang``, ``source``) or chat messages; ``queries`` applies them to stored tables.
"""
