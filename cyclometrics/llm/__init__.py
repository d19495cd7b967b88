"""Preparation of text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and, where
the operator applies to a whole stored table, a ready-to-run job
``(spark, data_folder) -> DataFrame``.
"""
