"""Operators that prepare large text corpora for language-model training.

Each module holds one operator and the job ``(spark, tables_dir)`` that applies it
to the ``documents`` table of a folder.  Nothing outside this package imports it.
"""
