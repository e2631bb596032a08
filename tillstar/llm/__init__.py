"""Preparing text corpora for language-model training: filtering, deduplication, mixing, encoding.

Each module holds one operator with a general interface, and a function taking
``(spark, data_dir)`` that applies it to the tables of a corpus folder.
"""
