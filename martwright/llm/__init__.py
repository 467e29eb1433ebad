"""Preparation of text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames: quality rules, near
duplicates of texts and vectors, repeated passages, language identification, private data,
source mixing, packing, URL rules, chat formatting, piece encoding, token alignment and collocations. Functions that take ``(spark, sf_dir)`` apply an
operator with its production parameters to the tables in a folder.
"""
