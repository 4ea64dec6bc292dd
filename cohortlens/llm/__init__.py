"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or test items;
``queries`` applies them to a folder of tables.
"""
