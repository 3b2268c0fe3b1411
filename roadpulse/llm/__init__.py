"""Preparing text corpora for language-model training, at cluster scale.

Each module holds one operator on a table of documents or web pages;
``queries`` applies them with production settings to a folder of tables.
"""
