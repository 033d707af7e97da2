"""Preparing text for language-model training.

Each module holds one operator over a table of documents (or web pages): it
takes DataFrames, names its columns through arguments, and returns a
DataFrame. ``jobs`` applies them to whole tables with production settings.
"""
