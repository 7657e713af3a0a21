"""Preparing text corpora: deduplication, quality, language, personal data, tokens and packing.

Each module holds one operator. It takes a DataFrame with an id column (a
whole number) and a text column, reads whole texts and leaves every other
column alone. ``jobs`` applies the operators to a folder of tables.
"""
