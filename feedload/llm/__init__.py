"""Corpus preparation for language-model training: scoring, filtering, de-duplication, formatting and encoding.

Each module holds one operator that works on any DataFrame with a text
column; ``queries`` applies them to the tables of one folder.
"""
