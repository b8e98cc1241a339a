"""Preparation of text, pages and vectors for training language models.

Each operator takes DataFrames and returns DataFrames (or gives a column
function); ``queries`` applies them to the standard tables.
"""
