"""Operators that turn a table of documents into training data for language models.

Each operator takes DataFrames and the names of the columns to use. Added columns overwrite input
columns of the same name; all other input columns pass through, regardless of their names.
"""
