"""Operators that turn raw crawls and documents into language-model training data.

Each module holds one operator with a general interface (a DataFrame and
column names in, a DataFrame out) and the job that applies it to the tables
in a folder. Nothing outside this subpackage imports it.
"""
