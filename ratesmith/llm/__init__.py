"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them.

Operators that annotate a table preserve all its rows and columns. An output column overwrites an input column of the
same name; no other column names are reserved.
"""
