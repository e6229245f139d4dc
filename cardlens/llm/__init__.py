"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Operators read only their documented columns.
Those that filter or rewrite documents preserve all input columns, regardless of their names.
"""
