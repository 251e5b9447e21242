"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this subpackage. Its operators share two conventions: input
columns are specified by parameters, and an output column overwrites any input column with the same
name. Other input columns never cause conflicts, regardless of their names.
"""
