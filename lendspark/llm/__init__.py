"""Operators that prepare text corpora for training language models.

Each module holds one operator and works on any DataFrame that has an id and a
text column; ``jobs`` applies the operators to a folder of tables. Nothing else
in the library depends on this subpackage.
"""
