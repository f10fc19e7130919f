"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a `DataFrame -> DataFrame` interface;
`jobs` applies them to whole tables.  Nothing outside this subpackage imports it.
"""
