"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator over a table of documents or pages; `queries`
binds the operators to stored tables. Nothing else in the library imports
this subpackage.
"""
