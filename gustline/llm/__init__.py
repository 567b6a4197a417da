"""Operators that turn a large text corpus into training data.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables under a root folder.  Nothing outside this subpackage imports it.
"""
