"""Operators that prepare a text corpus for training language models.

Each operator takes documents with `doc_id` and `text` columns and reads only the columns named in
its docstring, so extra input columns cannot collide with its own. See README.md in this directory.
"""
