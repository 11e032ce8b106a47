"""Operators that turn a document corpus into training data.

Each module holds one operator; :mod:`rollcall.llm.queries` applies them to the
tables of a folder.  Nothing else in the library imports this subpackage.
"""
