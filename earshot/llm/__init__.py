"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only the columns listed in its docstring and returns only its own output columns,
so extra input columns are ignored and cannot cause name collisions.
"""
