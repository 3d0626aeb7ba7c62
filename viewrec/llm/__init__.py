"""Operators that prepare web documents as training data for language models.

Each module holds one operator; ``jobs`` applies them to stored tables with
production settings.  Nothing else in the library imports this subpackage.
"""
