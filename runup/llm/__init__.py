"""Operators that prepare text, chats, pages and vectors for training language models.

Nothing else in the library imports this subpackage.
"""
