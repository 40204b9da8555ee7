"""Operators for preparing text, chats and vectors as language-model training data.

Each module holds one operator that takes DataFrames and returns one; the
functions in ``queries`` apply them to a folder of tables with production
parameters.  Nothing outside this subpackage depends on it.
"""
