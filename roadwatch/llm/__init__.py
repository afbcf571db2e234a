"""Operators that prepare text for training language models.

Each module holds one operator: a function from a DataFrame to a DataFrame.
``queries`` applies them to whole tables of a folder.
"""
