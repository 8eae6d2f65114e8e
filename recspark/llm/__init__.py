"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame-to-DataFrame functions; ``jobs``
applies them to the tables of a data folder.
"""
