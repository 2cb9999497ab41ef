"""Operators that prepare text for language-model training.

Each module holds one operator over a DataFrame of documents (or vectors); ``jobs``
applies them to the tables of an input folder. Nothing else in the library imports this
subpackage.
"""
