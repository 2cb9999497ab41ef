"""Reusable relational operators over event DataFrames."""
