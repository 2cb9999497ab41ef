"""Readers for the input tables and raw export files."""
