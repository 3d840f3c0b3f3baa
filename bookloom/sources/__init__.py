"""Readers for the stored tables and the object store layout."""

from bookloom.sources.tables import read_table

__all__ = ["read_table"]
