"""Readers: named tables in a folder, genome files, hit files, listings, labels."""

from annospark.sources.tables import read_table

__all__ = ["read_table"]
