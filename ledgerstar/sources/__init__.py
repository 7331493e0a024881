"""Readers and load jobs for the star tables."""

from ledgerstar.sources.tables import StarTables, read_table, star_tables

__all__ = ["StarTables", "read_table", "star_tables"]
