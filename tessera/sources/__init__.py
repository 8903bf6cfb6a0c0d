"""Readers and parsers that turn raw text tables into typed DataFrames."""

from tessera.sources.tables import read_table

__all__ = ["read_table"]
