"""Readers and writers for raw tables, CSV, JSON Lines, TSV and output tables."""
