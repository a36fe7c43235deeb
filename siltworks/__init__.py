"""Siltworks: Spark jobs that load raw CSV extracts and JSON API responses into validated tables."""

__version__ = "0.1.0"
