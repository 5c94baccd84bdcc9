"""Readers for landed raw tables and writers for derived tables."""
