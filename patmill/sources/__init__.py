"""Readers for patent records, lookups, raw XML exports and dimensions."""
