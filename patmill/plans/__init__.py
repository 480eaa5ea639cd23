"""Whole jobs composed from the operators; each registered query is one function here."""
