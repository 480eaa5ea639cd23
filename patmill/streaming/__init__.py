"""Continuous imports: export files are picked up as they land in a folder."""
