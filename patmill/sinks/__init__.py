"""Writers for the target tables and the audit files."""
