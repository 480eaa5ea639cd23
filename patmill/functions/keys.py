"""Key comparison rules of the lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source order of a record: export file, family in the file, patent in the family.
POSITION = ["file_idx", "family_pos", "patent_pos"]


def fold_key(c: Column | str) -> Column:
    """Lookup keys compare ignoring letter case and trailing spaces."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))
