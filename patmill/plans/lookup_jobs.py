"""Jobs over the lookups and the loaded target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patmill.operators import lookups as lk
from patmill.operators import numbering
from patmill.sources.dimension import JOURNAL_COLUMNS, file_dimension
from patmill.sources.tables import LOOKUP_TABLES, read_table

# Known-bad publication IDs in loaded patents and their corrections.
PUBLICATION_ID_FIXES = {1179: 6660}


def load_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, distinct rows kept and key conflicts of each lookup."""
    return lk.load_lookups({n: read_table(spark, root, n) for n in LOOKUP_TABLES})


def dedupe_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The journal key lookup with identical repeated rows removed."""
    return lk.dedupe_lookup(read_table(spark, root, "journal_keys"))


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Folded keys held by more than one distinct row in the keyed lookups."""
    names = ["language_codes", "kind_code_map", "thesaurus_codes"]
    return lk.check_unique_key({n: read_table(spark, root, n) for n in names})


def max_label(spark: SparkSession, root: str) -> DataFrame:
    """Number of the highest existing ``PB`` label."""
    return numbering.max_label(read_table(spark, root, "loaded_patents"))


def next_author_id(spark: SparkSession, root: str) -> DataFrame:
    """First author ID a new run may assign."""
    return numbering.next_author_id(read_table(spark, root, "loaded_authors"))


def remap_ids(spark: SparkSession, root: str, mapping: dict[int, int] | None = None) -> DataFrame:
    """Loaded patents with known-bad publication IDs replaced."""
    fixes = mapping if mapping is not None else PUBLICATION_ID_FIXES
    pid = F.col("publication_id")
    expr = pid
    for bad, good in fixes.items():
        expr = F.when(pid == bad, F.lit(good).cast("long")).otherwise(expr)
    return read_table(spark, root, "loaded_patents").select("label", expr.alias("publication_id"))


def journal_dimension(spark: SparkSession, root: str, columns=None, where: str | None = None) -> DataFrame:
    """The journal dimension with a column list and an optional row filter.

    Reads the catalog table of ``root``; ``patmill.sources.dimension.jdbc_dimension``
    sends the same request to a database.
    """
    return file_dimension(read_table(spark, root, "journal_catalog"), columns or JOURNAL_COLUMNS, where)
