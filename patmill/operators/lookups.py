"""Lookup loading: identical-row removal, key checks and one stored copy per run.

Lookups are small reference tables (journals, languages, kind codes,
thesaurus). Each is resolved once and checkpointed; Spark then chooses the join
by measured size: a small lookup is broadcast, so enriching billions of records
needs no shuffle, and one that has outgrown a broadcast is joined by a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patmill.functions.keys import fold_key
from patmill.session import stable

# Optional column holding a lookup row's place in its source file; when two
# distinct rows share a key, the earlier one is used, as a scan of the file
# that stops at the first match would.
ORDER_COL = "_lookup_row"


def with_lookup_order(df: DataFrame) -> DataFrame:
    """Adds the file position of each row of a file-based lookup."""
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                   F.col("_metadata.row_index").alias("row")).alias(ORDER_COL))


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ORDER_COL]


def dedupe_lookup(df: DataFrame) -> DataFrame:
    """Each distinct row once; every column compares exactly and NULL equals NULL."""
    cols = data_columns(df)
    if ORDER_COL not in df.columns:
        return df.distinct()
    return df.groupBy(*cols).agg(F.min(ORDER_COL).alias(ORDER_COL))


def first_per_key(name: str, df: DataFrame) -> DataFrame:
    """One row per key of lookup ``name``: the earliest in file order, else the
    smallest row, so a conflicting key can never multiply the records it matches."""
    cols = data_columns(df)
    order = [F.col(ORDER_COL)] if ORDER_COL in df.columns else []
    w = Window.partitionBy(*key_parts(name)).orderBy(*order, *[F.col(c).asc_nulls_first() for c in cols])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


# Key of each lookup and whether it compares folded (case and trailing spaces
# ignored) or exactly.
LOOKUP_KEYS: dict[str, tuple[tuple[str, ...], bool]] = {
    "journal_keys": (("country_code", "kind_code"), False),
    "journal_catalog": (("journal_id",), False),
    "language_codes": (("source_language_code",), True),
    "kind_code_map": (("country_code", "kind_code"), True),
    "thesaurus_codes": (("patent_code",), True),
}


def key_parts(name: str) -> list[Column]:
    """The columns of a lookup's key, as compared."""
    cols, folded = LOOKUP_KEYS[name]
    return [fold_key(c) if folded else F.col(c) for c in cols]


def _grouping_key(name: str) -> list[Column]:
    """The key columns as ``_key0``, ``_key1``."""
    return [part.alias(f"_key{i}") for i, part in enumerate(key_parts(name))]


def _shown_key(name: str) -> Column:
    """A grouped key as text, its parts joined by ``|``."""
    parts = [F.col(f"_key{i}") for i in range(len(LOOKUP_KEYS[name][0]))]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def conflicting_keys(name: str, df: DataFrame) -> DataFrame:
    """Key values held by two or more distinct rows of lookup ``name``."""
    return (dedupe_lookup(df)
            .groupBy(*_grouping_key(name))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(name).alias("lookup"), _shown_key(name).alias("folded_key"), "n"))


def check_unique_key(frames: dict[str, DataFrame]) -> DataFrame:
    """All conflicting keys of the given lookups; empty when every key is unique."""
    out = None
    for name, df in frames.items():
        part = conflicting_keys(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def lookup_stats(name: str, df: DataFrame) -> DataFrame:
    """One row: rows read, distinct rows kept and conflicting key values.

    Rows are first grouped on all columns (the distinct rows with their
    multiplicity), then on the key, then summed, in one aggregation chain.
    """
    rows = df.groupBy(*data_columns(df)).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (rows.groupBy(*_grouping_key(name))
               .agg(F.sum("_copies").alias("_read"), F.count(F.lit(1)).alias("_kept")))
    return (per_key
            .agg(F.coalesce(F.sum("_read"), F.lit(0)).cast("long").alias("rows_read"),
                 F.coalesce(F.sum("_kept"), F.lit(0)).cast("long").alias("rows_kept"),
                 F.count_if(F.col("_kept") > 1).cast("long").alias("conflicting_keys"))
            .select(F.lit(name).alias("lookup"), "rows_read", "rows_kept", "conflicting_keys",
                    (F.col("conflicting_keys") == 0).alias("ok")))


class LookupKeyConflict(RuntimeError):
    """A lookup key occurs on more than one distinct row; the run must not start."""


@dataclass
class Lookups:
    """The five lookups after identical-row removal, ready for joins."""

    journal_keys: DataFrame
    journal_catalog: DataFrame
    language_codes: DataFrame
    kind_code_map: DataFrame
    thesaurus_codes: DataFrame
    _stored: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, inputs, strict: bool = False) -> "Lookups":
        """Dedupe the lookups and resolve each key to one row.

        With ``strict`` a conflicting key stops the run before any record is
        read, except in ``journal_keys``. There, and without ``strict``, the
        earliest row of a conflicting key is used and the conflict stays
        visible in the ``load_lookups`` report.
        """
        frames = {name: getattr(inputs, name) for name in LOOKUP_KEYS}
        if strict:
            bad = load_lookups(frames).where(~F.col("ok") & (F.col("lookup") != "journal_keys")).collect()
            if bad:
                names = ", ".join(r["lookup"] for r in bad)
                raise LookupKeyConflict(f"lookup keys conflict in: {names}")
        resolved = {name: first_per_key(name, dedupe_lookup(df)).select(*data_columns(df))
                    for name, df in frames.items()}
        return cls(**resolved)

    def stored(self, name: str) -> DataFrame:
        """The lookup, resolved once per run and written to the shared folder.

        Every plan that joins it then holds one small leaf instead of the
        lookup's whole lineage, which keeps analysis of the record plans cheap,
        and a lost executor re-reads it instead of resolving it again.
        """
        if name not in self._stored:
            self._stored[name] = stable(getattr(self, name))
        return self._stored[name]


def load_lookups(frames: dict[str, DataFrame]) -> DataFrame:
    """Load report: one row per lookup with counts and whether its key is unique.

    ``frames`` maps lookup names to DataFrames. The input lookups have at most
    a few thousand rows each, so the five one-row reports are cheap.
    """
    out = None
    for name in LOOKUP_KEYS:
        part = lookup_stats(name, frames[name])
        out = part if out is None else out.unionByName(part)
    return out
