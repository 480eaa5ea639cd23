"""Gap-free numbering of accepted records and other values over a global order.

A global ``row_number`` would pull every record into one task. Instead the
key-only frame (source position plus weights) is range-partitioned on the
sort key, each range computes local running sums, and a tiny table of range
totals (one row per range, so its size is the partition count) is turned
into offsets and broadcast back. The result equals a global running sum.

The ranged frame is checkpointed to the shared folder before it is used
twice: range boundaries come from sampling, and a recomputation after an
executor loss must see exactly the same ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patmill.functions.keys import POSITION
from patmill.session import stable

LABEL_PREFIX = "PB"
LABEL_DIGITS = 6


def max_label(loaded_patents: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """One row: the largest number of an existing ``<prefix><digits>`` label, or 0.

    Labels compare numerically, so ``PB1000000`` beats ``PB999999``; labels with
    another prefix, lower case or a trailing letter are ignored, as are numbers
    too large for a 64-bit integer.
    """
    label = F.col("label")
    digits = F.substr(label, F.lit(len(prefix) + 1))
    ok = label.startswith(prefix) & digits.rlike("^[0-9]+$")
    return loaded_patents.agg(
        F.coalesce(F.max(F.when(ok, digits.try_cast("long"))), F.lit(0)).cast("long").alias("max_label_number"))


def next_author_id(loaded_authors: DataFrame) -> DataFrame:
    """One row: the largest existing author ID plus 1, or 1 when there is none."""
    return loaded_authors.agg(
        (F.coalesce(F.max("author_id"), F.lit(0)) + 1).cast("long").alias("next_author_id"))


def scalar(df: DataFrame) -> int:
    """The single value of a one-row, one-column aggregate."""
    return int(df.first()[0])


def label_text(number: Column, prefix: str = LABEL_PREFIX, digits: int = LABEL_DIGITS) -> Column:
    """``prefix`` + number zero-padded to at least ``digits`` digits; longer numbers stay whole."""
    s = number.cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(s) < digits, F.lpad(s, digits, "0")).otherwise(s))


def running_before(keys: DataFrame, order: list[str], values: dict[str, str],
                   ranges: int | None = None) -> DataFrame:
    """Adds ``<v>_before`` per value: its ``"sum"`` or ``"max"`` over all rows
    earlier in ``order`` (0 for a sum with nothing before, NULL for a max).

    ``order`` must be unique per row. Work is spread over ``ranges`` tasks
    (default: the shuffle partition count); only the per-range totals meet in
    one place.
    """
    spark = keys.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    agg = {"sum": F.sum, "max": F.max}
    ranged = keys.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[agg[how](v).over(before).alias(f"_local_{v}") for v, how in values.items()])
    local = stable(local)
    totals = local.groupBy("_range").agg(*[agg[how](v).alias(f"_total_{v}") for v, how in values.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[agg[how](f"_total_{v}").over(earlier).alias(f"_offset_{v}") for v, how in values.items()])

    def combine(v: str, how: str) -> Column:
        off, loc = F.col(f"_offset_{v}"), F.col(f"_local_{v}")
        if how == "sum":
            return (F.coalesce(off, F.lit(0)) + F.coalesce(loc, F.lit(0))).cast("long")
        return F.greatest(off, loc)

    # ``offsets`` has one row per range: its size is bounded by ``n``.
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.select(*keys.columns, *[combine(v, how).alias(f"{v}_before") for v, how in values.items()])


def previous_row(df: DataFrame, order: list[str], carry: list[str],
                 ranges: int | None = None) -> DataFrame:
    """Adds ``prev``: a struct of ``carry`` from the row just before in ``order``
    (NULL for the first row).

    ``order`` must be unique per row. Rows are range-partitioned on ``order``,
    so a key shared by a third of all rows still spreads over many tasks;
    each range's first row takes the last row of the nearest earlier range
    from a table of one row per range.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy("_range").orderBy(*order)
    local = (df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
             .select("*", F.lag(F.struct(*carry)).over(w).alias("_lag"),
                     (F.row_number().over(w) == 1).alias("_first")))
    local = stable(local)
    lasts = local.groupBy("_range").agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_range", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # ``carried`` has one row per range: its size is bounded by ``n``.
    joined = local.join(F.broadcast(carried), "_range")
    return joined.select(*df.columns, F.when(F.col("_first"), F.col("_carried"))
                         .otherwise(F.col("_lag")).alias("prev"))


def running_sums(keys: DataFrame, order: list[str], weights: list[str],
                 ranges: int | None = None) -> DataFrame:
    """Adds ``<w>_before`` per weight: its sum over all rows earlier in ``order``."""
    return running_before(keys, order, {w: "sum" for w in weights}, ranges)


def number_accepted(accepted: DataFrame, first_label: int, first_author: int,
                    ranges: int | None = None) -> DataFrame:
    """Label and author ID starts for each accepted source position.

    ``accepted`` holds one row per source position with ``copies`` and the
    party lists. Copies are adjacent in source order, so a position with
    ``copies`` k takes k consecutive labels from ``label_start`` and
    k * parties consecutive author IDs from ``author_start``.
    """
    keys = accepted.select(
        *POSITION, "copies",
        (F.col("copies") * (F.coalesce(F.size("assignees"), F.lit(0))
                            + F.coalesce(F.size("inventors"), F.lit(0)))).alias("party_rows"))
    sums = running_sums(keys, POSITION, ["copies", "party_rows"], ranges)
    return sums.select(*POSITION,
                       (F.lit(first_label) + F.col("copies_before")).alias("label_start"),
                       (F.lit(first_author) + F.col("party_rows_before")).alias("author_start"))
