"""Shaping rows for the target tables and the record constants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patmill.schemas import TARGET, required_columns

# Constants every imported patent row carries.
DOCUMENT_TYPE = "Patent"
SECTION = "V"
INCLUDED_STATUS = 0
SOURCE_ID = 3


def patent_defaults(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Adds the fixed patent constants and the run's single load time."""
    ts = F.lit(run_ts).cast("timestamp")
    return df.withColumns({
        "document_type": F.lit(DOCUMENT_TYPE),
        "section": F.lit(SECTION),
        "subsection": F.lit(None).cast("string"),
        "included_status": F.lit(INCLUDED_STATUS).cast("int"),
        "source_id": F.lit(SOURCE_ID).cast("int"),
        "date_addition": ts,
        "date_received": ts,
    })


def conform_to_target(df: DataFrame, schema: T.StructType, misfits: str | None = None) -> DataFrame:
    """Columns of ``schema`` in order: names match without case, values are cast
    with ``try_cast`` (a value that does not fit becomes NULL), and target
    columns nobody fills are NULL. ``misfits`` names an extra column that lists
    the columns whose value did not fit."""
    by_lower = {c.lower(): c for c in df.columns}
    types = dict(df.dtypes)
    cols, lost = [], []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            value = F.lit(None).cast(f.dataType)
        else:
            value = _safe_cast(F.col(src), types[src], f.dataType)
            lost.append(F.when(F.col(src).isNotNull() & value.isNull(), F.lit(f.name)))
        cols.append(value.alias(f.name))
    if misfits:
        cols.append(F.concat_ws(",", *lost).alias(misfits))
    return df.select(*cols)


def _safe_cast(c, source_type: str, target: T.DataType):
    """Cast that yields NULL for values that do not fit.

    Text becomes a date or timestamp only in ISO form; ``try_cast`` would also
    read a run of digits as a year and fail on it.
    """
    if source_type == "string" and isinstance(target, T.DateType):
        return F.try_to_date(c, "yyyy-MM-dd")
    if source_type == "string" and isinstance(target, (T.TimestampType, T.TimestampNTZType)):
        return F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).cast(target)
    return c.try_cast(target)


def missing_required(table: str, columns: list[str] | None = None) -> F.Column:
    """Comma-separated names of required columns that are NULL, or NULL when none is."""
    names = columns or required_columns(table)
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in names])


def conform_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every target table shaped to its schema."""
    return {name: conform_to_target(df, TARGET[name]) for name, df in tables.items()}
