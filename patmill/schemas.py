"""Schemas of the patent record and of the seven target tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
LANG_TEXT = T.ArrayType(T.StructType([T.StructField("lang", S), T.StructField("text", S)]))
PARTY = T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("address", S)]))

# One patent as read from an export; a NULL list is an absent container.
RECORD = T.StructType([
    T.StructField("pn", S), T.StructField("country_code", S), T.StructField("kind_code", S),
    T.StructField("publication_date", S),
    T.StructField("titles", LANG_TEXT), T.StructField("abstracts", LANG_TEXT),
    T.StructField("description_langs", T.ArrayType(S)),
    T.StructField("priorities", T.ArrayType(T.StructType([T.StructField("number", S),
                                                          T.StructField("date", S)]))),
    T.StructField("assignees", PARTY), T.StructField("inventors", PARTY),
    T.StructField("ipcs", T.ArrayType(S)), T.StructField("cpcs", T.ArrayType(S)),
])


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


I, L, TS, D = T.IntegerType(), T.LongType(), T.TimestampType(), T.DateType()

# A rejected record as delivered, with the reason.
REJECTED = T.StructType([
    *_schema(("file_name", S, True), ("file_idx", I, True), ("family_pos", L, True), ("patent_pos", I, True),
             ("exported_at", TS, True)).fields,
    *RECORD.fields, T.StructField("reason", S)])

# Target tables; the third element is False for columns the target requires.
TARGET = {
    "patents": _schema(
        ("label", S, False), ("accession_number", S, False), ("document_type", S, False),
        ("publication_title", S, True), ("journal_id", S, False), ("publisher_id", L, True),
        ("abstract", S, True), ("english_title", S, True), ("foreign_title", S, True),
        ("patent_number", S, False), ("patent_priority", S, True), ("section", S, True),
        ("subsection", S, True), ("included_status", I, True), ("date_addition", TS, True),
        ("date_received", TS, True), ("date_published", D, False),
        ("publication_date_year", I, True), ("publication_date_month", I, True),
        ("publication_date_day", I, True), ("source_id", I, True)),
    "authors": _schema(("author_id", L, False), ("author_name", S, True)),
    "patent_authors": _schema(("label", S, False), ("author_id", L, False), ("author_type", S, True),
                              ("entry_no", I, True)),
    "addresses": _schema(("author_id", L, False), ("address", S, True)),
    "languages": _schema(("label", S, False), ("entry_no", I, True), ("summary_source", S, True),
                         ("language_code", S, True), ("language", S, True)),
    "controlled_major": _schema(("label", S, False), ("thesaurus_id", S, True),
                                ("inserted_date", TS, True), ("term_no", I, True)),
    "classification_codes": _schema(("label", S, False), ("code", S, True), ("code_type", S, True),
                                    ("position", I, True)),
}

# Parents are written before the tables that refer to them.
WRITE_ORDER = ["authors", "patents", "patent_authors", "addresses", "languages",
               "controlled_major", "classification_codes"]


def required_columns(table: str) -> list[str]:
    """Columns of ``table`` that may not be NULL, in schema order."""
    return [f.name for f in TARGET[table].fields if not f.nullable]
