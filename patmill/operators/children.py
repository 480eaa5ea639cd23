"""Child tables of accepted records: parties, languages, codes and subject terms.

Inputs are numbered records, one row per source position with ``copies``,
``label_start`` and ``author_start``, hash-partitioned by source position.
Children are exploded per position; the only regrouping (per-record
language numbering and the thesaurus fold) groups the exploded child rows by
source position, so only those small rows move, never the record payload,
and one record's group is bounded by that record's size. Copies are
multiplied out last, each copy taking its own label and author IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patmill.functions.fields import is_blank
from patmill.functions.keys import POSITION, fold_key
from patmill.operators.lookups import Lookups
from patmill.operators.numbering import LABEL_PREFIX, label_text
from patmill.operators.records import expand_copies

NUMBERING = ["copies", "label_start", "author_start", "n_parties"]


def with_party_count(df: DataFrame) -> DataFrame:
    """Adds ``n_parties``: assignees plus inventors of one copy."""
    return df.withColumn("n_parties", F.coalesce(F.size("assignees"), F.lit(0))
                         + F.coalesce(F.size("inventors"), F.lit(0)))


def per_copy(df: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """One row per input copy with its ``label``; copies take consecutive labels."""
    out = expand_copies(df)
    return out.withColumn("label", label_text(F.col("label_start") + F.col("copy_no") - 1, prefix))


def parties(numbered: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Assignees (``pa``) then inventors (``pi``) of each record copy, with author IDs.

    ``entry_no`` counts from 1 within record and role; ``author_id`` continues
    from ``author_start`` in source order, copy, role and entry order.
    """
    n_assignees = F.coalesce(F.size("assignees"), F.lit(0))
    items = F.concat(
        F.transform(F.coalesce(F.col("assignees"), F.array()), lambda p, i: F.struct(
            F.lit("pa").alias("author_type"), (i + 1).alias("entry_no"), i.alias("party_idx"),
            p["name"].alias("author_name"), p["address"].alias("address"))),
        F.transform(F.coalesce(F.col("inventors"), F.array()), lambda p, i: F.struct(
            F.lit("pi").alias("author_type"), (i + 1).alias("entry_no"), (n_assignees + i).alias("party_idx"),
            p["name"].alias("author_name"), p["address"].alias("address"))))
    rows = numbered.select(*POSITION, *NUMBERING, F.inline(items))
    out = per_copy(rows, prefix)
    author_id = (F.col("author_start") + (F.col("copy_no") - 1) * F.col("n_parties")
                 + F.col("party_idx")).cast("long")
    return out.select(*POSITION, "copy_no", "label", "author_type",
                      F.col("entry_no").cast("int").alias("entry_no"),
                      author_id.alias("author_id"), "author_name", "address")


def addresses(party_rows: DataFrame) -> DataFrame:
    """Party occurrences with a non-blank address (NULL and ``''`` are blank)."""
    return party_rows.where(~is_blank(F.col("address"))).select("author_id", "address")


def _lang_items(df: DataFrame, extra: list[str] = NUMBERING) -> DataFrame:
    items = F.concat(
        F.transform(F.coalesce(F.col("abstracts"), F.array()), lambda x, i: F.struct(
            F.lit("u").alias("summary_source"), (i + 1).alias("position"), x["lang"].alias("lang"))),
        F.transform(F.coalesce(F.col("description_langs"), F.array().cast("array<string>")),
                    lambda x, i: F.struct(F.lit("o").alias("summary_source"), (i + 1).alias("position"),
                                          x.alias("lang"))))
    return df.select(*POSITION, *extra, F.inline(items))


def _language_lookup(lookups: Lookups) -> DataFrame:
    return lookups.stored("language_codes").select(
        fold_key("source_language_code").alias("_lg_key"),
        F.col("gc_language_code").alias("language_code"), F.col("language").alias("language"))


def languages(numbered: DataFrame, lookups: Lookups, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Abstract (``u``) then description (``o``) languages known to the lookup.

    Machine translations (``mt``) and unknown codes are skipped before
    ``entry_no`` is counted, so numbers run 1..n without gaps.
    """
    items = _lang_items(numbered).where(F.coalesce(F.col("lang") != "mt", F.lit(False)))
    known = items.join(_language_lookup(lookups), fold_key("lang") == F.col("_lg_key"), "inner")
    w = Window.partitionBy(*POSITION, "summary_source").orderBy("position")
    numbered_rows = known.withColumn("entry_no", F.row_number().over(w))
    out = per_copy(numbered_rows, prefix)
    return out.select(*POSITION, "copy_no", "label", "summary_source",
                      F.col("entry_no").cast("int").alias("entry_no"), "language_code", "language")


def unknown_languages(numbered: DataFrame, lookups: Lookups, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Abstract and description languages that are not ``mt`` and not in the lookup."""
    items = _lang_items(numbered).where(F.coalesce(F.col("lang") != "mt", F.lit(True)))
    lk = _language_lookup(lookups).select("_lg_key")
    unknown = items.join(lk, fold_key("lang") == F.col("_lg_key"), "left_anti")
    out = per_copy(unknown, prefix)
    return out.select(*POSITION, "copy_no", "label", "summary_source",
                      F.col("position").cast("int").alias("position"), "lang")


def unknown_language_copies(records: DataFrame, lookups: Lookups, extra: list[str]) -> DataFrame:
    """Unknown abstract and description languages of each record copy, without labels.

    ``records`` has one row per source position with ``copies``; ``extra``
    columns are carried along, so no join back to the records is needed.
    """
    items = _lang_items(records, ["copies", *extra]).where(F.coalesce(F.col("lang") != "mt", F.lit(True)))
    lk = _language_lookup(lookups).select("_lg_key")
    unknown = items.join(lk, fold_key("lang") == F.col("_lg_key"), "left_anti")
    return expand_copies(unknown).select(*POSITION, "copy_no", *extra, "summary_source",
                                         F.col("position").cast("int").alias("position"), "lang")


def code_items(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """IPC then CPC codes with ``code_type``, ``position`` within type and ``joint_position``."""
    ipcs = F.coalesce(F.col("ipcs"), F.array().cast("array<string>"))
    cpcs = F.coalesce(F.col("cpcs"), F.array().cast("array<string>"))
    items = F.concat(
        F.transform(ipcs, lambda c, i: F.struct(F.lit("IPC").alias("code_type"), (i + 1).alias("position"),
                                                (i + 1).alias("joint_position"), c.alias("code"))),
        F.transform(cpcs, lambda c, i: F.struct(F.lit("CPC").alias("code_type"), (i + 1).alias("position"),
                                                (F.size(ipcs) + i + 1).alias("joint_position"),
                                                c.alias("code"))))
    return df.select(*POSITION, *(extra or []), F.inline(items))


def classification_codes(numbered: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Every IPC then CPC code, unchanged, repeats kept."""
    out = per_copy(code_items(numbered, NUMBERING), prefix)
    return out.select(*POSITION, "copy_no", "label", "code_type",
                      F.col("position").cast("int").alias("position"), "code")


def thesaurus_lookup(lookups: Lookups) -> DataFrame:
    """Thesaurus rows keyed by folded code, IDs as an ordered array."""
    return lookups.stored("thesaurus_codes").select(
        fold_key("patent_code").alias("_th_key"),
        F.array(*[F.col(f"id{i}") for i in range(1, 8)]).alias("ids"))


def thesaurus_candidates(records: DataFrame, lookups: Lookups, extra: list[str] | None = None) -> DataFrame:
    """Codes whose whole text matches a thesaurus row, with that row's ID list."""
    items = code_items(records, extra)
    return (items.join(thesaurus_lookup(lookups), fold_key("code") == F.col("_th_key"), "inner")
            .drop("_th_key"))


def unmatched_codes(numbered: DataFrame, lookups: Lookups, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Code occurrences without a thesaurus row; ``Code`` is the raw value."""
    items = code_items(numbered, NUMBERING)
    keys = thesaurus_lookup(lookups).select("_th_key")
    missing = items.join(keys, fold_key("code") == F.col("_th_key"), "left_anti")
    out = per_copy(missing, prefix)
    return out.select(*POSITION, "copy_no", "label",
                      F.col("joint_position").cast("int").alias("position"), F.col("code").alias("Code"))


def fold_terms(candidates) -> F.Column:
    """Ordered thesaurus fold over an array of ``struct(pos, ids)``.

    Each code appends its IDs in order until one is blank or already in the
    list (including earlier IDs of the same row), then the next code starts.
    The order dependence is why a plain explode-and-distinct is not used.
    """
    def step(acc, cand):
        ids = cand["ids"]
        stop = F.array_position(
            F.transform(ids, lambda x, i: F.coalesce(
                x.isNull() | (x == "") | F.array_contains(acc, x) | F.array_contains(F.slice(ids, 1, i), x),
                F.lit(True))),
            F.lit(True))
        take = F.when(stop == 0, ids).otherwise(F.slice(ids, 1, stop - 1))
        return F.concat(acc, take)
    return F.aggregate(candidates, F.array().cast("array<string>"), step)


def record_terms(records: DataFrame, lookups: Lookups, extra: list[str] | None = None) -> DataFrame:
    """Controlled subject terms of each source position, with their place ``_t`` from 0.

    Matched codes are regrouped per source position (only the small code rows
    move); one record's codes are bounded by its size.
    """
    keys = [*POSITION, *(extra or [])]
    per_record = (thesaurus_candidates(records, lookups, extra).groupBy(*keys)
                  .agg(F.array_sort(F.collect_list(F.struct("joint_position", "ids"))).alias("_cands")))
    return per_record.select(*keys, F.posexplode(fold_terms(F.col("_cands"))).alias("_t", "thesaurus_id"))


def thesaurus_terms(numbered: DataFrame, lookups: Lookups, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Controlled subject terms of each record copy, numbered by ``term_no``."""
    out = per_copy(record_terms(numbered, lookups, NUMBERING), prefix)
    return out.select(*POSITION, "copy_no", "label", (F.col("_t") + 1).cast("int").alias("term_no"),
                      "thesaurus_id")
