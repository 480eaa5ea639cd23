"""Thesaurus terms proposed for classification codes that the thesaurus lookup lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patmill.functions.keys import POSITION, fold_key
from patmill.operators.children import code_items, record_terms, thesaurus_lookup
from patmill.plans.import_run import ImportPlan
from patmill.session import stable
from patmill.sources.tables import ImportInputs


def suggest_thesaurus_terms(spark: SparkSession, root: str, best: int = 5) -> DataFrame:
    """The ``best`` terms for each unknown code, from the accepted patents that carry it.

    ``score`` is the share of records with both among those with the code, the
    term or both. A code meets only the terms of its own record, so the pairs
    grow with the records.
    """
    plan = ImportPlan.prepare(ImportInputs.from_folder(spark, root))
    accepted = stable(plan.validated().where(F.col("reason").isNull()).select(*POSITION, "ipcs", "cpcs"))
    known = thesaurus_lookup(plan.lookups).select("_th_key")
    codes = (code_items(accepted).where(F.col("code").isNotNull()).select(*POSITION, fold_key("code").alias("code"))
             .distinct().join(known, F.col("code") == F.col("_th_key"), "left_anti"))
    terms = record_terms(accepted, plan.lookups).select(*POSITION, "thesaurus_id")
    pairs = codes.join(terms, POSITION).groupBy("code", "thesaurus_id").agg(F.count("*").alias("together"))
    scored = (pairs.join(codes.groupBy("code").agg(F.count("*").alias("_with_code")), "code")
              .join(terms.groupBy("thesaurus_id").agg(F.count("*").alias("_with_term")), "thesaurus_id")
              .withColumn("score", F.col("together") / (F.col("_with_code") + F.col("_with_term") - F.col("together"))))
    by_score = Window.partitionBy("code").orderBy(F.desc("score"), "thesaurus_id")
    return (scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
            .select("code", "rank", "thesaurus_id", "together", "score"))


#: How closely two classification codes are related, closest first.
LEVELS = ["group", "subclass", "class"]


def _related_keys(code: F.Column) -> F.Column:
    """What codes related to ``code`` have in common with it: ``level`` (place in LEVELS) and ``key``."""
    keys = [F.substring_index(code, "/", 1), *(F.when(F.length(code) >= n, F.substring(code, 1, n)) for n in (4, 3))]
    return F.array(*(F.struct(F.lit(level).alias("level"), key.alias("key")) for level, key in enumerate(keys)))


def inherited_terms(records: DataFrame, thesaurus: DataFrame) -> DataFrame:
    """Terms of the codes most closely related to those of each record.

    A code takes the terms of all thesaurus rows of its group; if there are none, of its subclass;
    else of its class. ``codes`` counts the record's different codes that led to a term and ``level``
    is the closest level at which one did. Repeated records count once; NULL codes lead nowhere.

    The closest level is found once for each different code, however many records carry it.
    """
    rows = (thesaurus.select(fold_key("patent_code").alias("_code"), F.array(*(f"id{i}" for i in range(1, 8))).alias("_ids"))
            .select(F.inline(_related_keys(F.col("_code"))), "_ids").where(F.col("key").isNotNull()))
    known = rows.select("level", "key").distinct()
    terms = (rows.select("level", "key", F.explode("_ids").alias("thesaurus_id"))
             .where(F.col("thesaurus_id") != "").distinct())
    carried = (code_items(records).where(F.col("code").isNotNull())
               .select(*POSITION, fold_key("code").alias("code")).distinct())
    closest = (carried.select("code").distinct().select("code", F.inline(_related_keys(F.col("code"))))
               .join(known, ["level", "key"]).groupBy("code").agg(F.min(F.struct("level", "key")).alias("_closest"))
               .select("code", "_closest.*"))
    return (carried.join(closest, "code").join(terms, ["level", "key"]).groupBy(*POSITION, "thesaurus_id")
            .agg(F.min("level").alias("_level"), F.count("*").alias("codes"))
            .select(*POSITION, "thesaurus_id", F.element_at(F.array(*map(F.lit, LEVELS)), F.col("_level") + 1).alias("level"), "codes"))


def inherit_thesaurus_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms of related codes for accepted patents without any term, so that they can be found by subject."""
    inputs = ImportInputs.from_folder(spark, root)
    plan = ImportPlan.prepare(inputs)
    accepted = stable(plan.validated().where(F.col("reason").isNull()).select(*POSITION, "ipcs", "cpcs"))
    without = accepted.join(record_terms(accepted, plan.lookups).select(*POSITION).distinct(), POSITION, "left_anti")
    return inherited_terms(without, inputs.thesaurus_codes)
