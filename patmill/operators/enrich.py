"""Record enrichment and validation.

Every rule here is a column expression or a join with a small
lookup, so enriching the records is one narrow pass: no shuffle of the
records themselves. The outcome of validation is a ``reason`` column (NULL
when accepted), never an exception, so one bad record cannot stop a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patmill.functions import fields as fx
from patmill.functions.keys import fold_key
from patmill.operators.lookups import Lookups

# Reject reasons in precedence order; the first that applies wins.
REJECT_REASONS = [
    "MALFORMED_PARTIES",
    "MALFORMED_KEYS",
    "NO_JOURNAL_ID",
    "JOURNAL_NOT_FOUND",
    "MALFORMED_ABSTRACTS",
    "UNKNOWN_ABSTRACT_LANGUAGE",
    "NO_ABSTRACT",
    "MULTIPLE_FOREIGN_ABSTRACTS",
    "MALFORMED_TITLES",
    "NO_TITLE",
    "NON_LATIN_TITLE",
    "NO_PATENT_NUMBER",
    "MALFORMED_PRIORITIES",
    "BAD_PUBLICATION_DATE",
    "MALFORMED_LANGUAGES",
    "MALFORMED_CODES",
]
# Raised after numbering inputs are checked against the target schema.
TARGET_CONSTRAINT = "TARGET_CONSTRAINT"
# An export family that could not be read.
MALFORMED_XML = "MALFORMED_XML"
# The one reject that is counted but not reported line by line.
SILENT_REASONS = ("NO_ABSTRACT",)

# What the diagnostics report tells the reader to correct, by reason.
REJECT_MESSAGES = {
    "MALFORMED_XML": "Export family {family_pos} of {file_name} again: it is not well-formed XML",
    "MALFORMED_PARTIES": "Give both party lists, with a name for every party",
    "MALFORMED_KEYS": "Add the missing country or kind code",
    "NO_JOURNAL_ID": "Add a journal key for this country and kind",
    "JOURNAL_NOT_FOUND": "Add journal {journal_id} to the journal catalog",
    "MALFORMED_ABSTRACTS": "Give the abstract list, with a language for every abstract",
    "UNKNOWN_ABSTRACT_LANGUAGE": "Add abstract language {lang} to the language codes",
    "NO_ABSTRACT": "Record has no abstract",
    "MULTIPLE_FOREIGN_ABSTRACTS": "Keep one foreign abstract or add an English one",
    "MALFORMED_TITLES": "Give the title list, with a language for every title",
    "NO_TITLE": "Add a title",
    "NON_LATIN_TITLE": "Add a title in English or another language in Latin script",
    "NO_PATENT_NUMBER": "Add the publication number",
    "MALFORMED_PRIORITIES": "Give at least one priority, each with number and date",
    "BAD_PUBLICATION_DATE": "Give the publication date as yyyyMMdd",
    "MALFORMED_LANGUAGES": "Give the description list, with a language for every text",
    "MALFORMED_CODES": "Add the missing IPC or CPC list",
    "TARGET_CONSTRAINT": "Fill the required columns: {missing}",
}


def _languages(lookups: Lookups, prefix: str) -> DataFrame:
    lang = lookups.stored("language_codes")
    return lang.select(fold_key("source_language_code").alias(f"{prefix}_key"),
                       F.col("gc_language_code").alias(f"{prefix}_code"),
                       F.col("language").alias(f"{prefix}_name"),
                       F.col("charset").alias(f"{prefix}_charset"))


def with_journal(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Adds ``journal_id``, ``used_default``, ``journal_found``, ``publication_title``
    and ``publisher_id``.

    The exact (country, kind) row wins, else the country's default row with
    kind ``''``; keys compare exactly. The catalog is then matched ignoring
    case and trailing spaces. Two joins with the keys and one with the catalog.
    """
    keys = lookups.stored("journal_keys")
    exact = keys.select(F.col("country_code").alias("_jx_c"), F.col("kind_code").alias("_jx_k"),
                        F.col("journal_id").alias("_jx_id"))
    default = (keys.where(F.col("kind_code") == "")
               .select(F.col("country_code").alias("_jd_c"), F.col("journal_id").alias("_jd_id")))
    cat_src = lookups.stored("journal_catalog")
    # One catalog row per folded ID, so a case variant can never multiply records.
    catalog = (cat_src.groupBy(fold_key("journal_id").alias("_jc_key"))
               .agg(F.min_by(F.struct(F.col("journal_name").alias("n"), F.col("publisher_id").alias("p")),
                             F.col("journal_id")).alias("_jc")))
    out = (df.join(exact, (F.col("country_code") == F.col("_jx_c"))
                   & (F.col("kind_code") == F.col("_jx_k")), "left")
           .join(default, F.col("country_code") == F.col("_jd_c"), "left"))
    keys_present = F.col("country_code").isNotNull() & F.col("kind_code").isNotNull()
    jid = F.when(keys_present, F.coalesce("_jx_id", "_jd_id"))
    out = (out.withColumn("journal_id", jid)
           .withColumn("used_default", F.when(F.col("journal_id").isNotNull(), F.col("_jx_id").isNull()))
           .drop("_jx_c", "_jx_k", "_jx_id", "_jd_c", "_jd_id"))
    out = out.join(catalog, fold_key("journal_id") == F.col("_jc_key"), "left")
    return (out.withColumn("journal_found", F.when(F.col("journal_id").isNotNull(),
                                                   F.col("_jc_key").isNotNull()))
            .withColumn("publication_title", F.col("_jc")["n"])
            .withColumn("publisher_id", F.col("_jc")["p"].cast("long"))
            .drop("_jc_key", "_jc"))


def with_abstract(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Adds ``abstracts_malformed``, ``abstract``, ``abstract_outcome`` and
    ``foreign_abstract_lang``.

    English first; else exactly one foreign abstract decides by its script:
    Latin keeps it (with the machine translation appended when present),
    other scripts keep only the machine translation.
    """
    a = F.col("abstracts")
    foreign = F.filter(a, lambda x: (x["lang"] != "en") & (x["lang"] != "mt"))
    out = (df.withColumn("abstracts_malformed", fx.lang_malformed(a))
           .withColumn("_ab_en", F.exists(a, lambda x: F.coalesce(x["lang"] == "en", F.lit(False))))
           .withColumn("_ab_en_text", fx.first_text_with_lang(a, "en"))
           .withColumn("_ab_n_foreign", F.size(foreign))
           .withColumn("foreign_abstract_lang", F.when(F.size(foreign) == 1, F.get(foreign, 0)["lang"]))
           .withColumn("_ab_foreign_text", F.get(foreign, 0)["text"])
           .withColumn("_ab_has_mt", F.exists(a, lambda x: F.coalesce(x["lang"] == "mt", F.lit(False))))
           .withColumn("_ab_mt_text", fx.first_text_with_lang(a, "mt")))
    lang = _languages(lookups, "_abl")
    out = out.join(lang, fold_key("foreign_abstract_lang") == F.col("_abl_key"), "left")
    latin = F.col("_abl_charset") == "latin"
    found = F.col("_abl_key").isNotNull()
    outcome = (F.when(F.col("abstracts_malformed"), F.lit(None))
               .when(F.col("_ab_en"), "english")
               .when(F.col("_ab_n_foreign") == 0, "no_abstract")
               .when(F.col("_ab_n_foreign") > 1, "multiple_foreign")
               .when(~found, "unknown_language")
               .when(latin, "latin")
               .otherwise("non_latin"))
    text = (F.when(F.col("abstract_outcome") == "english", F.col("_ab_en_text"))
            .when(F.col("abstract_outcome") == "latin",
                  F.when(F.col("_ab_has_mt"),
                         F.concat(F.col("_ab_foreign_text"), F.lit(" Translation: "), F.col("_ab_mt_text")))
                  .otherwise(F.col("_ab_foreign_text")))
            .when(F.col("abstract_outcome") == "non_latin", F.col("_ab_mt_text")))
    return (out.withColumn("abstract_outcome", outcome)
            .withColumn("abstract", text)
            .drop("_ab_en", "_ab_en_text", "_ab_n_foreign", "_ab_foreign_text", "_ab_has_mt",
                  "_ab_mt_text", "_abl_key", "_abl_code", "_abl_name", "_abl_charset"))


def with_title(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Adds ``titles_malformed``, ``english_title``, ``foreign_title`` and ``title_outcome``.

    The first exact ``en`` title wins; otherwise only the first title counts,
    kept as foreign title when its language is Latin script.
    """
    t = F.col("titles")
    out = (df.withColumn("titles_malformed", fx.lang_malformed(t))
           .withColumn("_ti_en", F.exists(t, lambda x: F.coalesce(x["lang"] == "en", F.lit(False))))
           .withColumn("_ti_en_text", fx.first_text_with_lang(t, "en"))
           .withColumn("_ti_first_lang", F.get(t, 0)["lang"])
           .withColumn("_ti_first_text", F.get(t, 0)["text"]))
    lang = _languages(lookups, "_til")
    out = out.join(lang, fold_key("_ti_first_lang") == F.col("_til_key"), "left")
    outcome = (F.when(F.col("titles_malformed"), F.lit(None))
               .when(F.col("_ti_en"), "english")
               .when(F.size(t) == 0, "no_title")
               .when(F.col("_til_key").isNull(), "unknown")
               .when(F.col("_til_charset") == "latin", "foreign")
               .otherwise("non_latin"))
    return (out.withColumn("title_outcome", outcome)
            .withColumn("english_title", F.when(F.col("title_outcome") == "english", F.col("_ti_en_text")))
            .withColumn("foreign_title", F.when(F.col("title_outcome") == "foreign", F.col("_ti_first_text")))
            .drop("_ti_en", "_ti_en_text", "_ti_first_lang", "_ti_first_text",
                  "_til_key", "_til_code", "_til_name", "_til_charset"))


def with_fields(df: DataFrame) -> DataFrame:
    """Adds patent number, earliest priority and the strict publication date parts."""
    d = fx.publication_date()
    return (df.withColumn("patent_number", fx.patent_number())
            .withColumn("priorities_malformed", fx.priorities_malformed())
            .withColumn("patent_priority", F.when(~F.col("priorities_malformed"), fx.format_priority()))
            .withColumn("date_published", d)
            .withColumn("publication_date_year", F.year("date_published"))
            .withColumn("publication_date_month", F.month("date_published"))
            .withColumn("publication_date_day", F.dayofmonth("date_published")))


def parties_malformed() -> Column:
    """A party list is absent, or a party has no name."""
    def bad(c):
        return F.col(c).isNull() | F.exists(F.col(c), lambda p: p["name"].isNull())
    return bad("assignees") | bad("inventors")


def languages_malformed() -> Column:
    """Descriptions absent, or any abstract or description without a language."""
    return (F.col("description_langs").isNull()
            | F.exists(F.col("description_langs"), lambda x: x.isNull())
            | F.coalesce(F.exists(F.col("abstracts"), lambda x: x["lang"].isNull()), F.lit(False)))


def reject_reason() -> Column:
    """First failed rule in precedence order, NULL when the record is accepted."""
    checks = [
        ("MALFORMED_PARTIES", parties_malformed()),
        ("MALFORMED_KEYS", F.col("country_code").isNull() | F.col("kind_code").isNull()),
        ("NO_JOURNAL_ID", F.col("journal_id").isNull()),
        ("JOURNAL_NOT_FOUND", ~F.col("journal_found")),
        ("MALFORMED_ABSTRACTS", F.col("abstracts_malformed")),
        ("UNKNOWN_ABSTRACT_LANGUAGE", F.col("abstract_outcome") == "unknown_language"),
        ("NO_ABSTRACT", F.col("abstract_outcome") == "no_abstract"),
        ("MULTIPLE_FOREIGN_ABSTRACTS", F.col("abstract_outcome") == "multiple_foreign"),
        ("MALFORMED_TITLES", F.col("titles_malformed")),
        ("NO_TITLE", F.col("title_outcome") == "no_title"),
        ("NON_LATIN_TITLE", F.col("title_outcome") == "non_latin"),
        ("NO_PATENT_NUMBER", F.col("pn").isNull()),
        ("MALFORMED_PRIORITIES", F.col("priorities_malformed")),
        ("BAD_PUBLICATION_DATE", F.col("date_published").isNull()),
        ("MALFORMED_LANGUAGES", languages_malformed()),
        ("MALFORMED_CODES", F.col("ipcs").isNull() | F.col("cpcs").isNull()),
    ]
    expr = None
    for name, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def validate(df: DataFrame, lookups: Lookups) -> DataFrame:
    """All enrichment columns plus ``reason`` and ``logged`` in one narrow pass."""
    out = with_fields(with_title(with_abstract(with_journal(df, lookups), lookups), lookups))
    return (out.withColumn("reason", reject_reason())
            .withColumn("logged", F.when(F.col("reason").isNotNull(),
                                         ~F.col("reason").isin(*SILENT_REASONS))))


def with_kind_code(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Adds ``normalized_kind_code`` from the kind code map; no default fallback."""
    kc = lookups.stored("kind_code_map").select(
        fold_key("country_code").alias("_kc_c"), fold_key("kind_code").alias("_kc_k"),
        F.col("gc_kind_code").alias("normalized_kind_code"))
    return (df.join(kc, (fold_key("country_code") == F.col("_kc_c"))
                    & (fold_key("kind_code") == F.col("_kc_k")), "left")
            .drop("_kc_c", "_kc_k"))
