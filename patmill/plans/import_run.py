"""The import run: records in, seven target tables and audit outputs out.

Plan shape, for a cluster reading billions of records:

1. Identical deliveries collapse to one row per source position with a
   ``copies`` count (one shuffle of the records, map-side combined).
2. Enrichment and validation are joins with small lookups
   plus column expressions: no further shuffle of the records.
3. Only keys of accepted positions are range-partitioned to number labels
   and author IDs without gaps (see ``operators.numbering``); the numbers are
   joined back on source position, which the records are already
   partitioned by.
4. The numbering keys are checkpointed to the shared folder, so every write
   sees the same numbers even if executors are lost in between. During a
   run the validated and numbered records are cached, partitioned by source
   position, so later steps never shuffle the record payload again; only
   exploded child rows move when they are regrouped per record.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patmill.functions.keys import POSITION
from patmill.operators import children as ch
from patmill.operators.enrich import MALFORMED_XML, REJECT_MESSAGES, TARGET_CONSTRAINT, validate
from patmill.operators.lookups import Lookups
from patmill.operators.numbering import (LABEL_PREFIX, max_label, next_author_id,
                                         number_accepted, scalar)
from patmill.operators.records import distinct_records, expand_copies
from patmill.operators.target import conform_all, missing_required, patent_defaults
from patmill.schemas import WRITE_ORDER, required_columns
from patmill.sinks.target import ParquetTarget, write_csv
from patmill.sources.tables import ImportInputs
from patmill.sources.xml_exports import UNREADABLE

# Required patent columns known before labels exist (labels and constants are never NULL).
PRE_LABEL_REQUIRED = [c for c in required_columns("patents")
                      if c not in ("label", "accession_number", "document_type")]


# Outputs written beside the tables of each batch; the last one only where rejected records are kept.
AUDIT_OUTPUTS = ["import_log", "unmatched_codes", "diagnostics", "summary", "positions"]


def new_batch_id(run_ts: datetime) -> str:
    """A batch ID no other run has, even one with the same load time."""
    return f"{run_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def default_run_ts() -> datetime:
    """The load time of a run: now, to the second."""
    return datetime.now().replace(microsecond=0)


@dataclass
class ImportPlan:
    """Lazy DataFrames of one import run; nothing runs until a table is used."""

    inputs: ImportInputs
    lookups: Lookups
    run_ts: datetime
    first_label: int
    first_author: int
    prefix: str = LABEL_PREFIX
    ranges: int | None = None
    batch_id: str | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def prepare(cls, inputs: ImportInputs, run_ts: datetime | None = None,
                target: ParquetTarget | None = None, author_seed: int | None = None,
                strict_lookups: bool = False, prefix: str = LABEL_PREFIX,
                ranges: int | None = None, batch_id: str | None = None,
                lookups: Lookups | None = None) -> "ImportPlan":
        """Check the lookups and read both counters once, before any record.

        Counters come from the loaded target plus the commits of batches other
        than ``batch_id``, so retrying a batch reproduces its own numbers.
        With ``strict_lookups`` a key that conflicts in any lookup but
        ``journal_keys`` stops the run; jobs that import into a target set it.
        ``lookups`` already loaded from ``inputs`` (for example once for a
        whole stream) are reused instead of being loaded again.
        """
        lookups = lookups or Lookups.load(inputs, strict=strict_lookups)
        last_label, last_author = target.last_numbers(prefix, batch_id) if target else (0, 0)
        first_label = max(scalar(max_label(inputs.loaded_patents, prefix)), last_label) + 1
        first_author = author_seed if author_seed is not None else max(
            scalar(next_author_id(inputs.loaded_authors)), last_author + 1)
        return cls(inputs, lookups, run_ts or default_run_ts(), first_label, first_author,
                   prefix, ranges, batch_id)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def validated(self) -> DataFrame:
        """One row per source position: enrichment, ``copies`` and final ``reason``."""
        def build():
            v = validate(distinct_records(self.inputs.records), self.lookups)
            missing = missing_required("patents", PRE_LABEL_REQUIRED)
            return (v.withColumn("missing", missing)
                    .withColumn("reason", F.coalesce(
                        F.when(F.col("patent_pos") == UNREADABLE, F.lit(MALFORMED_XML)),
                        F.col("reason"), F.when(F.col("missing") != "", F.lit(TARGET_CONSTRAINT))))
                    .withColumn("logged", F.col("reason").isNotNull() & F.coalesce(F.col("logged"), F.lit(True))))
        return self._memo("validated", build)

    def numbered(self) -> DataFrame:
        """Accepted positions with ``label_start`` and ``author_start``.

        The numbers come from a checkpointed key frame, so recomputing this
        join after a lost executor yields the same labels. The join keeps the
        records' partitioning by source position; only the keys move.
        """
        def build():
            accepted = ch.with_party_count(self.validated().where(F.col("reason").isNull()))
            starts = number_accepted(accepted, self.first_label, self.first_author, self.ranges)
            return accepted.join(starts, POSITION)
        return self._memo("numbered", build)

    # Target tables -----------------------------------------------------------------

    def patents(self) -> DataFrame:
        """One row per accepted record copy, with ``label_no`` for ordering."""
        rows = ch.per_copy(self.numbered(), self.prefix)
        rows = patent_defaults(rows, self.run_ts)
        return rows.withColumn("accession_number", F.col("label")).withColumn(
            "label_no", F.col("label_start") + F.col("copy_no") - 1)

    def party_rows(self) -> DataFrame:
        return self._memo("parties", lambda: ch.parties(self.numbered(), self.prefix))

    def languages(self) -> DataFrame:
        return ch.languages(self.numbered(), self.lookups, self.prefix)

    def thesaurus_terms(self) -> DataFrame:
        return ch.thesaurus_terms(self.numbered(), self.lookups, self.prefix).withColumn(
            "inserted_date", F.lit(self.run_ts).cast("timestamp"))

    def classification_codes(self) -> DataFrame:
        return ch.classification_codes(self.numbered(), self.prefix)

    def unmatched_codes(self) -> DataFrame:
        return ch.unmatched_codes(self.numbered(), self.lookups, self.prefix)

    def unknown_languages(self) -> DataFrame:
        return ch.unknown_languages(self.numbered(), self.lookups, self.prefix)

    def tables(self) -> dict[str, DataFrame]:
        """The seven target tables, shaped to their schemas."""
        parties = self.party_rows()
        return conform_all({
            "authors": parties,
            "patents": self.patents(),
            "patent_authors": parties,
            "addresses": ch.addresses(parties),
            "languages": self.languages(),
            "controlled_major": self.thesaurus_terms(),
            "classification_codes": self.classification_codes(),
        })

    # Audit outputs -----------------------------------------------------------------

    def incomplete_patents(self) -> DataFrame:
        """Patent rows set aside for missing a value the target requires, with the ``missing`` columns.

        They carry the labels after the run's last one; neither they nor their child rows are written.
        """
        aside = ch.with_party_count(self.validated().where(F.col("reason") == TARGET_CONSTRAINT))
        _, last_label, last_author = self.last_numbers()
        starts = number_accepted(aside, last_label + 1, last_author + 1, self.ranges)
        rows = ch.per_copy(aside.join(starts, POSITION), self.prefix)
        return rows.select("label", "missing")

    def import_log(self) -> DataFrame:
        """``Label``, ``PublicationNumber`` of each imported record, in label order."""
        return (self.patents().select("label_no", F.col("label").alias("Label"),
                                      F.col("patent_number").alias("PublicationNumber"))
                .orderBy("label_no").drop("label_no"))

    def write_import_log(self, path: str) -> None:
        """Replace the import log at ``path``: headed CSV, lines in label order."""
        write_csv(self.import_log(), path)

    def write_unmatched_codes(self, path: str) -> None:
        """Replace the unmatched codes file at ``path``: one ``Code`` per occurrence, in source order.

        A NULL code is written as a quoted empty value, since readers skip an empty line.
        """
        codes = self.unmatched_codes().orderBy(*POSITION, "copy_no", "position")
        write_csv(codes.select(F.coalesce("Code", F.lit("")).alias("Code")), path)

    def summary(self) -> DataFrame:
        """Processed, migrated and failed record counts (copies included)."""
        v = self.validated()
        return v.agg(F.sum("copies").cast("long").alias("processed"),
                     F.sum(F.when(F.col("reason").isNull(), F.col("copies")).otherwise(0))
                     .cast("long").alias("migrated")).select(
            "processed", "migrated", (F.col("processed") - F.col("migrated")).alias("failed"))

    def diagnostics(self) -> DataFrame:
        """Logged rejects, no-party warnings and unknown-language warnings, one line each.

        Warnings need no labels, so they come from the validated records
        directly and the report never waits for numbering.
        """
        v = self.validated()
        langs = ch.unknown_language_copies(v.where(F.col("reason").isNull()), self.lookups,
                                           ["pn", "country_code", "kind_code"])
        return diagnostics_lines(v, langs)

    # Running -----------------------------------------------------------------------

    def run(self, target: ParquetTarget, batch_id: str | None = None,
            stop_after: int | None = None, keep_rejected: bool = False,
            replayed: list[str] | None = None) -> dict:
        """Write the batch with its audit outputs, then commit it.

        Without a batch ID the run is a new batch; pass the ID of an earlier
        one only to retry it. With ``keep_rejected`` the rejected records wait
        in the target for a replay; ``replayed`` are the attempts whose waiting
        records this run took as input. Returns the batch ID, the tables
        written and the folder of each audit output.
        """
        batch_id = batch_id or self.batch_id or new_batch_id(self.run_ts)
        # Validation feeds numbering, diagnostics and the summary, and the numbered
        # records feed seven tables: keep both for the run. Cached frames keep their
        # partitioning by source position, so the payload is not shuffled again.
        validated = self.validated().persist(StorageLevel.MEMORY_AND_DISK)
        numbered = self.numbered().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tables = self.tables()
            attempt = target.write_batch(batch_id, tables, stop_after=stop_after, numbers=self.last_numbers(),
                                         audit=lambda attempt: self._write_audit(target, attempt, keep_rejected),
                                         replayed=replayed)
        finally:
            numbered.unpersist()
            validated.unpersist()
        return {"batch_id": batch_id, "tables": [name for name in WRITE_ORDER if name in tables],
                "audit": {name: target.audit_path(attempt, name) for name in AUDIT_OUTPUTS}}

    def last_numbers(self) -> tuple[str, int, int]:
        """Label prefix, last label number and last author ID that this run uses."""
        n = self.numbered()
        row = n.agg(F.max(F.col("label_start") + F.col("copies") - 1),
                    F.max(F.col("author_start") + F.col("copies") * F.col("n_parties") - 1)).first()
        return (self.prefix, self.first_label - 1 if row[0] is None else row[0],
                self.first_author - 1 if row[1] is None else row[1])

    def _write_audit(self, target: ParquetTarget, attempt: str, keep_rejected: bool) -> None:
        self.write_import_log(target.audit_path(attempt, "import_log"))
        self.write_unmatched_codes(target.audit_path(attempt, "unmatched_codes"))
        self.diagnostics().write.parquet(target.audit_path(attempt, "diagnostics"))
        self.summary().write.parquet(target.audit_path(attempt, "summary"))
        (self.patents().select("label", F.col("patent_number").alias("publication_number"), *POSITION)
         .write.parquet(target.audit_path(attempt, "positions")))
        if keep_rejected:
            target.keep_waiting(attempt, expand_copies(self.validated().where(F.col("reason").isNotNull())))


def reject_message() -> F.Column:
    """Message text of a reject reason, with the record's values filled in."""
    expr = None
    for reason, text in REJECT_MESSAGES.items():
        parts = []
        rest = text
        while "{" in rest:
            head, tail = rest.split("{", 1)
            name, rest = tail.split("}", 1)
            value = F.col("foreign_abstract_lang") if name == "lang" else F.col(name)
            parts += [F.lit(head), F.coalesce(value.cast("string"), F.lit(""))]
        parts.append(F.lit(rest))
        msg = F.concat(*parts)
        cond = F.col("reason") == reason
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr


def diagnostic_line(message: F.Column) -> F.Column:
    """``pn: country: kind: message`` with NULL shown as empty."""
    return F.concat_ws(": ", *[F.coalesce(F.col(c), F.lit("")) for c in ("pn", "country_code", "kind_code")],
                       message)


def diagnostics_lines(validated: DataFrame, unknown_langs: DataFrame | None) -> DataFrame:
    """Diagnostics of a run from validated positions (with ``copies``) and the
    unknown languages of accepted record copies (with ``pn``, ``country_code``
    and ``kind_code``)."""
    cols = [*POSITION, "severity", "reason", "line"]
    rejects = (expand_copies(validated.where(F.col("logged")))
               .select(*POSITION, F.lit("reject").alias("severity"), "reason",
                       diagnostic_line(reject_message()).alias("line")))
    no_parties = (expand_copies(validated.where(
        F.col("assignees").isNotNull() & F.col("inventors").isNotNull()
        & (F.size("assignees") == 0) & (F.size("inventors") == 0)))
        .select(*POSITION, F.lit("warning").alias("severity"), F.lit("NO_PARTIES").alias("reason"),
                diagnostic_line(F.lit("Record names no assignee and no inventor")).alias("line")))
    out = rejects.select(*cols).unionByName(no_parties.select(*cols))
    if unknown_langs is not None:
        langs = (unknown_langs
                 .select(*POSITION, F.lit("warning").alias("severity"),
                         F.lit("UNKNOWN_LANGUAGE").alias("reason"),
                         diagnostic_line(F.concat(F.lit("Add language "), F.coalesce(F.col("lang"), F.lit("")),
                                                  F.lit(" to the language codes"))).alias("line")))
        out = out.unionByName(langs.select(*cols))
    return out
