"""A small export file through the whole import, checking every output."""

from datetime import datetime

from pyspark.sql import functions as F

from patmill.plans.import_run import ImportPlan
from patmill.sinks.target import ParquetTarget
from patmill.sources.xml_exports import read_export_files
from tests.fixtures import make_inputs

# A made-up export file with one rejected and one accepted patent.
GOLDEN_XML = """<Export>
  <Family>
    <Patent pn="ZZ1">
      <CountryCode>ZZ</CountryCode><KindCode>A1</KindCode>
      <AssigneeDetails/><InventorDetails/>
    </Patent>
    <Patent pn="FR2">
      <CountryCode>FR</CountryCode><KindCode>T3</KindCode>
      <PublicationDate>20220307</PublicationDate>
      <Titles><Title lang="fr">Four</Title><Title lang="mt">Oven</Title></Titles>
      <Abstracts>
        <Abstract lang="fr">Un four.</Abstract><Abstract lang="mt">An oven.</Abstract>
      </Abstracts>
      <Descriptions><Description lang="xx"/><Description lang="jp"/></Descriptions>
      <Priorities>
        <Priority><Number>P3</Number><Date>20210101</Date></Priority>
        <Priority><Number>P2</Number><Date>20200505</Date></Priority>
        <Priority><Number>P1</Number><Date>20200505</Date></Priority>
      </Priorities>
      <AssigneeDetails>
        <Assignee><Name>Example SA</Name><Address>Lyon</Address></Assignee>
      </AssigneeDetails>
      <InventorDetails>
        <Inventor><Name>Inventor One</Name></Inventor>
        <Inventor><Name>Inventor One</Name><Address/></Inventor>
      </InventorDetails>
      <IPCs><IPC>A23L1</IPC><IPC>Z99</IPC></IPCs>
      <CPCs><CPC>A23L2</CPC><CPC>Z99</CPC></CPCs>
    </Patent>
  </Family>
</Export>
"""
RUN_TS = datetime(2026, 1, 2, 3, 4, 5)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_golden_import(spark, scratch):
    path = f"{scratch}/export.xml"
    with open(path, "w") as fh:
        fh.write(GOLDEN_XML)
    records = read_export_files(spark, [path]).withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    inputs = make_inputs(spark, records)
    target = ParquetTarget(spark, f"{scratch}/target")
    plan = ImportPlan.prepare(inputs, run_ts=RUN_TS, target=target)
    result = plan.run(target, batch_id="golden")

    patents = target.committed("patents").collect()
    assert len(patents) == 1
    p = patents[0]
    assert (p.label, p.accession_number, p.patent_number, p.journal_id, p.publisher_id) == \
        ("PB000042", "PB000042", "FR2 T3", "J-FR-D", 5)
    assert p.abstract == "Un four. Translation: An oven."
    assert (p.english_title, p.foreign_title) == (None, "Four")
    assert p.patent_priority == "P2 (20200505)"
    assert str(p.date_published) == "2022-03-07"
    assert (p.publication_date_year, p.publication_date_month, p.publication_date_day) == (2022, 3, 7)
    assert (p.document_type, p.section, p.subsection, p.included_status, p.source_id) == ("Patent", "V", None, 0, 3)
    assert p.date_addition == RUN_TS and p.date_received == RUN_TS

    assert rows(target.committed("authors"), "author_id", "author_name") == [
        (100, "Example SA"), (101, "Inventor One"), (102, "Inventor One")]
    assert rows(target.committed("patent_authors"), "label", "author_id", "author_type", "entry_no") == [
        ("PB000042", 100, "pa", 1), ("PB000042", 101, "pi", 1), ("PB000042", 102, "pi", 2)]
    assert rows(target.committed("addresses"), "author_id", "address") == [(100, "Lyon")]
    assert rows(target.committed("languages"), "entry_no", "summary_source", "language_code", "language") == [
        (1, "o", "ja", "Japanese"), (1, "u", "fr", "French")]
    assert rows(target.committed("controlled_major"), "thesaurus_id") == [("1",), ("2",)]
    assert rows(target.committed("classification_codes"), "code", "code_type") == sorted(
        [("A23L1", "IPC"), ("Z99", "IPC"), ("A23L2", "CPC"), ("Z99", "CPC")])

    log = spark.read.option("header", True).csv(result["audit"]["import_log"]).collect()
    assert [tuple(r) for r in log] == [("PB000042", "FR2 T3")]
    unmatched = spark.read.option("header", True).csv(result["audit"]["unmatched_codes"]).collect()
    assert [tuple(r) for r in unmatched] == [("Z99",), ("Z99",)]

    diag = rows(spark.read.parquet(result["audit"]["diagnostics"]), "severity", "reason", "line")
    assert diag == [
        ("reject", "NO_JOURNAL_ID", "ZZ1: ZZ: A1: Add a journal key for this country and kind"),
        ("warning", "NO_PARTIES", "ZZ1: ZZ: A1: Record names no assignee and no inventor"),
        ("warning", "UNKNOWN_LANGUAGE", "FR2: FR: T3: Add language xx to the language codes"),
    ]
    summary = spark.read.parquet(result["audit"]["summary"]).collect()[0]
    assert (summary.processed, summary.migrated, summary.failed) == (2, 1, 1)
    assert result["tables"][:2] == ["authors", "patents"]


def test_second_run_continues_numbering(spark, scratch):
    path = f"{scratch}/export.xml"
    with open(path, "w") as fh:
        fh.write(GOLDEN_XML)
    records = read_export_files(spark, [path]).withColumn("exported_at", F.lit(None).cast("timestamp_ntz"))
    target = ParquetTarget(spark, f"{scratch}/target")
    for batch in ("first", "second"):
        plan = ImportPlan.prepare(make_inputs(spark, records), run_ts=RUN_TS, target=target, batch_id=batch)
        plan.run(target)
    assert rows(target.committed("patents"), "label") == [("PB000042",), ("PB000043",)]
    assert rows(target.committed("authors"), "author_id")[-1] == (105,)
    # Retrying a committed batch replaces it with the same numbers instead of adding rows.
    plan = ImportPlan.prepare(make_inputs(spark, records), run_ts=RUN_TS, target=target, batch_id="second")
    plan.run(target)
    assert rows(target.committed("patents"), "label") == [("PB000042",), ("PB000043",)]
