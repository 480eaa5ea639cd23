"""Properties of the import that must hold for any input."""

from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import functions as F

from patmill.functions.keys import POSITION
from patmill.operators.numbering import previous_row, running_before, running_sums
from patmill.operators.records import expand_copies
from patmill.plans.import_run import ImportPlan
from patmill.sources.tables import ImportInputs
from patmill.sources.xml_exports import scan_patent_xml
from tests.fixtures import make_inputs, record, records


def test_running_sums_match_a_global_ranking(spark):
    keys = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("int").alias("file_idx"), (F.col("id") / 7).cast("long").alias("family_pos"),
        F.lit(0).alias("patent_pos"), ((F.col("id") * 13) % 5 + 1).alias("w"))
    expected = {(r.file_idx, r.family_pos): r.before for r in keys.toPandas()
                .sort_values(POSITION).assign(before=lambda d: d.w.cumsum() - d.w).itertuples()}
    for ranges in (1, 3, 16):
        got = {(r.file_idx, r.family_pos): r.w_before
               for r in running_sums(keys, POSITION, ["w"], ranges).collect()}
        assert got == expected


def test_running_max_matches_a_brute_force_scan(spark):
    # Values repeat and some are NULL; the first row has nothing before it.
    rows = [(i, None if i % 11 == 3 else (i * 37) % 101) for i in range(400)]
    keys = spark.createDataFrame(rows, "k int, v int")
    expected = {}
    best = None
    for k, v in rows:
        expected[k] = best
        if v is not None:
            best = v if best is None else max(best, v)
    for ranges in (1, 4, 9):
        got = {r.k: r.v_before for r in running_before(keys, ["k"], {"v": "max"}, ranges).collect()}
        assert got == expected


def test_previous_row_matches_a_sorted_scan_with_a_hot_key(spark):
    # One key holds most rows, so it spans several ranges.
    rows = [("hot" if i % 4 else f"k{i % 13}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, n int")
    ordered = sorted(rows)
    expected = {r: (None if i == 0 else ordered[i - 1]) for i, r in enumerate(ordered)}
    for ranges in (1, 5, 11):
        got = {(r.key, r.n): (None if r.prev is None else (r.prev.key, r.prev.n))
               for r in previous_row(df, ["key", "n"], ["key", "n"], ranges).collect()}
        assert got == expected


def test_hot_copy_groups_are_split_but_whole(spark):
    df = spark.createDataFrame([(0, 0, 0, 1), (0, 1, 0, 2500), (0, 2, 0, 7)],
                               "file_idx int, family_pos long, patent_pos int, copies long")
    out = expand_copies(df, chunk=100)
    counts = {r.family_pos: (r.n, r.lo, r.hi) for r in out.groupBy("family_pos").agg(
        F.count(F.lit(1)).alias("n"), F.min("copy_no").alias("lo"), F.max("copy_no").alias("hi")).collect()}
    assert counts == {0: (1, 1, 1), 1: (2500, 1, 2500), 2: (7, 1, 7)}
    assert out.select("family_pos", "copy_no").distinct().count() == 2508


def test_accepted_plus_rejected_is_input_and_labels_have_no_gaps(spark, data_dir):
    inputs = ImportInputs.from_folder(spark, f"{data_dir}/odd")
    plan = ImportPlan.prepare(inputs)
    total = inputs.records.count()
    summary = plan.summary().first()
    assert summary.processed == total and summary.migrated + summary.failed == total
    numbers = sorted(r.label_no for r in plan.patents().select("label_no").collect())
    assert numbers == list(range(plan.first_label, plan.first_label + summary.migrated))
    authors = sorted(r.author_id for r in plan.party_rows().select("author_id").collect())
    assert authors == list(range(plan.first_author, plan.first_author + len(authors)))


def test_numbering_does_not_depend_on_partitioning(spark, data_dir):
    inputs = ImportInputs.from_folder(spark, f"{data_dir}/odd")
    a = ImportPlan.prepare(inputs, ranges=1).import_log().collect()
    b = ImportPlan.prepare(inputs, ranges=13).import_log().collect()
    assert a == b


def test_repeated_rows_get_their_own_labels(spark):
    row = record(pn="US7")
    plan = ImportPlan.prepare(make_inputs(spark, records(spark, [row, row, record(family_pos=1, pn="US8")])))
    got = sorted((r.label, r.patent_number, r.copy_no) for r in plan.patents().collect())
    assert got == [("PB000042", "US7 A1", 1), ("PB000043", "US7 A1", 2), ("PB000044", "US8 A1", 1)]


def _to_xml(rec) -> str:
    """Render one made-up record as a Family element, the way an export writes it."""
    def el(tag, text):
        return "" if text is None else f"<{tag}>{escape(text)}</{tag}>"

    def container(tag, items, render):
        if items is None:
            return ""
        return f"<{tag}>" + "".join(render(x) for x in items) + f"</{tag}>"

    def lang_text(tag):
        return lambda x: (f"<{tag}" + ("" if x["lang"] is None else f" lang={quoteattr(x['lang'])}")
                          + f">{escape(x['text'])}</{tag}>")

    def party(tag):
        return lambda x: f"<{tag}>{el('Name', x['name'])}{el('Address', x['address'])}</{tag}>"

    pn = "" if rec[5] is None else f" pn={quoteattr(rec[5])}"
    body = (el("CountryCode", rec[6]) + el("KindCode", rec[7]) + el("PublicationDate", rec[8])
            + container("Titles", rec[9], lang_text("Title"))
            + container("Abstracts", rec[10], lang_text("Abstract"))
            + container("Descriptions", rec[11], lambda x: f"<Description lang={quoteattr(x)}>text</Description>")
            + container("Priorities", rec[12],
                        lambda x: f"<Priority>{el('Number', x['number'])}{el('Date', x['date'])}</Priority>")
            + container("AssigneeDetails", rec[13], party("Assignee"))
            + container("InventorDetails", rec[14], party("Inventor"))
            + "<Note>ignored</Note>"
            + container("IPCs", rec[15], lambda x: f"<IPC>{escape(x)}</IPC>")
            + container("CPCs", rec[16], lambda x: f"<CPC>{escape(x)}</CPC>"))
    return f"<Patent{pn}>\n  {body}\n</Patent>"


def test_xml_round_trip(spark):
    rows = [
        record(family_pos=0, patent_pos=0),
        record(family_pos=0, patent_pos=1, pn="", titles=(("fr", "  spaced  <b>x</b> & y "), (None, "")),
               abstracts=(), assignees=(), inventors=(("Ann", ""), ("Bob", None)), ipcs=(), cpcs=("C1", "")),
        record(family_pos=1, pn=None, country=None, kind=None, date=None, titles=None, abstracts=None,
               descriptions=None, priorities=None, assignees=None, inventors=None, ipcs=None, cpcs=None),
        record(family_pos=2, descriptions=(), priorities=(("P9", None), (None, "20200101")),
               titles=(("kr", "곙괍걺 éè"), ("en", "line\nbreak\ttab")),
               abstracts=(("en", "raw\x00nul\x01 and\r\ncr \u0085 kept"),)),
        record(family_pos=3, titles=(("en", "   "), ("fr", "\n\t ")), abstracts=(("en", " "),),
               assignees=(("Acme", "  "),), inventors=((" ", "\n"),), ipcs=(" ",), cpcs=("C1", "\t")),
    ]
    families = {}
    for r in rows:
        families.setdefault(r[2], []).append(_to_xml(r))
    xml = [("export.xml", pos, f'<Family id="F{pos}">' + "".join(items)
           + "</Family>")
           for pos, items in families.items()]
    parsed = scan_patent_xml(spark.createDataFrame(xml, "file_name string, family_pos long, xml string"))
    expected = records(spark, rows).drop("file_idx", "exported_at")
    cols = expected.columns
    got = sorted(tuple(r) for r in parsed.select(*cols).collect())
    want = sorted(tuple(r) for r in expected.select(*cols).collect())
    assert got == want
