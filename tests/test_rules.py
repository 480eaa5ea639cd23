"""One hand-written case per tricky rule (all record values made up)."""

from pyspark.sql import functions as F

from patmill.functions import text as tx
from patmill.operators import children as ch
from patmill.operators import enrich
from patmill.operators.lookups import Lookups, check_unique_key
from patmill.operators.numbering import max_label, scalar
from patmill.plans.import_run import ImportPlan
from tests.fixtures import make_inputs, record, records


def validated(spark, rows, **kw):
    inputs = make_inputs(spark, records(spark, rows), **kw)
    return enrich.validate(inputs.records, Lookups.load(inputs))


def reasons(spark, rows):
    return [r.reason for r in validated(spark, rows).orderBy("family_pos").collect()]


def test_dangling_journal_id_blocks_default(spark):
    row = validated(spark, [record(country="JP", kind="U1")]).collect()[0]
    assert (row.journal_id, row.reason) == ("MC#N/A", "JOURNAL_NOT_FOUND")


def test_journal_keys_compare_exactly(spark):
    assert reasons(spark, [record(country="us", kind="A1")]) == ["NO_JOURNAL_ID"]


def test_country_default_journal(spark):
    row = validated(spark, [record(country="ES", kind="T3")]).collect()[0]
    assert (row.journal_id, row.used_default) == ("J-ES-D", True)


def test_reject_precedence(spark):
    rows = [
        record(family_pos=0, assignees=None, country=None),
        record(family_pos=1, country=None),
        record(family_pos=2, abstracts=(("mt", "only a translation"),)),
        record(family_pos=3, abstracts=(("fr", "un"), ("de", "ein"))),
        record(family_pos=4, abstracts=(("xx", "unknown"),)),
        record(family_pos=5, titles=()),
        record(family_pos=6, titles=(("jp", "title"),)),
        record(family_pos=7, pn=None),
        record(family_pos=8, priorities=()),
        record(family_pos=9, date="20220230"),
        record(family_pos=10, descriptions=None),
        record(family_pos=11, cpcs=None),
        record(family_pos=12, titles=((None, "x"), ("en", "y"))),
        record(family_pos=13, abstracts=(("en", "a"), (None, "b"))),
        record(family_pos=14, pn=""),
    ]
    assert reasons(spark, rows) == [
        "MALFORMED_PARTIES", "MALFORMED_KEYS", "NO_ABSTRACT", "MULTIPLE_FOREIGN_ABSTRACTS",
        "UNKNOWN_ABSTRACT_LANGUAGE", "NO_TITLE", "NON_LATIN_TITLE", "NO_PATENT_NUMBER",
        "MALFORMED_PRIORITIES", "BAD_PUBLICATION_DATE", "MALFORMED_LANGUAGES", "MALFORMED_CODES",
        "MALFORMED_TITLES", "MALFORMED_LANGUAGES", None]


def test_bad_publication_dates(spark):
    rows = [record(family_pos=i, date=d) for i, d in
            enumerate(["20220230", "2022101", "202210133", "00000101", "2023-05-04", "", None, "20240229"])]
    assert reasons(spark, rows) == ["BAD_PUBLICATION_DATE"] * 7 + [None]


def test_upper_case_en_title_is_foreign(spark):
    row = validated(spark, [record(titles=(("EN", "Shouted"),))]).collect()[0]
    assert (row.english_title, row.foreign_title, row.title_outcome) == (None, "Shouted", "foreign")


def test_abstract_by_script(spark):
    rows = [
        record(family_pos=0, abstracts=(("jp", "nihongo"), ("mt", "translated"))),
        record(family_pos=1, abstracts=(("jp", "nihongo"),)),
        record(family_pos=2, abstracts=(("fr", "texte"),)),
        record(family_pos=3, abstracts=(("mt", "t1"), ("en", "english"), ("en", "second"))),
    ]
    got = [(r.abstract, r.abstract_outcome) for r in validated(spark, rows).orderBy("family_pos").collect()]
    assert got == [("translated", "non_latin"), (None, "non_latin"), ("texte", "latin"), ("english", "english")]


def test_patent_number_keeps_raw_kind(spark):
    row = validated(spark, [record(pn="US5", country="US", kind="AA")]).collect()[0]
    assert row.patent_number == "US5 AA"


def test_languages_skip_mt_and_unknown(spark):
    inputs = make_inputs(spark, records(spark, [record(
        abstracts=(("en", "a"), ("mt", "b"), ("xx", "c"), ("en", "d"), ("ma", "e")), descriptions=())]))
    plan = ImportPlan.prepare(inputs)
    langs = [(r.entry_no, r.language_code) for r in plan.languages().orderBy("entry_no").collect()]
    assert langs == [(1, "en"), (2, "en"), (3, "mt")]
    assert [r.lang for r in plan.unknown_languages().collect()] == ["xx"]


def test_thesaurus_fold_stop_rule(spark):
    mapping = {"C1": ["1", "2", "3"], "C2": ["2", "4"], "C3": ["5", "", "6"], "C4": ["7", "7", "8"],
               "C5": ["4", "9"]}
    inputs = make_inputs(spark, records(spark, [record(ipcs=("C1", "C2", "C3"), cpcs=("C4", "C5"))]),
                         thesaurus=mapping)
    terms = ImportPlan.prepare(inputs).thesaurus_terms().orderBy("term_no").collect()
    assert [t.thesaurus_id for t in terms] == ["1", "2", "3", "5", "7", "4", "9"]


def test_fold_terms_expression(spark):
    df = spark.createDataFrame([([(1, ["1", "2", "3"]), (2, ["2", "4"]), (3, ["5", "", "6"]),
                                  (4, ["7", "7", "8"]), (5, ["4", "9"])],)],
                               "c array<struct<joint_position:int, ids:array<string>>>")
    assert df.select(ch.fold_terms(F.col("c"))).first()[0] == ["1", "2", "3", "5", "7", "4", "9"]


def test_max_label(spark):
    def best(labels):
        return scalar(max_label(spark.createDataFrame([(x,) for x in labels], "label string")))
    assert best([]) == 0
    assert best(["PB999999", "PB1000000", "PB000001X", "pb2000000", "MC3000000"]) == 1000000


def test_labels_after_large_numbers(spark):
    inputs = make_inputs(spark, records(spark, [record()]), loaded_labels=("PB999999", "PB1000000"))
    assert [r.label for r in ImportPlan.prepare(inputs).patents().collect()] == ["PB1000001"]
    inputs = make_inputs(spark, records(spark, [record()]), loaded_labels=())
    assert [r.label for r in ImportPlan.prepare(inputs).patents().collect()] == ["PB000001"]


def test_key_conflict_detected(spark):
    langs = spark.createDataFrame([("fr", "fr", "French", "latin"), ("FR ", "fr", "French", "latin")],
                                  "source_language_code string, gc_language_code string, language string, charset string")
    out = check_unique_key({"language_codes": langs}).collect()
    assert [(r.folded_key, r.n) for r in out] == [("fr", 2)]


def test_text_cleaning(spark):
    df = spark.createDataFrame([("a\tb\u0085",), (None,), ("Î±-amylase 5Â°C 2Ã—3",), ("ÎÂ±",),
                                ("<i>a</i><smallcaps>b</smallcaps><br />",), ('<math id="1">x</math><br/>',)],
                               "t string")
    got = df.select(tx.strip_control_chars(F.col("t")).alias("s"), tx.repair_mojibake(F.col("t")).alias("m"),
                    tx.normalize_markup(F.col("t")).alias("n")).collect()
    assert got[0].s == "ab" and got[1].s == ""
    assert got[2].m == "α-amylase 5°C 2x3" and got[3].m == "Î±" and got[1].m is None
    assert got[4].n == "<italic>a</italic>B"
    assert got[5].n == '<math id="1">x</math><br/>'
