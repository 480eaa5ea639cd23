"""Lookup CSV and dimension readers on small hand-written files (values made up)."""

from patmill.sources.dimension import file_dimension
from patmill.sources.lookup_csv import scan_lookup_csv


def test_lookup_csv_text_rules(spark, scratch):
    path = f"{scratch}/JournalKeys.csv"
    content = ('CountryCode,KindCode,Journal_ID\r\n'
               'US,A1,J-1\r\n'
               'FR,,J-2\r\n'
               '"E,S","T""3",J-3\r\n'
               'JP,U1\r\n'
               'CA,B1,J-5,extra')
    with open(path, "w", newline="") as fh:
        fh.write(content)
    rows = [tuple(r) for r in scan_lookup_csv(spark, path).collect()]
    assert rows == [("US", "A1", "J-1"), ("FR", "", "J-2"), ("E,S", "T3", "J-3"), ("JP", "U1", ""),
                    ("CA", "B1", "J-5")]
    assert scan_lookup_csv(spark, path).columns == ["CountryCode", "KindCode", "Journal_ID"]


def test_dimension_columns_and_filter(spark):
    df = spark.createDataFrame([("J1", "One", 1), ("J2", None, None)],
                               "journal_id string, journal_name string, publisher_id long")
    assert [tuple(r) for r in file_dimension(df).collect()] == [("J1", "One", 1), ("J2", None, None)]
    assert [tuple(r) for r in file_dimension(df, ["journal_id"], "publisher_id = 1").collect()] == [("J1",)]


def test_export_files_number_families_in_document_order(spark, scratch):
    from patmill.sources.xml_exports import read_export_files
    paths = []
    for f, n in enumerate([700, 3, 1200]):
        path = f"{scratch}/export{f}.xml"
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("<Export>\n")
            for i in range(n):
                fh.write(f'<Family id="F{i}"><Patent pn="P{f}_{i}"><CountryCode>US</CountryCode></Patent>'
                         f'<Patent pn="Q{f}_{i}"/></Family>\n')
            fh.write("</Export>\n")
        paths.append(path)
    # Given out of name order: file_idx follows the list, not the names.
    order = [paths[2], paths[0], paths[1]]
    rows = read_export_files(spark, order).select("file_idx", "family_pos", "patent_pos", "pn").collect()
    assert len(rows) == 2 * (700 + 3 + 1200)
    source = {0: 2, 1: 0, 2: 1}
    for r in rows:
        assert r.pn == ("P" if r.patent_pos == 0 else "Q") + f"{source[r.file_idx]}_{r.family_pos}"


# Made-up families with what an export may hold inside its text.
ODD_TEXT = [
    ("<Title lang='en'>H<sub>2</sub>O <i>and <b>salt</b></i> water</Title>", "H2O and salt water"),
    ("<Title lang='en'>before <!-- a <b> note --> after</Title>", "before  after"),
    ("<Title lang='en'>a<![CDATA[ <b> & ]]>c</Title>", "a <b> & c"),
    ("<Title lang='a>b'>  ~ A\x00\x0b\r\x1f</Title>", "  ~ A\x00\x0b\r\x1f"),
    ("<Title lang='en'>  </Title>", "  "),
    ("<Title lang='en'/>", ""),
    ("<Title>\uf8ff \uf001 \uf8ffA \uf8ff_ \uf8ff\x00</Title>", "\uf8ff \uf001 \uf8ffA \uf8ff_ \uf8ff\x00"),
    ("<Title>x &lt;sub&gt; &amp; y</Title>", "x <sub> & y"),
]


def test_family_text_is_kept_exactly(spark):
    from patmill.sources.xml_exports import scan_patent_xml
    rows = [("f.xml", i, f"<Family><Patent pn='P'><Titles>{title}<Title lang='z'>last</Title></Titles></Patent></Family>")
            for i, (title, _) in enumerate(ODD_TEXT)]
    families = spark.createDataFrame(rows, "file_name string, family_pos long, xml string")
    got = {r.family_pos: [t.text for t in r.titles] for r in scan_patent_xml(families).collect()}
    assert got == {i: [text, "last"] for i, (_, text) in enumerate(ODD_TEXT)}


def test_export_files_of_equal_name_and_malformed_families(spark, scratch):
    import os
    from patmill.sources.xml_exports import UNREADABLE, read_export_files
    paths = []
    for folder in ("one", "two"):
        os.mkdir(f"{scratch}/{folder}")
        paths.append(f"{scratch}/{folder}/my file+%41.xml")
        with open(paths[-1], "w", encoding="utf-8") as fh:
            fh.write(f'<Export><Family id="0"/><Family><Patent pn="{folder}"/></Family>'
                     f'<Family><Patent pn="bad"></Family><Family><Patent pn="{folder}2"/></Family></Export>')
    rows = read_export_files(spark, paths).select("file_idx", "family_pos", "pn").collect()
    assert sorted(map(tuple, rows)) == [(0, 0, "one"), (0, 2, "one2"), (1, 0, "two"), (1, 2, "two2")]
    bad = read_export_files(spark, paths, report_unreadable=True).where(f"patent_pos = {UNREADABLE}")
    assert sorted((r.file_idx, r.family_pos, r.pn) for r in bad.collect()) == [(0, 1, None), (1, 1, None)]
