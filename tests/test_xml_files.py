"""Whole export files, damaged ones among them (all content made up)."""

import os

import pytest

from patmill.functions.xml_text import families_of, xml_problem
from patmill.sources.xml_exports import UNREADABLE, malformed_families, read_whole_files

PATENT = """<Family id="1"><Patent pn="{pn}"><CountryCode>US</CountryCode><KindCode>A1</KindCode>
<PublicationDate>20220101</PublicationDate><Titles><Title lang="en">Tea</Title></Titles>
<Abstracts><Abstract lang="en">Tea &amp; milk</Abstract></Abstracts><Descriptions/>
<Priorities><Priority><Number>P1</Number><Date>20200101</Date></Priority></Priorities>
<AssigneeDetails/><InventorDetails/><IPCs/><CPCs/></Patent></Family>"""


@pytest.mark.parametrize("text", [
    "", "<a>", "<a></b>", "<a/><b/>", "<a>&</a>", "<a>&none;</a>", "<p:a/>", "<a>\x0b</a>", "<a>\x00</a>", "<a b='1' b='2'/>"])
def test_malformed(text):
    assert xml_problem(text.encode())


@pytest.mark.parametrize("text", ["<a/>", "<a>\t\n\x85é</a>", "<a xmlns:p='u'><p:b/></a>", "<!-- x --><a>&lt;</a>\n"])
def test_well_formed(text):
    assert xml_problem(text.encode()) is None


def test_only_families_inside_the_root_count():
    text = "<r><Family/><!-- <Family> --><Family a='>'>é<Family>x</Family></Family ><x><Family>y</Family></x></r>"
    assert families_of(text.encode()) == ["<Family/>", "<Family a='>'>é<Family>x</Family></Family >"]


def test_report_lists_malformed_families_only(spark):
    families = spark.createDataFrame([("a.xml", 0, "<Family/>"), ("a.xml", 1, "<Family>"), ("b.xml", 0, None)],
                                     "file_name string, family_pos long, xml string")
    found = malformed_families(families).collect()
    assert sorted((r.file_name, r.family_pos) for r in found) == [("a.xml", 1), ("b.xml", 0)]
    assert all(r.problem for r in found)


def test_files_in_any_encoding_and_with_entities_of_their_own(spark, scratch):
    text = PATENT.replace("Tea</Title>", "Crème</Title>")
    family = "<r>" + text + "</r>"
    head = "<?xml version='1.0' encoding='{}'?>"
    entities = "<!DOCTYPE r [<!ENTITY maker 'A &#38;#38; B'><!ENTITY place '<Address>Nice</Address>'>]>"
    party = "<AssigneeDetails><Assignee><Name>&maker;\r\n&#13;</Name>&place;</Assignee></AssigneeDetails>"
    contents = {
        "utf-16": family.format(pn="U1").encode("utf-16"),
        "utf-16-be": (head.format("UTF-16") + family.format(pn="U2")).encode("utf-16-be"),
        "latin": (head.format("ISO-8859-1") + family.format(pn="U3")).encode("latin-1"),
        "japanese": (head.format("Shift_JIS") + PATENT.format(pn="U4").replace("Tea</Title>", "茶</Title>")).encode("shift_jis"),
        "entities": (entities + family.format(pn="&lt;U5 a='>'").replace("<AssigneeDetails/>", party)).encode(),
        "undeclared": family.format(pn="U6").encode("latin-1"),
        "unknown": (head.format("none-such") + family.format(pn="U7")).encode(),
        "undefined": family.format(pn="U8").replace("Crème", "&maker;").encode(),
    }
    contents["japanese"] = contents["japanese"].replace(b"?><Family", b"?><r><Family") + b"</r>"
    for name, data in contents.items():
        with open(f"{scratch}/{name}.xml", "wb") as file:
            file.write(data)
    rows = read_whole_files(spark, [f"{scratch}/{name}.xml" for name in contents]).collect()
    found = {list(contents)[r.file_idx]: (r.pn, r.titles and r.titles[0].text) for r in rows}
    assert found == {"utf-16": ("U1", "Crème"), "utf-16-be": ("U2", "Crème"), "latin": ("U3", "Crème"), "japanese": ("U4", "茶"),
                     "entities": ("<U5 a='>'", "Crème"), "undeclared": (None, None), "unknown": (None, None), "undefined": (None, None)}
    assert [r.patent_pos == UNREADABLE for r in sorted(rows, key=lambda r: r.file_idx)] == [False] * 5 + [True] * 3
    party, = next(r.assignees for r in rows if r.file_idx == 4)
    assert party.name.split() == ["A", "&", "B"] and party.address == "Nice"
