"""Small hand-built lookups and records for rule tests (all values made up)."""

from __future__ import annotations

from patmill.schemas import RECORD
from patmill.sources.tables import ImportInputs

COUNTRIES = ["US", "WO", "EP", "CA", "FR", "JP", "ES"]


def journal_key_rows():
    rows = []
    for c in COUNTRIES:
        rows += [(c, "A1", f"J-{c}-A"), (c, "B1", f"J-{c}-B"), (c, "", f"J-{c}-D")]
    rows += [("US", "AA", "J-US-A"), ("JP", "U1", "MC#N/A"), ("FR", "", "J-FR-D")]
    return rows


def journal_rows():
    out = []
    for i, c in enumerate(COUNTRIES, start=1):
        for suffix in ("A", "B", "D"):
            out.append((f"J-{c}-{suffix}", f"Journal J-{c}-{suffix}", i))
    return out


LANGUAGE_ROWS = [
    ("en", "en", "English", "latin"), ("fr", "fr", "French", "latin"), ("de", "de", "German", "latin"),
    ("es", "es", "Spanish", "latin"), ("jp", "ja", "Japanese", "non-Latin"), ("ma", "mt", "Maltese", "latin"),
]
KIND_ROWS = [("US", "AA", "A1"), ("CA", "AA", "A1"), ("EP", "A1", "A1"), ("US", "", "")]


def thesaurus_rows(mapping: dict[str, list[str]]):
    return [(code, *(ids + [""] * (7 - len(ids)))) for code, ids in mapping.items()]


def make_inputs(spark, records, thesaurus=None, loaded_labels=("PB000041",), next_author=100,
                journal_keys=None) -> ImportInputs:
    """Import inputs over the given records DataFrame and the fixture lookups."""
    th = thesaurus_rows(thesaurus or {"A23L1": ["1", "2"], "A23L2": ["2", "3"]})
    loaded = [(label, label, f"X{i} A1", None, 1) for i, label in enumerate(loaded_labels)]
    return ImportInputs(
        records=records,
        journal_keys=spark.createDataFrame(journal_keys or journal_key_rows(),
                                           "country_code string, kind_code string, journal_id string"),
        journal_catalog=spark.createDataFrame(journal_rows(),
                                              "journal_id string, journal_name string, publisher_id long"),
        language_codes=spark.createDataFrame(
            LANGUAGE_ROWS, "source_language_code string, gc_language_code string, language string, charset string"),
        kind_code_map=spark.createDataFrame(KIND_ROWS, "country_code string, kind_code string, gc_kind_code string"),
        thesaurus_codes=spark.createDataFrame(
            th, "patent_code string, id1 string, id2 string, id3 string, id4 string, id5 string, id6 string, id7 string"),
        loaded_patents=spark.createDataFrame(
            loaded, "label string, accession_number string, patent_number string, date_addition timestamp, "
                    "publication_id long"),
        loaded_authors=spark.createDataFrame([(next_author - 1, "Someone")], "author_id long, author_name string"),
    )


RECORD_DDL = ("file_name string, file_idx int, family_pos long, patent_pos int, exported_at timestamp_ntz, "
              + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD.fields))


def record(file_idx=0, family_pos=0, patent_pos=0, pn="US1", country="US", kind="A1", date="20220101",
           titles=(("en", "A title"),), abstracts=(("en", "An abstract"),), descriptions=("en",),
           priorities=(("P1", "20200101"),), assignees=(("Acme", None),), inventors=(("Ann", "Town"),),
           ipcs=("A23L1",), cpcs=()):
    """One record row; pass None for an absent list."""
    def lst(v, f=lambda x: x):
        return None if v is None else [f(x) for x in v]
    return ("export.xml", file_idx, family_pos, patent_pos, None, pn, country, kind, date,
            lst(titles, lambda t: {"lang": t[0], "text": t[1]}),
            lst(abstracts, lambda t: {"lang": t[0], "text": t[1]}),
            lst(descriptions), lst(priorities, lambda t: {"number": t[0], "date": t[1]}),
            lst(assignees, lambda t: {"name": t[0], "address": t[1]}),
            lst(inventors, lambda t: {"name": t[0], "address": t[1]}),
            lst(ipcs), lst(cpcs))


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_DDL)
