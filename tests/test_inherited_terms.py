"""Terms of related codes against a plain search over the whole thesaurus."""

import random

from patmill.plans.term_suggestions import inherit_thesaurus_terms, inherited_terms
from tests.fixtures import record, records

KEYS = {"group": lambda c: c.split("/")[0], "subclass": lambda c: c[:4] if len(c) > 3 else None,
        "class": lambda c: c[:3] if len(c) > 2 else None}


def fold(code):
    return code.rstrip(" ").lower()


def plain_terms(codes, thesaurus):
    """Level and number of codes for each term of one record."""
    found = {}
    for code in {fold(c) for c in codes if c is not None}:
        for place, (level, key) in enumerate(KEYS.items()):
            rows = [ids for other, ids in thesaurus if other is not None and key(code) is not None and key(fold(other)) == key(code)]
            if rows:
                for term in {i for ids in rows for i in ids if i}:
                    found.setdefault(term, []).append((place, level))
                break
    return {(term, min(levels)[1], len(levels)) for term, levels in found.items()}


def test_terms_equal_a_plain_search(spark):
    rng = random.Random(3)

    def code():
        return rng.choice([None, "", "A", "A0", "a01 ", *(f"{rng.choice('ABab')}0{rng.randint(1, 3)}{rng.choice('KLM')}{rng.randint(1, 4)}/{rng.randint(0, 9)}"
                                                          for _ in range(12))])

    thesaurus = [(code(), [rng.choice([None, "", *(f"T{i}" for i in range(9))]) for _ in range(7)]) for _ in range(14)]
    rows = [record(0, i, 0, ipcs=[code() for _ in range(rng.randint(0, 4))], cpcs=rng.choice([None, [code()]])) for i in range(60)]
    table = spark.createDataFrame([(c, *ids) for c, ids in thesaurus], "patent_code string, " + ", ".join(f"id{i} string" for i in range(1, 8)))
    found = [tuple(r) for r in inherited_terms(records(spark, rows + rows[:9]), table).collect()]
    expected = {(0, r[2], 0, *term) for r in rows for term in plain_terms([*r[-2], *(r[-1] or [])], thesaurus)}
    assert {r[4] for r in found} == set(KEYS)
    assert len(found) == len(expected) and set(found) == expected
    assert inherited_terms(records(spark, rows), table.limit(0)).count() == 0


def test_only_patents_without_terms_inherit(spark, data_dir):
    rows = inherit_thesaurus_terms(spark, f"{data_dir}/sf0.001")
    assert rows.columns == ["file_idx", "family_pos", "patent_pos", "thesaurus_id", "level", "codes"]
    assert [f.dataType.simpleString() for f in rows.schema] == ["int", "bigint", "int", "string", "string", "bigint"]
    assert rows.count() == rows.select("file_idx", "family_pos", "patent_pos", "thesaurus_id").distinct().count() > 0
