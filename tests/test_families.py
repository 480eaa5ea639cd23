"""Patent families and inventors against a plain search over all pairs."""

import random
import re

from patmill.operators import families
from patmill.operators.components import groups_by_shared_keys
from patmill.operators.families import patent_families, resolve_inventors
from tests.fixtures import record, records


def plain_groups(items: list, linked) -> dict:
    """Smallest item each item reaches over ``linked`` pairs."""
    first = {}
    for start in sorted(items):
        if start in first:
            continue
        reached, todo = {start}, [start]
        while todo:
            here = todo.pop()
            found = [i for i in items if i not in reached and linked(here, i)]
            reached.update(found)
            todo += found
        first.update(dict.fromkeys(reached, start))
    return first


def random_rows(rng: random.Random) -> list[tuple]:
    """Made-up records whose numbers and names often agree."""
    people = ["Vela, Ugo", "UGO Vela", "Ana  Ruiz", "Émile-Zoé", "émile zoé", "Li", "", None, "--", "Bo Ek"]
    rows = []
    for file_idx in range(2):
        for family in range(25):
            for pos in range(rng.choice([1, 1, 2])):
                numbers = rng.choices([None, "", *range(60)], k=rng.randint(0, 2))
                rows.append(record(
                    file_idx, family, pos, pn=rng.choice([None, "", *map(str, range(80))]),
                    priorities=[(None if n is None else str(n), "1") for n in numbers] if rng.random() < .9 else None,
                    inventors=[(p, None) for p in rng.choices(people, k=rng.randint(0, 3))] if rng.random() < .9 else None,
                    assignees=[(p, None) for p in rng.choices([*map("Firm {}".format, range(15)), None, "Li"], k=rng.randint(0, 2))]))
    return rows + rng.choices(rows, k=10)


def test_families_equal_a_plain_search(spark):
    for seed in range(2):
        rows = random_rows(random.Random(seed))
        patents = {r[1:4]: (r[5], {p["number"] for p in r[12] or []}) for r in rows}

        def linked(a, b):
            (pn, numbers), (other_pn, other_numbers) = patents[a], patents[b]
            return a[:2] == b[:2] or (pn and pn == other_pn) or bool(numbers & other_numbers - {None, ""})

        first = plain_groups(list(patents), linked)
        expected = {(*p, *f, list(first.values()).count(f)) for p, f in first.items()}
        found = [tuple(r) for r in patent_families(records(spark, rows)).collect()]
        assert len(found) == len(patents) and set(found) == expected


def words(name):
    return frozenset(re.findall(r"\w+", (name or "").lower()))


def test_inventors_equal_a_plain_search(spark):
    for seed in range(2):
        rows = random_rows(random.Random(seed))
        patents = {r[1:4]: ([words(p["name"]) for p in r[14] or []], {words(p["name"]) for p in r[13] or []}) for r in rows}
        name = {(*p, i + 1): n for p, (inventors, _) in patents.items() for i, n in enumerate(inventors) if n}

        def linked(a, b):
            if name[a] != name[b]:
                return False
            (inventors, firms), (others, other_firms) = patents[a[:3]], patents[b[:3]]
            return a[:3] == b[:3] or bool((firms & other_firms | set(inventors) & set(others) - {name[a]}) - {frozenset()})

        first = plain_groups(list(name), linked)
        expected = {(*o, *f, len({p[:3] for p, g in first.items() if g == f})) for o, f in first.items()}
        found = [tuple(r) for r in resolve_inventors(records(spark, rows)).collect()]
        assert len(found) == len(name) and set(found) == expected


def test_one_very_common_name(spark):
    """A name on every patent makes one person per company, whatever the number of patents."""
    rows = [record(0, i, 0, pn=str(i), inventors=[("Wei Wang", None)], assignees=[(f"Firm {i % 3}", None)]) for i in range(900)]
    found = resolve_inventors(records(spark, rows)).collect()
    assert {(r.first_family_pos, r.patents) for r in found} == {(0, 300), (1, 300), (2, 300)}


def test_links_between_inventors_hold_no_names(spark, monkeypatch):
    """Names are long, and each is linked through every company and co-inventor."""
    seen = []

    def watched(nodes, keyed):
        seen.extend([nodes.schema.simpleString(), keyed.schema.simpleString()])
        return groups_by_shared_keys(nodes, keyed)

    monkeypatch.setattr(families, "groups_by_shared_keys", watched)
    rows = [record(0, i, 0, pn=str(i), inventors=[("Ada Vela", None), ("Vela, Ada", None)], assignees=[("Firm", None)]) for i in range(2)]
    found = sorted(tuple(r) for r in resolve_inventors(records(spark, rows)).collect())
    assert found == [(0, i, 0, n, 0, 0, 0, 1, 2) for i in range(2) for n in (1, 2)]
    assert seen and not any("string" in schema for schema in seen)


def test_nothing_to_group(spark):
    assert patent_families(records(spark, [])).count() == resolve_inventors(records(spark, [])).count() == 0
    lone = records(spark, [record(pn=None, priorities=None, inventors=None)])
    assert [tuple(r) for r in patent_families(lone).collect()] == [(0, 0, 0, 0, 0, 0, 1)]
