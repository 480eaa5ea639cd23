from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from patmill.llm import simhash, words
from tests.llm.tables import documents, prose


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i:i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest doc_id reachable over all pairs of fingerprints at 4 or fewer bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, j in combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return group


def test_same_groups_as_comparing_all_pairs(spark):
    texts = [prose(60 + i % 40, i // 3) + (" end" if i % 3 == 1 else "") for i in range(90)]
    texts += [None, "", " \n\t", "one", "ONE", "two words", texts[0], texts[0].upper(), "a b c d e", "é " * 5000]
    result = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts, extra=True)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in result.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in result.items()} == plain_groups(prints)
    assert result[0].component_id == result[96].component_id == result[97].component_id == 0


def test_large_lists_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 3)
    prints = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 63, (40, 2))]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, print long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, width: rows)
    result = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows).collect()}
    assert result == plain_groups(dict(enumerate(prints)))


def test_every_four_bytes_hold_an_indexed_triple():
    triples = [set(x) for x in simhash.byte_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_long_text_in_pieces_has_the_same_fingerprint(monkeypatch):
    text = prose(3000, 5).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(words.pieces, "__defaults__", (100,))
    assert simhash.fingerprint(text) == whole


def test_empty_table_repeated_rows_and_rows_without_id(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    rows = simhash.near_duplicates(documents(spark, [(5, "x y"), (5, "x y"), (None, "x y"), (7, "q")])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, 5), (5, 5), (5, 5), (7, 7)]


def test_distance_beyond_the_index_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_duplicates(documents(spark, ["a"]), distance=5)
