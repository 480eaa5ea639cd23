import numpy as np

from patmill.llm import pivot_index


def plain(rows):
    """n_links and component of every vector by comparing all pairs."""
    usable = {i: pivot_index.unit_vector(v) if label is not None else None for i, v, label in rows}
    labels = {i: label for i, _, label in rows}
    near = {i: [j for j in usable if j != i and usable[i] is not None and usable[j] is not None
                and labels[i] == labels[j] and len(usable[i]) == len(usable[j]) and usable[i] @ usable[j] >= 0.98]
            for i in usable}
    result = {}
    for i in sorted(near):
        reached, todo = set(), [i]
        while todo:
            if (x := todo.pop()) not in reached:
                reached.add(x)
                todo += near[x]
        result[i] = (len(near[i]), min(reached))
    return result


def run(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr(
        "*", "'x' as node", "1 as links", "'y' as vector")
    return {r.vec_id: (r.n_links, r.component_id) for r in pivot_index.near_duplicate_vectors(vectors).collect()}


def test_same_links_as_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK", 8)
    rng, rows = np.random.default_rng(3), []
    centres = rng.normal(size=(12, 64))
    for i in range(260):  # one large group of near copies among others, and exact copies
        centre = centres[0 if i % 2 else i % 12]
        vector = centre + rng.normal(size=64) * (0.12 if i % 5 else 0)
        rows.append((i, [float(x) for x in vector.astype(np.float32)], i % 3 % 2))
    nan, inf = float("nan"), float("inf")
    rows += [(300 + i, v, 1) for i, v in enumerate(
        [None, [], [0.0] * 64, [nan] * 64, [inf] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 0.0], [2.0, 0.0]])]
    rows += [(400, rows[0][1], None), (401, rows[0][1], None)]
    expected = plain(rows)
    assert max(n for n, _ in expected.values()) > 50
    assert run(spark, rows) == expected


def test_recall_on_close_pairs(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(1000):
        first = rng.normal(size=64)
        first /= np.linalg.norm(first)
        aside = rng.normal(size=64)
        aside -= aside @ first * first
        second = 0.981 * first + (1 - 0.981 ** 2) ** 0.5 * aside / np.linalg.norm(aside)
        rows += [(2 * i, first.tolist(), 0), (2 * i + 1, second.tolist(), 0)]
    found = sum(n == 1 for n, _ in run(spark, rows).values())
    assert found >= 0.99 * len(rows)


def test_empty_table(spark):
    assert run(spark, []) == {}
