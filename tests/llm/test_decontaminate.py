import random

import numpy as np
import pytest

from patmill.llm import decontaminate
from tests.llm.tables import documents, prose


def test_finds_edited_items_and_nothing_else(spark):
    items = [prose(20 + i % 30, 100 + i, 3000) for i in range(40)] + [None, "", "too short to tell"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    pick, texts, expected = random.Random(4), [], set()
    for i in range(40):
        words = items[i].split()
        for _ in range(i % 4):
            words[pick.randrange(len(words))] = "edited"
        texts.append(f"{prose(80, i, 3000)} {' '.join(words).upper()}, {prose(50, 500 + i, 3000)}")
        expected.add((i, i))
    texts += [prose(300, 900 + i, 3000) for i in range(40)] + [None, "", items[0], "For " * 5000]
    expected.add((82, 0))
    docs = documents(spark, texts, extra=True)
    for block in (1 << 24, 1000):  # all items at once, and in several blocks
        found = decontaminate.find_passages(docs, benchmark, block=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert {r.doc_id for r in decontaminate.without_passages(docs, benchmark).collect()} == set(range(40, 84)) - {82}
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_where_they_stand_unchanged(spark):
    items = ["What is it?", "what is it", "Seven words are too few to walk", "Alone", "two words", " ?! "]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["So, what IS it? What is it!", "what is", "it", "seven words are too few to walk alone", "seven words were too few to walk",
             "two", "words", "alone", "alone", None, ""]
    found = decontaminate.find_passages(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.edits) for r in found) == [
        (0, 0, 1, 0), (0, 1, 1, 0), (3, 2, 0, 0), (3, 3, 7, 0), (7, 3, 0, 0), (8, 3, 0, 0)]


@pytest.mark.parametrize("length", [10, 12, 15, 19, 20, 30, 60])
def test_nine_in_ten_edited_items_of_any_length_are_found(length):
    """All items are in their texts, with a fifth of the words replaced, removed or added to."""
    pick, items, texts = random.Random(length), [], []
    for i in range(300):
        words = prose(length, 1000 * length + i, 3000).split()
        items.append((i, " ".join(words).encode()))
        for _ in range(length // 5):
            at = pick.randrange(len(words))
            words[at:at + 1] = pick.choice([["edited"], [], [words[at], "more"]])
        texts.append(f"{prose(40, i, 3000)} {' '.join(words)} {prose(40, 500 + i, 3000)}".encode())
    found = decontaminate.Finder(items, 0.2).find(texts)
    reached = np.mean([any(place["item_id"] == i for place in places) for i, places in enumerate(found)])
    assert reached >= 0.9
