"""Benchmark items of a few words, recall near the threshold, and licence templates from a table."""

import random
from collections import Counter

import pytest

from ledgerstat.llm import decontamination, licenses

WORDS = [f"w{i}" for i in range(3000)]


def test_short_items_are_found_inside_documents(spark):
    items = spark.createDataFrame([(1, "Freedonia"), (2, "capital of Freedonia city"), (3, "of capital"), (4, "!?"), (5, "one two three four five six")],
                                  "item_id long, text string")
    texts = ["They say the capital of Freedonia, City of lights, is old.", "Freedonia", "Freedonian capital of", "one two three four five six seven", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.start_word for r in decontamination.benchmark_matches(docs, items).collect()}
    assert found == {(0, 1): 5, (0, 2): 3, (1, 1): 0, (3, 5): 0}


def jaccard(a, b):
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return (a & b).total() / (a | b).total()


def test_items_with_changed_words_are_found_down_to_the_threshold(spark):
    rng = random.Random(4)
    items, docs, similar = [], [], set()
    for i in range(300):
        item = rng.choices(WORDS, k=rng.randint(60, 120))
        copy = list(item)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "changed"
        items.append((i, " ".join(item)))
        docs.append((i, " ".join(rng.choices(WORDS, k=50) + copy + rng.choices(WORDS, k=50))))
        if jaccard(item, copy) >= 0.8:
            similar.add((i, i))
    found = decontamination.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(similar) > 150 and pairs <= similar
    assert len(pairs) >= 0.97 * len(similar)


def test_templates_come_from_a_table(spark):
    # Licences made up for the test.
    rows = [(f"made-up-{i}", f"You may use part {WORDS[i]}, of this WORK freely.", f"part {WORDS[i]} of this work") for i in range(500)]
    notices = licenses.notices_from(spark.createDataFrame(rows, "label string, text string, key_phrase string"))
    docs = spark.createDataFrame([(0, "x. You may use Part w7 of this work, freely"), (1, "part w8 of that work; part w499 of this work"), (2, "part of this work")],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.score) for r in licenses.license_scan(docs, notices=notices).collect()}
    assert found[0] == ("made-up-7", 1.0) and found[1][0] == "made-up-499" and found[2] == ("", 0.0)


@pytest.mark.parametrize("row", [(None, "a b", "b"), ("x", "a b", ""), ("x", "a b", "c"), ("x", "ab", "b"), ("x", None, "b")])
def test_templates_without_their_key_phrase_are_refused(spark, row):
    with pytest.raises(ValueError):
        licenses.notices_from(spark.createDataFrame([row], "label string, text string, key_phrase string"))
