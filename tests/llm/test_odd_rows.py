"""Rows without an id or with another's, columns named like the operators' own, and texts without spaces."""

import random

from pyspark.sql import functions as F

from ledgerstat.llm import line_dedup, mixing, order_minhash, personal_data, simhash_dedup
from tests.llm import corpus


def flipped(words, n):
    """Word lists whose fingerprints lie two bits apart step by step: found by trying replacements."""
    chain, rng = [words], random.Random(1)
    while len(chain) < n:
        last = simhash_dedup.fingerprint(" ".join(chain[-1]))
        for _ in range(100_000):
            new = list(chain[-1])
            new[rng.randrange(len(new))] = f"w{rng.randrange(10**6)}"
            bits = simhash_dedup.fingerprint(" ".join(new))
            if 0 < (bits ^ last).bit_count() <= 2 and all((bits ^ simhash_dedup.fingerprint(" ".join(c))).bit_count() > 2 for c in chain[:-1]):
                chain.append(new)
                break
    return [" ".join(c) for c in chain]


def test_rows_without_an_id_link_others(spark):
    first, between, last = flipped(corpus.sentence(random.Random(9), 400).split(), 3)
    groups = lambda ids: {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(
        corpus.table(spark, [(i, t, None, None, None) for i, t in zip(ids, (first, between, last))])).collect()}
    assert groups([1, None, 3]) == {1: 1, None: 1, 3: 1}
    assert groups([1, 2, 3]) == {1: 1, 2: 1, 3: 1}


def test_masked_texts_of_rows_with_no_or_shared_ids(spark):
    # Made-up addresses.
    rows = [(None, "write to a@mail.example now"), (7, "no data here"), (7, "ask b@mail.example"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("_row_key", F.lit("own"))
    masked = personal_data.sanitised(docs)
    assert masked.columns == docs.columns and {r["_row_key"] for r in masked.collect()} == {"own"}
    texts = {r.text for r in masked.collect()}
    assert "no data here" in texts and None in texts and not any("@" in t for t in texts if t)


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i}", "s", "own") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _source string")
    for seed in (1, 2):
        drawn = mixing.mixed(docs, seed=seed)
        assert drawn.columns == docs.columns and {r["_source"] for r in drawn.collect()} == {"own"}
        assert 850 < drawn.count() < 1150 and 550 < drawn.distinct().count() < 720


def test_stages_keep_columns_named_like_their_own(spark):
    docs = corpus.table(spark, corpus.rows()).withColumn("_row_key", F.lit("own"))
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r["_row_key"] for r in kept.collect()} == {"own"}
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns


def test_fingerprints_of_texts_without_spaces(spark):
    rng = random.Random(4)
    # Random letters of a script that is written without spaces.
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 600)]
    docs = corpus.table(spark, [(i, "".join(rng.choices(letters, k=4000)), None, None, None) for i in range(6)])
    found = order_minhash.edited_fingerprints(docs).collect()
    assert all(r.near_edited > r.near_next + 0.2 for r in found)


def test_shared_lines_of_rows_without_an_id(spark):
    line = "a line of more than forty characters that all of them have"
    rows = [(None, f"own {i}\n{line}") for i in range(6)]
    left = lambda rows: sorted(r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert sum(line in t for t in left(rows)) == 1
    assert left([*rows, (3, line), (5, line)]) == ["", line, *(f"own {i}" for i in range(6))]
    assert sum(line in t for t in left(rows[:4])) == 4


def test_a_source_far_above_its_share(spark):
    # One row in a thousand is to fill half of the mixture: some 500 copies of each.
    docs = spark.createDataFrame([(i, "x" * 9, "tiny" if i % 1000 == 0 else "big") for i in range(3000)], "doc_id long, text string, source string")
    steps = mixing.poisson_steps(mixing.source_rates(docs, "source", "text", {"tiny": 1, "big": 1})).collect()
    assert max(len(r.steps) for r in steps) <= 212
    copies = {r.doc_id: r["count"] for r in mixing.mixed(docs, {"tiny": 1, "big": 1}).where("source = 'tiny'").groupBy("doc_id").count().collect()}
    assert copies.keys() == {0, 1000, 2000} and all(350 < n < 650 for n in copies.values()) and len(set(copies.values())) > 1
