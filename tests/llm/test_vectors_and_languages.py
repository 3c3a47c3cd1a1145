"""Vector codes and hard negatives against plain loops, languages by accuracy on unseen texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstat.llm import hard_negatives, language_id, vector_codes
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<float>, label int, v string, error string, id int"


def embeddings(spark, n=700, dims=12, seed=5):
    """Clustered vectors with copies, ties and rows that can't take part; some columns are named like the operators' own."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    rows = [(i, (centres[i % 6] + rng.normal(size=dims) * 0.4).tolist(), int(rng.integers(4)), "x", "y", i) for i in range(n)]
    rows += [(n + i, rows[3][1], i % 3, None, None, None) for i in range(60)]
    rows += [(9000, None, 1), (9001, [None] + [0.0] * (dims - 1), 1), (9002, [float("nan")] * dims, 1), (9003, [float("inf")] * dims, 1),
             (9004, [1.0], 1), (9005, [], 2), (9006, rows[0][1], None), (9007, [0.0] * dims, 1)]
    return [tuple(r) + (None,) * (6 - len(r)) for r in rows]


def usable(rows, scale):
    whole = {i: np.floor(scale * np.array(v, np.float32).astype(float)).astype(int) for i, v, *_ in rows
             if v and len(v) > 1 and None not in v and np.isfinite(np.array(v, float)).all()}
    return whole, {r[0]: r[2] for r in rows}


def test_vector_codes(spark):
    rows = embeddings(spark)
    whole, label = usable(rows, vector_codes.SCALE)
    ids = sorted(whole)
    points = np.pad(np.array([whole[i] for i in ids]), ((0, 0), (0, 4))).reshape(len(ids), 8, 2)
    books = points[:16].transpose(1, 0, 2).copy()
    for again in range(7):
        far = ((points[:, :, None] - books[None]) ** 2).sum(-1)
        near = far.argmin(2)
        for part, entry in np.ndindex(8, 16) if again < 6 else ():
            own = points[near[:, part] == entry, part]
            books[part, entry] = own.sum(0) // len(own) if len(own) else books[part, entry]
    error = dict(zip(ids, far.min(2).sum(1).tolist()))
    total = {x: sum(error[i] for i in ids if label[i] == x) for x in label.values()}
    codes, found = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA))
    assert np.array_equal(found, books)
    assert {r.vec_id: tuple(r)[1:] for r in codes.collect()} == {
        i: ("".join(f"{x:02x}" for x in near[n]), error[i], total[label[i]]) for n, i in enumerate(ids)}
    one = codes.where("vec_id = 5").select("error", vector_codes.decoded(F.col("code"), found).alias("v")).first()
    assert ((np.array(one.v) * vector_codes.SCALE - points[ids.index(5)].ravel()) ** 2).sum() == pytest.approx(one.error)


def test_vector_codes_of_few_or_no_rows(spark):
    rows = embeddings(spark)
    codes, _ = vector_codes.compressed(spark.createDataFrame(rows[:3] + rows[:1] + [(None, *rows[4][1:])], SCHEMA))
    assert sorted((r.vec_id or -1, r.error) for r in codes.collect()) == [(-1, 0), (-1, 0), (-1, 0), (1, 0), (2, 0)]
    assert vector_codes.compressed(spark.createDataFrame(rows[-8:-5], SCHEMA))[0].count() == 0


def mined(rows):
    """Hard negatives of every fifth row by comparing it with all others."""
    whole, label = usable(rows, hard_negatives.SCALE)
    ids = [i for i in whole if label[i] is not None]
    out = set()
    for a in (i for i in ids if i % 5 == 0):
        ranked = sorted((-int(whole[a] @ whole[i]), i) for i in ids if i != a)
        for high, p in [x for x in ranked if label[x[1]] == label[a]][:5]:
            near = [(s, i) for s, i in ranked if label[i] != label[a] and 80 * -high <= 100 * -s <= 100 * -high][:5]
            out |= {(a, p, n + 1, i, -high, -s) for n, (s, i) in enumerate(near)}
    return out


@pytest.mark.parametrize("block", [50, 10_000])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 100)
    rows = embeddings(spark)
    found = [tuple(r) for r in hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) > 100 and set(found) == mined(rows)


def test_hard_negatives_without_anchors_or_rows(spark):
    rows = spark.createDataFrame(embeddings(spark, 30), SCHEMA)
    assert hard_negatives.hard_negatives(rows, F.col("vec_id") < 0).count() == 0
    assert hard_negatives.hard_negatives(rows.where("vec_id = 1"), F.col("vec_id") > 0).count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), F.col("vec_id") > 0).count() == 0


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(1)
    first, second = (np.sort(rng.integers(0, 9, n))[::-1].tolist() for n in (5, 7))
    walked = list(hard_negatives.cells_by_bound(first, second))
    assert [total for total, *_ in walked] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({(i, j) for _, i, j in walked}) == 35


def test_languages_on_held_out_texts(spark):
    rng = random.Random(7)
    # Invented languages with sounds of their own.
    sounds = {"aa": ["ka", "lo", "mi", "ré"], "bb": ["sto", "ver", "grü", "ned"], "cc": ["же", "ли", "ка", "ро"]}
    words = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 3))) for _ in range(n))
    langs = [rng.choice(list(sounds)) for _ in range(400)]
    data = [(i, words(lang, rng.randint(2, 40)), lang) for i, lang in enumerate(langs)]
    data += [(1000, None, "aa"), (1001, " 12 !\n", "aa"), (1002, "", None), (None, words("bb", 9), "cc"), (1003, words("cc", 9), None), (1003, words("cc", 9), None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    found = language_id.languages(docs).collect()
    assert len(found) == len(data) and all(0 <= r.score <= 1 for r in found)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    unseen = [(r.lang_pred, langs[r.doc_id]) for r in found if r.held_out and r.doc_id < 400]
    assert len(unseen) > 100 and sum(a == b for a, b in unseen) >= 0.98 * len(unseen)
    other = {r.doc_id: r.lang_pred for r in found if r.doc_id is None or r.doc_id >= 400}
    assert other == {1000: "und", 1001: "und", 1002: "und", None: "bb", 1003: "cc"}
    untaught = language_id.languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in untaught.collect()} == {("und", 0.0)}
    assert language_id.languages(docs.limit(0)).count() == 0


def test_long_texts_count_every_ngram_once(monkeypatch):
    text = corpus.sentence(random.Random(8), 300)
    whole = np.bincount(language_id.gram_buckets(text, 10), minlength=1024)
    monkeypatch.setattr(language_id, "PIECE", 100)
    assert np.array_equal(whole, sum(np.bincount(language_id.gram_buckets(p, 10), minlength=1024) for p in language_id.pieces(text)))
