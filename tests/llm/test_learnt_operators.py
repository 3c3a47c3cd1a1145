"""Models by their accuracy on rows they have not seen, and mixing by its shares."""

import random
import zlib
from collections import Counter

from ledgerstat.llm import mixing, quality, toxicity
from tests.llm import corpus


def labelled(spark, name, texts):
    docs = corpus.table(spark, [(i, t, None, None, None) for i, (t, _) in enumerate(texts)])
    return docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], f"doc_id long, {name} int")


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    good = [(corpus.sentence(rng, rng.randint(20, 200)), 1) for _ in range(300)]
    bad = [(corpus.sentence(rng, 50).upper().replace(" ", "!! "), 0) for _ in range(60)] + [("spam " * rng.randint(20, 90), 0) for _ in range(60)]
    texts = rng.sample(good + bad, 420) + [(None, None), ("", None)]
    found = {r.doc_id: r for r in quality.quality_scores(*labelled(spark, "quality", texts)).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for i, r in found.items())
    unseen = [(r.predicted, texts[i][1]) for i, r in found.items() if r.held_out and texts[i][1] is not None]
    assert sum(p == y for p, y in unseen) >= 0.95 * len(unseen)


def test_quality_without_labels(spark):
    docs, labels = labelled(spark, "quality", [("a text", None), (None, None)])
    assert [r.score for r in quality.quality_scores(docs, labels).collect()] == [0.5, 0.5]


def test_bad_rows_go_whatever_their_ids(spark):
    rng = random.Random(4)
    good, bad = [corpus.sentence(rng, rng.randint(20, 200)) for _ in range(200)], ["spam " * rng.randint(20, 90) for _ in range(60)]
    docs, labels = labelled(spark, "quality", [(t, 1) for t in good] + [(t, 0) for t in bad])
    more = [(None, bad[0], None, None, -1), (None, good[0], None, None, -2), (0, bad[1], None, None, -3)]
    left = quality.good_documents(docs.unionByName(corpus.table(spark, more)), labels.where("doc_id > 0")).collect()
    assert {r.hashes for r in left if r.hashes is not None} == {-2}
    assert [r.text for r in left if r.doc_id == 0] == [good[0]]


def test_toxicity_on_unlabelled_rows(spark):
    rng = random.Random(3)
    # Made-up insults.
    insults = ["gronkface", "blithead", "snozzer"]
    texts = []
    for i in range(500):
        words = corpus.sentence(rng, 60).split()
        toxic = i % 5 == 0
        for _ in range(rng.randint(2, 6) * toxic):
            words.insert(rng.randrange(60), rng.choice(insults))
        texts.append((" ".join(words), int(toxic)))
    docs, labels = labelled(spark, "toxic", texts + [(None, None)])
    found = {r.doc_id: r for r in toxicity.toxicity(docs, labels.where("doc_id < 250")).collect()}
    unseen = [(found[i].toxic, bool(y)) for i, (_, y) in enumerate(texts) if i >= 250]
    assert sum(p == y for p, y in unseen) >= 0.97 * len(unseen)
    assert not found[500].toxic and all(0 <= r.severity <= 2 for r in found.values())
    assert not any(r.toxic for r in toxicity.toxicity(docs, labels.limit(0)).collect())


def test_mixing_reaches_target_shares(spark):
    data = [(i, "x" * 99, None if i % 10 == 0 else "big" if i % 10 < 8 else "small", "clash", i) for i in range(6000)]
    docs = corpus.table(spark, data)
    mixed = mixing.mixed(docs, {"big": 1, "small": 3}, copy_col="copy").collect()
    shares = Counter(r.source for r in mixed)
    assert abs(len(mixed) - 6000) < 300 and abs(shares["small"] / len(mixed) - 0.75) < 0.03 and shares[None] == 0
    copies = Counter(r.doc_id for r in mixed if r.source == "small")
    mean = shares["small"] / 1200
    variance = sum((copies[i] - mean) ** 2 for i, _, s, *_ in data if s == "small") / 1200
    assert 0.85 < variance / mean < 1.15
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mixed(docs, {"big": 1, "small": 3}, copy_col="copy").collect()))
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs.limit(0)).count() == 0 and mixing.mixed(docs, {"other": 1}).count() == 0
