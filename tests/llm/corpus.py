"""Small made-up corpora for the tests, with the odd rows that real tables have."""

import random

SCHEMA = "doc_id long, text string, source string, component_id string, hashes int"
SYLLABLES = ["ka", "lo", "mi", "ré", "tu", "ven", "sol", "dar", "pix", "ön"]


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def rows(seed=1, n=40):
    """Texts with copies, near copies, empty, NULL and blank ones, one very long, one of a single repeated word."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(3, 120)) for _ in range(n)]
    shared = sentence(rng, 60)
    texts += [texts[0], texts[0], texts[1] + " more", texts[1].upper(), "", None, " \n\t ", "x", "word " * 400, sentence(rng, 20_000)]
    texts += [f"{sentence(rng, 8)}\n{shared}\n{sentence(rng, 5)}" for _ in range(7)]
    return [(i * 3, t, None if i % 9 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts)]


def table(spark, data):
    return spark.createDataFrame(data, SCHEMA)
