"""Quality scores of documents from their statistics, by an approximate Gaussian kernel.

A few statistics of each text (lengths, shares of capitals, symbols and
repeats) are standardised and mapped to random Fourier features, whose inner
products approximate a Gaussian kernel. Ridge regression on these features
is solved from normal equations that each partition sums for its own labelled
rows. Isotonic regression turns raw scores into probabilities. Texts are read
once; all training rows count, whatever their number.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.text import ROW, keyed, table, without
from ledgerstat.session import cut_lineage

N_FEATURES = 128
BANDWIDTH = 2.0
RIDGE = 1e-3
SEED = 3
THRESHOLD = 0.3
#: Raw scores are calibrated in steps of 1/500 between -1 and 2.
STEPS, LOW, HIGH = 500, -1.0, 2.0

CAPITALS, DIGITS, SYMBOLS = string.ascii_uppercase.encode(), string.digits.encode(), string.punctuation.encode()


def statistics(text: str | None) -> list[float]:
    """Statistics of one text that tell prose from lists, shouting, noise and repetition."""
    data = (text or "").encode()
    words, lines = data.split(), data.splitlines()
    n, size = max(1, len(words)), max(1, len(data))
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    triples = max(1, len(words) - 2)
    return [
        np.log1p(len(words)), np.log1p(size / n), share(CAPITALS), share(DIGITS), share(SYMBOLS),
        len(set(words)) / n, len(set(zip(words, words[1:], words[2:]))) / triples,
        sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / max(1, len(lines)), np.log1p(size / max(1, len(lines))),
    ]


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        z = (stats - self.mean) / self.scale @ self.directions + self.shifts
        return np.hstack([np.cos(z) * np.sqrt(2 / N_FEATURES), np.ones((len(stats), 1))])

    def raw_scores(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, LOW, HIGH)

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(stats), self.raw, self.calibrated)


def _matrix(stats: pd.Series) -> np.ndarray:
    return np.array(stats.tolist(), float).reshape(len(stats), -1)


def isotonic(x: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best non-decreasing means of sorted groups: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for xi, t, c in zip(x, total, count):
        pools.append([xi * c, t, c])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums, totals, counts = np.array(pools).T
    return sums / counts, totals / counts


def fit(training: DataFrame, stats_col: str = "stats", label_col: str = "label") -> Model:
    """Fit on rows with an array of statistics and a 0/1 label; without rows, every score is 0.5."""
    width = len(statistics(""))
    rng = np.random.default_rng(SEED)
    each = [F.get(stats_col, F.lit(i)) for i in range(width)]
    moments = training.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    if moments[0] is None:
        return Model(np.zeros(width), np.ones(width), np.zeros((width, N_FEATURES)), np.zeros(N_FEATURES), np.zeros(N_FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    directions = rng.normal(size=(width, N_FEATURES)) / BANDWIDTH
    model = Model(np.array(moments[:width]), np.array(moments[width:]) + 1e-6, directions, rng.uniform(0, 2 * np.pi, N_FEATURES), None, None, None)
    size = N_FEATURES + 1

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for b in batches:
            z = model.features(_matrix(b[stats_col]))
            total += z.T @ np.column_stack([z, b[label_col]])
        yield pd.DataFrame(total, columns=[f"c{i}" for i in range(size + 1)]).assign(row=range(size))

    rows = training.select(stats_col, label_col).mapInPandas(normal_equations, ", ".join(f"c{i} double" for i in range(size + 1)) + ", row long")
    sums = np.array(rows.groupBy("row").agg(*[F.sum(f"c{i}") for i in range(size + 1)]).orderBy("row").collect())[:, 1:]
    penalty = RIDGE * sums[-1, size - 1] * np.eye(size)
    penalty[-1, -1] = 1e-9
    model = model._replace(weights=np.linalg.solve(sums[:, :size] + penalty, sums[:, size]))

    @F.pandas_udf("long")
    def step(stats: pd.Series) -> pd.Series:
        return pd.Series(np.rint(model.raw_scores(_matrix(stats)) * STEPS).astype(int))

    groups = training.groupBy(step(stats_col).alias("step")).agg(F.sum(label_col), F.count("*")).orderBy("step").collect()
    at, total, count = np.array(groups, float).T
    raw, calibrated = isotonic(at / STEPS, total, count)
    return model._replace(raw=raw, calibrated=calibrated)


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", more: tuple[str, ...] = (),
) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad, NULL unknown).
    Documents whose id's CRC-32 is divisible by 5 are held out from training.
    ``score`` is the probability of label 1; ``predicted`` is 1 from 0.3 on.
    NULL texts count as empty. Rows without an id are scored, not learnt from.
    ``more`` names columns of ``docs`` to return as well.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(statistics, na_action=None)

    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
    stats = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), measured(F.col(text_col)).alias("stats"), *more))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")).where("label is not null")
    model = fit(stats.where(~F.col("held_out")).join(known, "doc_id").select("stats", "label"))

    @F.pandas_udf("double")
    def scored(values: pd.Series) -> pd.Series:
        return pd.Series(model.scores(_matrix(values)))

    scores = stats.select("doc_id", "held_out", scored("stats").alias("score"), *more)
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), *more)


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows predicted to be of low quality, whatever their ids."""
    rows = keyed(docs)
    return without(rows, quality_scores(rows, labels, id_col, text_col, more=(ROW,)).where("predicted = 0").select(ROW))


def quality_scores_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones that aren't held out."""
    return quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))
