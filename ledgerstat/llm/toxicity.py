"""Expected toxicity of documents, by ordinal regression on telling words.

Severity has ordered grades: 0 clean, 1 mild, 2 severe. A cumulative-link
model has one weight for each word and one threshold between neighbouring
grades: P(grade > k) = sigmoid(weights . words - threshold_k). Its inputs are
sparse: how often a text has each of the words whose presence differs most
between toxic and clean documents. It is fitted on at most ``MAX_SAMPLE``
labelled documents and scores every whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.licenses import TO_WORDS
from ledgerstat.llm.text import table
from ledgerstat.session import cut_lineage

#: Labelled documents used for fitting, chosen by a hash of their ids.
MAX_SAMPLE = 20_000
MAX_WORDS = 1_000
MIN_DOCS = 3
GRADES = 3
PENALTY = 1e-5
#: Inflected forms share a stem.
STEM_BYTES = (6, 7)
THRESHOLD = 0.4


def words(text: str | None) -> list[bytes]:
    """Words in lower case, then the stems of the longer ones: their first six and seven bytes and a star."""
    whole = (text or "").encode().translate(TO_WORDS).split()
    return whole + [w[:size] + b"*" for size in STEM_BYTES for w in whole if len(w) > size]


class Model(NamedTuple):
    vocabulary: dict[bytes, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def inputs(self, text: str | None) -> tuple[list[int], list[float]]:
        """Indices of the telling words of a text, and the logs of their counts plus 1."""
        known = Counter(i for i in map(self.vocabulary.get, words(text)) if i is not None)
        return list(known), np.log1p(list(known.values())).tolist()

    def severity(self, text: str | None) -> float:
        """Expected grade: the sum over thresholds of the chance to be above."""
        at, values = self.inputs(text)
        drive = float(self.weights[at] @ np.array(values)) if at else 0.0
        return float(sigmoid(drive - self.thresholds).sum())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_words(sample: DataFrame) -> list[tuple[bytes, bool]]:
    """Words whose document frequency differs most between the classes, and whether toxic ones have them more."""

    @F.pandas_udf("array<binary>")
    def distinct(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(words(t))), na_action=None)

    sizes = sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    found = sample.select("toxic", F.explode(distinct("text")).alias("word")).groupBy("word").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c"))
    share_t, share_c = F.col("t") / max(1, sizes[0]), F.col("c") / max(1, sizes[1])
    pooled = (F.col("t") + F.col("c")) / max(1, sum(sizes))
    z = (share_t - share_c) / F.sqrt(pooled * (1.0001 - pooled) * (1 / max(1, sizes[0]) + 1 / max(1, sizes[1])))
    best = found.where(F.col("t") + F.col("c") >= MIN_DOCS).select("word", z.alias("z")).where(F.abs("z") > 4).orderBy(F.desc(F.abs("z")), "word").limit(MAX_WORDS)
    return [(bytes(r.word), r.z > 0) for r in best.collect()]


def fit_thresholds(inputs: np.ndarray, grades: np.ndarray, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood of the cumulative-link model by gradient steps with momentum, L2-penalised.

    All thresholds share the weights; they stay ordered as sums of a first one and positive gaps.
    """
    n, width = inputs.shape
    w, theta = np.zeros(width), np.log([(np.sum(grades <= k) + 1) / (np.sum(grades > k) + 1) for k in range(n_grades - 1)])
    step, push_w, push_t = 4.0 / (1 + np.mean(np.sum(inputs**2, axis=1))), np.zeros(width), np.zeros(n_grades - 1)
    for _ in range(600):
        above = sigmoid((inputs @ w)[:, None] - theta)
        edges = np.column_stack([np.ones(n), above, np.zeros(n)])
        chance = np.maximum(edges[np.arange(n), grades] - edges[np.arange(n), grades + 1], 1e-9)
        slopes = edges * (1 - edges)
        lower, upper = slopes[np.arange(n), grades] / chance, slopes[np.arange(n), grades + 1] / chance
        push_w = 0.9 * push_w + inputs.T @ (lower - upper) / n - PENALTY * w
        by_threshold = np.array([np.sum(upper[grades == k]) - np.sum(lower[grades == k + 1]) for k in range(n_grades - 1)]) / n
        push_t = 0.9 * push_t + by_threshold
        w, theta = w + step * push_w, np.maximum.accumulate(theta + step * push_t + np.arange(n_grades - 1) * 1e-6)
    return w, theta


def fit(sample: DataFrame) -> Model:
    """Fit on rows with a text and a boolean ``toxic``.

    Labels only tell toxic from clean. Toxic documents with more than the
    median number of words typical of toxic ones are taken as severe. Without
    toxic rows every severity is near 0.
    """
    chosen = telling_words(sample)
    vocabulary = {w: i for i, (w, _) in enumerate(chosen)}
    model = Model(vocabulary, np.zeros(len(chosen)), np.full(GRADES - 1, 40.0))

    @F.pandas_udf("struct<at: array<long>, value: array<double>>")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.inputs(t) for t in texts], columns=["at", "value"])

    rows = sample.select("toxic", sparse("text").alias("x")).select("toxic", "x.*").collect()
    if not chosen or not any(r.toxic for r in rows):
        return model
    inputs = np.zeros((len(rows), len(chosen)))
    for i, r in enumerate(rows):
        inputs[i, r["at"]] = r["value"]
    toxic = np.array([r.toxic for r in rows])
    typical = np.expm1(inputs[:, [up for _, up in chosen]]).sum(axis=1)
    grades = toxic.astype(int) * (1 + (typical > np.median(typical[toxic])))
    weights, thresholds = fit_thresholds(inputs, grades, GRADES)
    return Model(vocabulary, weights, thresholds)


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """(doc_id, severity, toxic) for every row of ``docs``.

    ``severity`` is the expected grade, 0 to 2; ``toxic`` says if it reaches
    0.4. ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 clean, NULL
    unknown). NULL texts count as empty; repeated rows each give a row.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("doc_id"), (F.col(label_col) == 1).alias("toxic")).dropna()
    known = cut_lineage(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_SAMPLE))
    model = fit(cut_lineage(texts.join(F.broadcast(known), "doc_id").select("text", "toxic")))

    @F.pandas_udf("double")
    def severity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.severity(t) for t in batch], dtype=float)

    return texts.select("doc_id", severity("text").alias("severity")).withColumn("toxic", F.col("severity") >= THRESHOLD)


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity of all documents."""
    return toxicity(table(spark, root, "documents"), table(spark, root, "labels"))
