"""Language of documents by multinomial naive Bayes over hashed character n-grams.

Every run of one to three characters of a lower-cased text is hashed to a
bucket. Each partition sums a table of buckets by language over its training
texts; Spark adds these up. The logarithms of the shares go to all tasks,
which score many texts at once by adding up the rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.text import table

#: The table of logarithms that goes to every task takes no more than this, whatever the number of languages.
TABLE_BYTES = 64 << 20
BUCKET_BITS = 15
SMOOTHING = 0.1
UNKNOWN = "und"
#: Characters hashed at once, so that memory doesn't grow with the longest text.
PIECE = 1 << 20
#: Odd numbers that mix the first, second and third character of an n-gram.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def pieces(text: str) -> Iterator[str]:
    """The text in parts that overlap by two characters, so that each n-gram starts in one part."""
    for at in range(0, len(text), PIECE):
        yield text[at:at + PIECE + 2]


def gram_buckets(piece: str, bits: int) -> np.ndarray:
    """The bucket of every n-gram of one to three characters that starts within the first ``PIECE`` characters."""
    codes = np.frombuffer(piece.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, mixed = [], np.zeros(len(codes), np.uint32)
    for n, factor in enumerate(MIX):
        size = len(codes) - n
        if size <= 0:
            break
        mixed = (mixed[:size] ^ (codes[n:] + np.uint32(n))) * factor
        found.append((mixed ^ (mixed >> np.uint32(15)))[:PIECE] * MIX[0] >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def gram_counts(training: DataFrame, bits: int) -> DataFrame:
    """(lang, bucket, n): n-grams of all training texts; ``training`` has lang and text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = totals.setdefault(lang, np.zeros(1 << bits, np.int64))
                for piece in pieces(text):
                    own += np.bincount(gram_buckets(piece, bits), minlength=1 << bits)
        for lang, own in totals.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})

    rows = training.select("lang", "text").where("text is not null").mapInPandas(count, "lang string, bucket int, n long")
    return rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit(training: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages in order, the logarithm of each one's share of documents, and of each bucket in each language."""
    sizes = sorted((r["lang"], r["n"]) for r in training.groupBy("lang").agg(F.count("*").alias("n")).collect())
    langs = [lang for lang, _ in sizes]
    bits = BUCKET_BITS
    while len(langs) * 4 << bits > TABLE_BYTES and bits > 1:
        bits -= 1
    counts = np.full((len(langs), 1 << bits), SMOOTHING)
    if langs:
        place = {lang: i for i, lang in enumerate(langs)}
        rows = gram_counts(training, bits).toPandas()
        counts[rows["lang"].map(place).to_numpy(int), rows["bucket"]] += rows["n"]
    prior = np.array([n for _, n in sizes], float)
    return langs, np.log(prior / prior.sum()), np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    Learns from rows with a language whose id's CRC-32 leaves 0 or 2 when
    divided by 3; the others are held out, and rows without an id are only
    predicted. ``score`` is the probability of the predicted language; of
    equally probable ones the first by name is taken. Texts that are NULL or
    have no letter get ``und`` and 0, as all do where nothing was learnt.
    """
    rest = F.crc32(F.col(id_col).cast("string").cast("binary")) % 3
    training = docs.where((rest != 1) & F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    langs, prior, logs = fit(training)
    model = docs.sparkSession.sparkContext.broadcast((np.array(langs, object), prior, logs))

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, prior, logs = model.value
        bits = logs.shape[1].bit_length() - 1
        sums, waiting, size = np.tile(prior, (len(texts), 1)), [], 0

        def add_up() -> None:
            owners, grams = [i for i, _ in waiting], [g for _, g in waiting]
            starts = np.cumsum([0] + [len(g) for g in grams[:-1]])
            every = np.concatenate(grams)
            for at, one in enumerate(logs):
                np.add.at(sums[:, at], owners, np.add.reduceat(one[every], starts, dtype=float))

        for i, text in enumerate(texts):
            for piece in pieces(text):
                waiting.append((i, gram_buckets(piece, bits)))
                size += len(piece)
                if size >= PIECE:
                    add_up()
                    waiting, size = [], 0
        if waiting:
            add_up()
        best = sums.argmax(axis=1)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        return pd.DataFrame({"lang": names[best], "score": 1 / odds.sum(axis=1)})

    text = F.col(text_col)
    known = text.rlike(r"\p{L}") if langs else F.lit(False)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(rest == 1, F.lit(False)).alias("held_out"), F.coalesce(known, F.lit(False)).alias("known"), text.alias("text"))
    if langs:
        rows = rows.withColumn("found", predicted(F.when(F.col("known"), F.col("text")).otherwise("")))
    else:
        rows = rows.withColumn("found", F.lit(None).cast("struct<lang:string,score:double>"))
    return rows.select(
        "doc_id", "held_out", F.when(F.col("known"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), F.col("found.score")).otherwise(0.0).alias("score"))


def languages_query(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages of all documents, learnt from two thirds of them."""
    return languages(table(spark, root, "documents"))
