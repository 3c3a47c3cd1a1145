"""Documents that contain benchmark items, found by SimHash over item-sized windows.

1. Texts and items become arrays of hashed five-word shingles. A window can
   only resemble an item if they share a shingle, so windows of an item's size
   are cut where such shingles stand: one window for each stretch in which the
   text follows an item, aligned with that item. All other windows have
   similarity 0. Items of fewer words are one shingle of their own length, and
   are looked up among the shingles of that length.
2. Each window gets a 64-bit SimHash. Items are indexed by the four 16-bit
   blocks of theirs, each with all values up to three bits away: two
   fingerprints that differ in at most 15 bits agree in some block up to three.
3. Pairs within the radius are verified: the weighted Jaccard similarity of
   the shingles, each weighing as often as it occurs, must reach 0.8.

Texts are read once and not shuffled. Items are looked up in blocks of
``SHINGLE_BLOCK`` shingles so that what is broadcast stays bounded for any benchmark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.text import NOT_WORD, ROW, keyed, numbered, table, without
from ledgerstat.session import cut_lineage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Shingles of items that are broadcast at a time: 50 MB at most.
SHINGLE_BLOCK = 1_000_000
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1


def words_of(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), f"{NOT_WORD}+"), "")


def shingles(df: DataFrame, text: str, out: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``out``: the hashes of all runs of ``words`` words in lower case, in order.

    A text with fewer words has one shingle, the whole; one without words, none.
    """
    df = df.withColumn("_words", words_of(text))
    w = F.col("_words")
    hashes = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, words)]))
    full = F.least(F.size(w), F.greatest(F.lit(1), F.size(w) - words + 1))
    return df.withColumn(out, F.slice(hashes, F.lit(1), full)).drop("_words")


def simhash(hashes: Column) -> Column:
    """A bit is set if it is set in more than half of the hashes."""
    bit = lambda i: F.when(F.size(F.filter(hashes, lambda h: F.getbit(h, i) == 1)) * 2 > F.size(hashes), F.get(ones, i)).otherwise(F.lit(0).cast("long"))
    ones = F.lit([(1 << i) - (1 << 64) * (i == 63) for i in range(64)])
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, i: acc.bitwiseOR(bit(i)))


def _block(bits: Column, k: int) -> Column:
    return F.shiftrightunsigned(bits, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")


def _windows(texts: DataFrame, items: DataFrame, block: int, blocks: int) -> DataFrame:
    """(doc_id, start, window) for the stretches that follow an item of this block."""
    known = F.broadcast(
        items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        .select(F.size("item").alias("n"), F.posexplode("item").alias("offset", "shingle"), "item")
        .select("n", "offset", "shingle", F.get("item", F.col("offset") - 1).alias("before")).distinct()
    )
    # The outer form, as the plain one makes Spark filter by the array's size before the array is a column.
    at = texts.select("doc_id", "shingles", F.posexplode_outer("shingles").alias("at", "shingle"))
    start = F.col("at") - F.col("offset")
    begins = ~F.coalesce(F.get("shingles", F.col("at") - 1) == F.col("before"), F.lit(False))
    return at.join(known, "shingle").where(begins).select(
        "doc_id", start.alias("start"),
        F.slice("shingles", F.greatest(start, F.lit(0)) + 1, F.col("n") + F.least(start, F.lit(0))).alias("window"))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """(doc_id, item_id, start_word, similarity): the best place of each item in each document that has it.

    Case, punctuation and white space don't matter. NULL or empty texts and
    items match nothing; an item of fewer than five words matches wherever
    these words stand in a row. Repeated items each match; rows that
    repeat a document's id count as one document, rows without an id are left
    out. ``start_word`` counts from 0 and can be negative if the document
    starts inside the item.
    """
    items = shingles(benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text")), "item_text", "item")
    length = F.least(F.size(words_of("item_text")), F.lit(SHINGLE_WORDS)).alias("length")
    items = cut_lineage(items.where(F.size("item") > 0).select("item_id", "item", simhash(F.col("item")).alias("item_bits"), length))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text")).where("doc_id is not null")
    # At most five lengths; a text is only cut into shingles of those that items have.
    sizes = {r["length"]: r["n"] for r in items.groupBy("length").agg(F.sum(F.size("item")).alias("n")).collect()} or {SHINGLE_WORDS: 0}
    found = []
    for words, n in sorted(sizes.items()):
        cut, own, blocks = shingles(texts, "doc_text", "shingles", words), items.where(F.col("length") == words), 1 + n // SHINGLE_BLOCK
        found += [_windows(cut, own, k, blocks) for k in range(blocks)]
    windows = reduce(DataFrame.unionByName, found)
    windows = cut_lineage(windows.select("*", simhash(F.col("window")).alias("bits")))

    near = F.lit([m for m in range(1 << BLOCK_BITS) if m.bit_count() <= BLOCK_RADIUS])
    key = lambda bits: F.explode(F.array(*[F.struct(F.lit(k).alias("block"), _block(bits, k).alias("value")) for k in range(BLOCKS)])).alias("key")
    index = (
        items.select("item_id", "item_bits", key(F.col("item_bits")))
        .select("item_id", "item_bits", "key.block", F.explode(F.transform(near, lambda m: m.bitwiseXOR(F.col("key.value")))).alias("value"))
    )
    met = windows.select("*", key(F.col("bits"))).select("doc_id", "start", "window", "bits", "key.block", "key.value")
    pairs = (
        met.join(index, ["block", "value"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
        .dropDuplicates(["doc_id", "start", "item_id", "bits"]).join(items.select("item_id", "item"), "item_id")
    )
    pairs = numbered(numbered(pairs.select("doc_id", "item_id", "start", "window", "item"), "window"), "item")
    similarity = F.size(F.array_intersect("window", "item")) / F.size(F.array_union("window", "item"))
    best = F.max(F.struct("similarity", F.negative("start").alias("at")))
    return (
        pairs.select("doc_id", "item_id", "start", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id").agg(best.alias("best"))
        .select("doc_id", "item_id", F.negative("best.at").alias("start_word"), "best.similarity")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that contain an item of the benchmark, whatever their ids."""
    rows = keyed(docs)
    return without(rows, benchmark_matches(rows, benchmark, ROW, text_col).select("doc_id").distinct())


def benchmark_matches_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its place."""
    return benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
