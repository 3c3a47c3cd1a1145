"""Document fingerprints whose likeness falls with edit distance: order MinHash.

Every run of two words, or of two characters in texts without spaces, is a
k-mer, numbered among its repeats. Hashing deals the k-mers to 32 bins; in
each bin the two with the smallest hashes are selected, put back in text
order, and hashed as a tuple. Two texts agree in a bin only if the same k-mers
won there and stand in the same order, so moved passages lower the likeness as
changed ones do, which a plain MinHash misses.

All of it is array functions on one row: no k-mer leaves its document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstat.llm.text import SPACE, run_offset, table
from ledgerstat.session import cut_lineage

#: Sorted arrays hold one number a k-mer: bin (5 bits), rest of the hash (29), position (30).
BIN_BITS, REST_BITS, PLACE_BITS = 5, 29, 30
#: Texts with more characters a word than this, as in scripts without spaces, are taken character by character.
LONG_WORDS = 16
PLACE = (1 << PLACE_BITS) - 1
REST = (1 << REST_BITS) - 1


def _bin(code: Column) -> Column:
    return F.shiftrightunsigned(code, REST_BITS + PLACE_BITS)


def with_signature(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: an array with a number for each bin that has k-mers, bin and tuple hash combined.

    NULL counts as the empty text, which has one k-mer, the empty word.
    """
    place, others = F.lit(PLACE), F.lit(~PLACE)
    words, kmers = F.col("_w"), F.col("_k")
    whole = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn("_w", F.split(whole, f"{SPACE}+"))
    df = df.withColumn("_w", F.when(F.char_length(whole) > LONG_WORDS * F.size("_w"), F.split(whole, "")).otherwise(F.col("_w")))
    df = df.withColumn("_k", F.sort_array(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)).bitwiseAND(others).bitwiseOR(i))))
    occurrence = lambda k, i: run_offset(kmers, i, lambda other: other.bitwiseAND(others) == k.bitwiseAND(others))
    df = df.withColumn("_k", F.sort_array(F.transform(
        kmers, lambda k, i: F.xxhash64(k.bitwiseAND(others), occurrence(k, i)).bitwiseAND(others).bitwiseOR(k.bitwiseAND(place)))))
    smallest = F.filter(kmers, lambda k, i: F.coalesce(_bin(F.get(kmers, i - 2)) != _bin(k), F.lit(True)))
    in_text_order = lambda k: F.shiftleft(_bin(k), REST_BITS + PLACE_BITS).bitwiseOR(F.shiftleft(k.bitwiseAND(place), REST_BITS)).bitwiseOR(
        F.shiftrightunsigned(k, PLACE_BITS).bitwiseAND(F.lit(REST)))
    df = df.withColumn("_k", F.sort_array(F.transform(smallest, in_text_order)))
    rest = lambda k: k.bitwiseAND(F.lit(REST))
    partner = lambda k, i: F.when(_bin(F.get(kmers, i + 1)) == _bin(k), rest(F.get(kmers, i + 1)))
    tuples = F.transform(kmers, lambda k, i: F.when(
        F.coalesce(_bin(F.get(kmers, i - 1)) != _bin(k), F.lit(True)),
        F.shiftleft(_bin(k), 16).bitwiseOR(F.xxhash64(rest(k), partner(k, i)).bitwiseAND(F.lit(0xFFFF))).cast("int")))
    return df.withColumn(out, F.array_compact(tuples)).drop("_w", "_k")


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either signature in which both have the same tuple."""
    bins = lambda s: F.transform(s, lambda x: F.shiftright(x, 16))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def as_text(signature: Column) -> Column:
    """Six hexadecimal digits for each bin: two for its number, four for its tuple."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")


def next_ids(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id) in ascending order; the first follows the last.

    Ids are dealt out by ranges; each range finds its successors alone, and
    its last id takes the first of the next range from a table with one row a
    range.
    """
    ranged = cut_lineage(ids.distinct().repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))
    order, whole = Window.orderBy("part"), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(order), F.first("first").over(whole)).alias("after"))
    inner = ranged.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id")))
    return inner.join(F.broadcast(firsts), "part").select("doc_id", F.coalesce("next_id", "after").alias("next_id"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints respond to an edit and to another text.

    The edited text is the text with its last quarter (rounded down, in code
    points) replaced by as much, or all, of the start of the next document.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the edited text's fingerprint
    and to the next document's. NULL texts count as empty; a document alone is
    its own successor; rows without an id are left out; of rows that repeat an
    id, each is edited, and the smallest text stands for the id as successor.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc_id is not null")
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    sizes = texts.groupBy("doc_id").agg(F.max(quarter).alias("take"))
    follows = next_ids(texts.select("doc_id"))
    wanted = follows.join(sizes, "doc_id").select(F.col("doc_id").alias("before"), F.col("next_id").alias("doc_id"), "take")
    heads = texts.join(wanted, "doc_id").select(
        F.col("before").alias("doc_id"), F.col("doc_id").alias("next_id"), F.substring("text", F.lit(1), F.col("take")).alias("head"))
    heads = heads.groupBy("doc_id").agg(F.min("head").alias("head"), F.min("next_id").alias("next_id"))
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - quarter), F.substring("head", F.lit(1), quarter))
    both = texts.join(heads, "doc_id").select("doc_id", "next_id", "text", edited.alias("edited"))
    signed = with_signature(with_signature(both, "text", "own"), "edited", "changed").select(
        "doc_id", "next_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "own", "changed")
    signed = cut_lineage(signed)
    after = signed.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("theirs"))
    return signed.join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("theirs")).alias("near_next"))


def fingerprints_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how alike they are."""
    return edited_fingerprints(table(spark, root, "documents"))
