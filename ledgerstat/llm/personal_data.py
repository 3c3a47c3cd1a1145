"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and terms that give them away.

Patterns find the protected values. A term that turns up next to one value, or
next to values of one kind, tells who or what is meant even after the value
itself is gone. How much it tells is measured over the corpus: the pointwise
mutual information of term and value (or kind) as a share of the information
content of the latter, 1 if the term surely never stands anywhere else. The
share of a term's places that are next to the value is taken at its lower
confidence bound, and must be most of them: one sighting proves nothing,
however large the corpus. Terms above ``GENERALISE`` are replaced by a general word, those above
``REMOVE`` are removed, wherever they stand.

Surroundings are compared by hash, so copies of a passage count once. All
work is column expressions; texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstat.llm.text import NOT_WORD, ROW, Packed, keyed, table, unkeyed
from ledgerstat.session import cut_lineage

#: What to look for, in the order of reports. Possessive repeats and look-behinds
#: only spare useless attempts; they match what the plain patterns match.
LOCAL = "[A-Za-z0-9._%+-]"
DOMAIN = "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{DOMAIN}++(?:\.{DOMAIN}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Characters on each side of a value in which terms are looked for, and the least length of a term.
NEARBY_CHARS = 60
MIN_TERM_CHARS = 3
#: Standard errors of the lower confidence bound: one-sided, 90%.
CONFIDENCE = 1.2816
#: The least share of a term's places, at that bound, that must be next to the value. A term seen once reaches 0.38.
MOST = 0.5
GENERALISE, REMOVE = 0.8, 0.95
#: Terms that are broadcast (some 50 MB) to be looked up in all texts. More are joined by term.
TERM_BLOCK = 500_000
#: Relative error of the first, rough count of a term's places. Terms are given up only if half of it is too many.
ROUGH = 0.2


def _passes_luhn(digits: Column) -> Column:
    size = F.char_length(digits)
    digit = lambda i: F.substring(digits, size - i, F.lit(1)).cast("int")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda acc, i: acc + F.when(i % 2 == 1, doubled(digit(i))).otherwise(digit(i)))
    return total % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    size = F.char_length(digits)
    if kind == "ip":
        return found.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(size.between(16, 19), _passes_luhn(digits)).otherwise(False)
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Array of (kind, start, end, value) of the valid matches, in code points, the end exclusive.

    The text between matches gives their places.
    """
    empty = F.expr("cast(array() as array<struct<kind: string, start: int, end: int, value: string>>)")
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    pairs = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), found.alias("value"))

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        keep = pair["value"].isNotNull() & _valid(kind, pair["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    all_spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda acc: acc["spans"])
    needed = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else text.rlike("[0-9]")
    return F.when(needed, all_spans).otherwise(empty)


def protected_values(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text, spans): every row's text and the values found, by kind and then place."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.select("doc_id", "text", F.concat(*[_spans(F.col("text"), k) for k in PATTERNS]).alias("spans"))


def _terms(text: Column) -> Column:
    """Words with their gaps: joining them with one character each gives the text's length."""
    return F.split(text, NOT_WORD, -1)


def _place(words: Column, at: Column) -> Column:
    """A hash of the words around the one at ``at``, itself included."""
    return F.xxhash64(F.slice(words, F.greatest(at - 4, F.lit(1)), F.lit(12)))


def _near(text: Column, words: Column, span: Column) -> Column:
    """(kind, value, context, terms) of a value found: a hash of the text around it, and the whole words there with their places."""
    # One character more than needed tells whether the outermost word is cut.
    before = F.substring(text, F.greatest(span["start"] - NEARBY_CHARS, F.lit(1)), F.least(span["start"], F.lit(NEARBY_CHARS + 1)))
    after = F.substring(text, span["end"] + 1, F.lit(NEARBY_CHARS + 1))
    whole = lambda side: F.greatest(F.lit(0), F.size(_terms(side)) - 1 - (F.char_length(side) > NEARBY_CHARS).cast("int"))
    first = F.size(_terms(F.substring(text, F.lit(1), span["start"]))) - 1
    behind = first + F.size(_terms(span["value"]))
    listed = lambda start, n: F.transform(F.slice(words, start + 1, n), lambda w, i: F.struct(w.alias("term"), _place(words, start + i).alias("place")))
    terms = F.concat(listed(first - whole(before), whole(before)), listed(behind, whole(after)))
    return F.struct(
        span["kind"].alias("kind"), span["value"].alias("value"), F.xxhash64(before, after).alias("context"),
        F.filter(terms, lambda t: F.char_length(t["term"]) >= MIN_TERM_CHARS).alias("terms"))


def _relations(near: DataFrame, of: str) -> DataFrame:
    """(term, together, contexts): places a term shares with one value or kind, and the surroundings that has in all.

    Of relations with equally many places, only the most telling one is listed.
    """
    contexts = near.groupBy(of).agg(F.count_distinct("context").alias("contexts"))
    pairs = near.select(of, F.explode("terms").alias("t")).groupBy(of, "t.term").agg(F.count_distinct("t.place").alias("together"))
    return pairs.join(F.broadcast(contexts) if of == "kind" else contexts, of).groupBy("term", "together").agg(F.min("contexts").alias("contexts"))


def _disclosure(everywhere: Column, documents: int) -> Column:
    """PMI(term, value) / IC(value) = 1 + log P(value | term) / IC(value), with the lower end of Wilson's interval for P.

    It is 0 if P may be less than ``MOST``.
    """
    share, spread = F.col("together") / everywhere, CONFIDENCE**2 / everywhere
    error = CONFIDENCE * F.sqrt(share * (1 - share) / everywhere + spread / everywhere / 4)
    content = F.log(F.greatest(F.lit(2.0), (documents + 1) / F.col("contexts")))
    least = (share + spread / 2 - error) / (1 + spread)
    return F.when(least > MOST, 1 + F.log(least) / content).otherwise(0.0)


def _found_in(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``terms`` joined with every place in ``docs`` where they stand, as word number ``at``."""
    if terms.count() <= TERM_BLOCK:
        return docs.select("doc_id", "words", F.posexplode_outer("words").alias("at", "term")).join(F.broadcast(terms), "term")
    # Words travel to the terms without their texts; what they meet goes back by a hash of the text.
    texts = docs.withColumn("_key", F.struct(F.xxhash64("words").alias("h"), F.xxhash64(F.lit(1), "words").alias("g")))
    met = texts.select("_key", F.posexplode_outer("words").alias("at", "term")).join(terms, "term")
    met = met.groupBy("_key").agg(F.collect_set(F.struct("at", *terms.columns)).alias("met"))
    return texts.join(met, "_key").select("doc_id", "words", F.explode("met").alias("m")).select("doc_id", "words", "m.*")


def telling_terms(docs: DataFrame, near: DataFrame, documents: int) -> DataFrame:
    """(term, disclosure): terms that tell of a protected value or kind, by their most telling relation.

    ``docs`` has ``documents`` rows with an array of ``words``; ``near`` has a row for each value found, as from ``_near``.
    """
    related = cut_lineage(_relations(near, "value").unionByName(_relations(near, "kind")))
    place = _place(F.col("words"), F.col("at")).alias("place")
    # Common words stand next to values too. A count that needs no shuffle of places rules them out.
    words = docs.select("words", F.posexplode_outer("words").alias("at", "term")).where(F.char_length("term") >= MIN_TERM_CHARS)
    rough = words.select("term", place).groupBy("term").agg(F.approx_count_distinct("place", ROUGH).alias("rough"))
    at_least = F.greatest(F.col("together"), F.col("rough") / 2)
    possible = related.join(rough, "term").where(_disclosure(at_least, documents) > GENERALISE).select("term").distinct()
    seen = _found_in(docs, cut_lineage(possible)).select("term", place).groupBy("term").agg(F.count_distinct("place").alias("everywhere"))
    disclosure = F.max(_disclosure(F.col("everywhere"), documents)).alias("disclosure")
    return related.join(seen, "term").groupBy("term").agg(disclosure).where(F.col("disclosure") > GENERALISE)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) for every row of ``docs``.

    ``spans`` is an array of (kind, start, end, value): protected values by
    kind and place, then telling terms outside them, of kind ``general`` or ``removed``.
    NULL texts count as empty. Of rows repeating an id, each has the values of
    its own text, and the terms of all.
    """
    found = protected_values(docs, id_col, text_col)
    found = found.select("doc_id", "text", "spans", F.when(F.size("spans") > 0, _terms(F.col("text"))).alias("words"))
    near = F.transform("spans", lambda s: _near(F.col("text"), F.col("words"), s))
    values = cut_lineage(found.select("doc_id", "spans", near.alias("near")))
    words = docs.select(F.col(id_col).alias("doc_id"), _terms(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    telling = cut_lineage(telling_terms(words, values.select(F.explode("near").alias("n")).select("n.*"), values.count()))
    start = F.char_length(F.array_join(F.slice("words", F.lit(1), F.col("at")), " ")) + (F.col("at") > 0).cast("int")
    kind = F.when(F.col("disclosure") > REMOVE, "removed").otherwise("general")
    places = _found_in(words, telling).select("doc_id", kind.alias("kind"), start.alias("start"), "term")
    span = F.struct("kind", "start", (F.col("start") + F.char_length("term")).alias("end"), F.col("term").alias("value"))
    extra = places.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set(span)).alias("terms"))
    joined = values.join(extra, values["doc_id"] == extra["_id"], "left")
    outside = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    return joined.select("doc_id", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", outside)).alias("spans"))


def sanitised(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with protected values replaced by their kind in brackets, telling terms by ``[term]`` or nothing.

    Where spans overlap, the first to start stands for all. Each row is treated by itself, whether its id is NULL, repeated or neither.
    """
    rows = keyed(docs)
    packed = Packed(rows, ROW, text_col)
    found = find_personal_data(rows, ROW, text_col).where(F.size("spans") > 0).select(F.col("doc_id").alias("_found"), "spans")
    joined = packed.df.join(found, packed.df["_id"] == found["_found"], "left")
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def put(acc: Column, s: Column) -> Column:
        mark = F.when(s["kind"] == "removed", "").when(s["kind"] == "general", "[term]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        grown = F.concat(acc["out"], F.substring("_text", acc["at"] + 1, s["start"] - acc["at"]), mark)
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], grown).otherwise(acc["out"]).alias("out"))

    rest = lambda acc: F.concat(acc["out"], F.substring("_text", acc["at"] + 1, F.char_length("_text")))
    text = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), put, rest)
    return unkeyed(packed.unpacked(joined.withColumn("_text", F.when(F.col("spans").isNull(), F.col("_text")).otherwise(text))))


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_personal_data(table(spark, root, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *map(of, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
