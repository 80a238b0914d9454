"""Benchmark passages in documents, found by fingerprints of windows as long as the item.

Texts become words (runs of letters and digits, in lower case) and shingles of
five words. A window is a run of as many shingles as a benchmark item has. Only
windows that hold at least one shingle of the benchmark can resemble an item, so
these alone get a 64-bit SimHash, in which every shingle counts as often as it
occurs. Fingerprints within a Hamming radius must nearly agree in one of a few
blocks; each window is looked up under all block values that near, so one equality
join finds every fingerprint within the radius. What it finds is then compared
exactly, by the weighted Jaccard coefficient of the shingles.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frames import bound, column, documents, settled, unused

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCKS, BLOCK_BITS = 8, 8
# Two fingerprints this near differ in at most RADIUS // BLOCKS = 2 bits of some block. Windows
# at the similarity threshold differ in about 10 bits, with a standard deviation of 3.
RADIUS = 23
# A benchmark of at most so much text is copied to all executors; a larger one is joined by shuffle.
BROADCAST_BYTES = 4 << 20


def shingle_hashes(text: Column) -> Column:
    """Hashes of the shingles of a text, in order; empty for null and for texts of fewer words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    starts = lambda w: F.when(F.size(w) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1)).otherwise(F.array().cast("array<int>"))
    return bound(words, lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))))


def simhash(shingles: str) -> Column:
    """64-bit fingerprint of an array of hashes: each bit as in most of them."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(CAST(2 * aggregate({shingles}, 0,"
        f" (n, h) -> n + CAST(shiftright(h, b) & 1 AS INT)) > size({shingles}) AS BIGINT), b))"
    )


def _blocks(fingerprint: str) -> Column:
    """One row per block of a fingerprint: ``block``, its number, and ``value``."""
    value = lambda number: F.shiftrightunsigned(F.col(fingerprint), number * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return F.posexplode(F.array(*map(value, range(BLOCKS)))).alias("block", "value")


def _near_values() -> list[int]:
    """Every difference of a block in at most ``RADIUS // BLOCKS`` bits."""
    return [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]


def weighted_similarity(one: str, two: str) -> Column:
    """Weighted Jaccard coefficient of two arrays, in which a value weighs as much as it occurs."""
    both = F.expr(
        f"aggregate(array_distinct({one}), 0, (n, x) -> n + least(size(filter({one}, y -> y = x)), size(filter({two}, y -> y = x))))"
    )
    return both / (F.size(one) + F.size(two) - both)


def _alike(docs: DataFrame, benchmark: DataFrame, doc_id: str, text: str, item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every window that resembles an item, with the id of its document and ``mark``, the hash of the text it is in."""
    items = settled(
        benchmark.select(column(item_id).alias("item_id"), shingle_hashes(column(item_text)).alias("item"))
        .where(F.size("item") > 0).withColumn("length", F.size("item")).withColumn("item_print", simhash("item"))
    )
    size = benchmark.agg(F.sum(F.octet_length(column(item_text)))).first()[0] or 0
    shared = F.broadcast if size <= BROADCAST_BYTES else lambda frame: frame

    # Where in a document an item would start if this shingle were in its place.
    known = items.select("length", F.posexplode("item").alias("place", "shingle")).distinct()
    rows = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"), F.xxhash64(column(text)).alias("mark"))
    at = rows.select("doc_id", "mark", F.posexplode(shingle_hashes(F.col("text"))).alias("at", "shingle"))
    begins = at.join(shared(known), "shingle").select("doc_id", "mark", F.struct((F.col("at") - F.col("place")).alias("begin"), "length").alias("begin"))
    begins = settled(begins.groupBy(F.col("doc_id").alias("own_id"), F.col("mark").alias("own_mark")).agg(F.collect_set("begin").alias("begins")))

    # The windows there, kept within the text. Few texts have any, and only these are read in full.
    def window(shingles: Column, begin: Column) -> Column:
        start = F.greatest(F.lit(0), F.least(begin["begin"], F.size(shingles) - begin["length"]))
        return F.struct(begin["length"].alias("length"), start.alias("start_word"), F.slice(shingles, start + 1, begin["length"]).alias("found"))

    found = bound(shingle_hashes(F.col("text")), lambda x: F.transform("begins", lambda b: window(x, b)))
    windows = rows.join(begins, (F.col("mark") == F.col("own_mark")) & F.col("doc_id").eqNullSafe(F.col("own_id")))
    windows = settled(windows.select("doc_id", "mark", F.inline(found)).distinct().withColumn("print", simhash("found")))

    # Fingerprints alone meet by their blocks; the shingles come in for what is within the radius.
    own = windows.select("length", "print").distinct().select("*", _blocks("print"))
    own = own.withColumn("value", F.explode(F.transform(F.array(*map(F.lit, _near_values())), lambda flip: F.col("value").bitwiseXOR(flip))))
    stored = items.select("length", "item_print").distinct().select("*", _blocks("item_print"))
    near = own.join(shared(stored), ["length", "block", "value"]).withColumn("distance", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))))
    near = near.where(F.col("distance") <= RADIUS).select("length", "print", "item_print", "distance").distinct()
    met = windows.join(near, ["length", "print"]).join(shared(items), ["length", "item_print"])
    return met.withColumn("similarity", weighted_similarity("found", "item")).where(F.col("similarity") >= THRESHOLD)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and item that it holds: where the best window starts, in words, its distance and similarity.

    Rows that share an id, or have none, count as one document. Items of fewer
    than five words tell nothing and are never found; repeated items are.
    """
    judged = _alike(docs, benchmark, doc_id, text, item_id, item_text)
    best = F.max_by(F.struct("start_word", "length", "distance", "similarity"), F.struct("similarity", -F.col("start_word")))
    return judged.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", F.col("best.start_word").alias("start_word"), (F.col("best.length") + SHINGLE_WORDS - 1).alias("n_words"),
        F.col("best.distance").alias("distance"), F.col("best.similarity").alias("similarity"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; others that share their id, or have none either, stay."""
    leaked, mark = unused(docs, "leaked_id"), unused(docs, "leaked_mark")
    leaks = settled(_alike(docs, benchmark, doc_id, text).select(F.col("doc_id").alias(leaked), F.col("mark").alias(mark)).distinct())
    return docs.join(leaks, (F.xxhash64(column(text)) == F.col(mark)) & column(doc_id).eqNullSafe(F.col(leaked)), "left_anti")


def leaked_documents(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return find_leaks(documents(spark, source), documents(spark, source, "benchmark"))
