"""Quality of documents by what they say and by where they stand.

A document classifier weighs the words, signs and rule failures of a text. Its
evidence meets a prior that depends on the site: the share of good documents
under the same path, drawn towards that of the host, which is drawn towards that
of the whole corpus. How strongly follows from how much hosts and paths differ,
so a site with few documents is judged almost by the corpus alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frames import column, documents, settled
from keelson.llm.quality_rules import measure
from keelson.llm.textscan import Scan, slices

# Most labelled documents that the classifier learns from.
TRAINING_DOCUMENTS = 20_000
# A feature counts from so many labelled documents and standard errors on.
LEAST_DOCUMENTS, LEAST_ERRORS = 8, 5.0
MOST_FEATURES = 50_000
MOST_EVIDENCE = 12.0

_NOT_LETTER = np.array([not (chr(b).isalpha() or b >= 128) for b in range(256)])
_NOT_SIGN = np.array([chr(b).isalnum() or chr(b).isspace() or b >= 128 for b in range(256)])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every feature: words, runs of signs, and properties of the whole text."""
    owners, found = [], []
    for parts in (_NOT_LETTER, _NOT_SIGN):
        scan = Scan(pc.utf8_lower(texts), parts)
        owners.append(np.repeat(np.arange(len(texts)), scan.word_counts))
        found.append(scan.hashes.of(scan.starts, scan.ends))
    m = measure(texts)
    properties = (
        m["n_words"] < 20, 10 * m["n_repeat_words"] > 3 * m["n_words"], 10 * m["n_dup_lines"] > 3 * np.maximum(3, m["n_lines"]),
        2 * m["n_capitals"] > m["word_chars"], 10 * m["n_symbols"] > m["n_words"],
    )
    for number, holds in enumerate(properties):
        owners.append(np.flatnonzero(holds))
        found.append(np.full(int(holds.sum()), number, np.uint64))
    return np.concatenate(owners), np.concatenate(found)


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", good: str = "good") -> tuple[np.ndarray, np.ndarray, float]:
    """Hashes of telling features in ascending order, the evidence of each, and the share of good documents.

    ``labels(doc_id, good)`` holds a boolean; of more than ``TRAINING_DOCUMENTS``
    labels, those with certain hashes of the id are used. Rows with nulls are left out.
    """
    labels = labels.select(column(doc_id).alias("doc_id"), column(good).alias("good")).dropna()
    share = max(1, -(-labels.count() // TRAINING_DOCUMENTS))
    # Bounded by TRAINING_DOCUMENTS, so it may be copied everywhere.
    sample = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0))
    rows = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text")).join(sample, "doc_id").select("good", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(1)):
                is_good = batch.column(0).slice(row, len(part)).to_numpy(zero_copy_only=False)
                owner, found = features(part)
                kinds, place = np.unique(found, return_inverse=True)
                pairs = np.unique(place * len(part) + owner)
                place, owner = pairs // len(part), pairs % len(part)
                both = [np.bincount(place, side[owner], len(kinds)).astype(np.int64) for side in (is_good, ~is_good)]
                yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), *map(pa.array, both)], ["feature", "good", "bad"])

    totals = rows.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    counted = rows.mapInArrow(count, "feature long, good long, bad long").groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    rate = lambda side, total: F.log((F.col(side) + 0.5) / (total + 1.0))
    # Difference of the feature's shares among good and bad documents, in standard errors.
    share = (F.col("good") + F.col("bad")) / (totals[0] + totals[1])
    error = F.sqrt(share * (1 - share) * (1 / max(1, totals[0]) + 1 / max(1, totals[1]))) + 1e-9
    errors = F.abs(F.col("good") / max(1, totals[0]) - F.col("bad") / max(1, totals[1])) / error
    weighed = (
        counted.where(F.col("good") + F.col("bad") >= LEAST_DOCUMENTS)
        .select("feature", (rate("good", totals[0]) - rate("bad", totals[1])).alias("weight"), errors.alias("errors"))
        .where((F.col("errors") >= LEAST_ERRORS) & (F.abs("weight") >= 1))
        .orderBy(F.desc("errors"), "feature").limit(MOST_FEATURES).collect()
    )
    hashes, weights = np.array([r.feature for r in weighed], np.int64).view(np.uint64), np.array([r.weight for r in weighed])
    order = np.argsort(hashes)
    return hashes[order], weights[order], (totals[0] + 1) / (totals[0] + totals[1] + 2)


def evidence(texts: pa.Array, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of the telling features that each text has."""
    if not len(hashes):
        return np.zeros(len(texts))
    owner, found = features(texts)
    place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    known = hashes[place] == found
    pairs = np.unique(owner[known] * len(hashes) + place[known])
    total = np.bincount(pairs // len(hashes), weights[pairs % len(hashes)], len(texts))
    return np.clip(total, -MOST_EVIDENCE, MOST_EVIDENCE)


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _strength(sites: DataFrame, prior: Column) -> float:
    """How many documents the prior counts for: more, the less the sites' shares differ beyond chance."""
    share = F.col("good") / F.col("n")
    r = sites.where("n > 1").agg(
        F.sum(F.col("n") * (share - prior) ** 2).alias("between"), F.sum("n").alias("n"), F.count("*").alias("sites"),
        F.sum(F.col("n") * prior * (1 - prior)).alias("within"),
    ).first()
    if not r.n:
        return 1.0
    chance = r.within / r.n
    excess = (r.between - r.sites * chance) / r.n
    return float(np.clip(chance / excess - 1, 1, 1e6)) if excess > 0 else 1e6


def judge(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "host", path: str = "path", good: str = "good"
) -> DataFrame:
    """Per row: ``quality``, the probability that the document is good, ``evidence`` of its text, ``site_share``, and ``keep``.

    Null text counts as empty; a null host or path is a site of its own. Without
    labels of both kinds the text tells nothing.
    """
    hashes, weights, prior = learn(docs, labels, doc_id, text, good)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(3)):
                own = batch.slice(row, len(part))
                yield pa.RecordBatch.from_arrays([*own.columns[:3], pa.array(evidence(part, hashes, weights))], ["doc_id", "host", "path", "evidence"])

    site = lambda name: F.coalesce(F.concat(F.lit("="), column(name).cast("string")), F.lit(""))
    rows = docs.select(column(doc_id).alias("doc_id"), site(host).alias("host"), site(path).alias("path"), column(text).cast("string").alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = settled(rows.mapInArrow(weigh, f"doc_id {kind}, host string, path string, evidence double"))
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    rows = rows.withColumn("alone", chance(F.lit(float(np.log(prior / (1 - prior)))) + F.col("evidence")))

    paths = settled(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("alone").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = paths.agg(F.sum("n"), F.sum("good")).first()
    overall = F.lit((total[1] + prior) / (total[0] + 1) if total[0] else prior)
    by_host = _strength(hosts, overall)
    hosts = hosts.select("host", ((F.col("good") + by_host * overall) / (F.col("n") + by_host)).alias("host_share"))
    sites = settled(paths.join(hosts, "host"))
    by_path = _strength(sites, F.col("host_share"))
    # A document's own evidence counts once: its share of the path's sum is taken out.
    others = (F.greatest(F.lit(0.0), F.col("good") - F.col("alone")) + by_path * F.col("host_share")) / (F.col("n") - 1 + by_path)
    judged = rows.join(sites, ["host", "path"]).withColumn("site_share", F.least(F.lit(1 - 1e-6), F.greatest(F.lit(1e-6), others)))
    quality = chance(_logit(F.col("site_share")) + F.col("evidence"))
    return judged.select("doc_id", quality.alias("quality"), "evidence", "site_share", (quality >= 0.5).alias("keep"))


def judged_documents(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every stored document. Sources are the hosts, and the languages of a source its sections."""
    labels = documents(spark, source, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return judge(documents(spark, source), labels, host="source", path="lang")
