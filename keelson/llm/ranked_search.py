"""Ranked search over whole texts with a stored index of compressed, bounded blocks.

The index is a table. Documents are dealt into shards, and each term of a shard
has a list of its documents in blocks of ``BLOCK`` entries. A block's head states
the greatest count and the shortest document in it, which bound what any of its
documents can score, so that the block itself need not be unpacked to pass over it.

A shard answers a query by these bounds. Lists whose bounds together stay below
the worst of the best scores so far cannot bring in a document alone; only the
others, the essential lists, are read in full. What they find is then looked up
in the remaining lists, strongest first, and dropped as soon as the bounds of the
blocks it falls in rule it out. The best of all shards are merged.

The score of a document sums, over the query's terms with repeats, the term's
weight times (10**9 * tf) / (1000 * tf + 8 * m), in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.frames import column, documents, settled
from keelson.llm.textscan import SLICE_BYTES, Scan, mix, passages, slices

BLOCK = 128
# Most documents and bytes of text of one shard.
SHARD_DOCS = 1 << 16
SHARD_BYTES = 16 << 20
# Queries are answered in lots of so many bytes of text, each of which is sent to all tasks.
LOT_BYTES = 1 << 20
BEST = 10
# Documents looked at before the first bound is known.
_FIRST_WINDOW = 1024

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_PARTS_TERMS = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])
_HEAD = np.dtype([("last", "<u4"), ("most", "<u4"), ("shortest", "<u4"), ("entry_at", "<u4"), ("count_at", "<u4"), ("entry_bytes", "u1"), ("count_bytes", "u1")])


def terms(text: str) -> Counter[str]:
    """How often each term stands in ``text``; only A to Z are folded."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    return Counter(np.where(_PARTS_TERMS[data], np.uint8(32), data).tobytes().decode().split(" ")) - Counter({"": len(data) + 1})


class _Shard:
    """Term counts of documents, gathered until they are written as rows of the index."""

    def __init__(self):
        self.ids: list[pa.Array] = []
        self.docs = self.size = 0
        self.names: dict[int, bytes] = {}
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        parts = [texts] if len(texts) > 1 or texts.nbytes <= 2 * SLICE_BYTES else passages(texts[0].as_py(), 1)
        for part in parts:
            scan = Scan(pc.ascii_lower(part), _PARTS_TERMS)
            hashes = scan.hashes.of(scan.starts, scan.ends)
            doc = np.repeat(np.arange(len(part)), scan.word_counts) + self.docs
            order = np.argsort(hashes ^ mix(doc.astype(np.uint64)), kind="stable")
            hashes, doc = hashes[order], doc[order]
            first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(hashes, prepend=np.uint64(0)) != 0))
            self.found.append((hashes[first], doc[first], np.diff(np.append(first, len(doc)))))
            data, place = scan.data.tobytes(), order[first]
            new, at = np.unique(hashes[first], return_index=True)
            for name, a, b in zip(new.tolist(), scan.starts[place[at]].tolist(), scan.ends[place[at]].tolist(), strict=True):
                if name not in self.names:
                    self.names[name] = data[a:b]
            self.size += len(scan.data)
        self.docs += len(texts)
        self.ids.append(ids)

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        """One row for the documents, with null as term, then one for each term."""
        hashes, doc, count = (np.concatenate(x) for x in zip(*self.found, strict=True))
        order = np.lexsort((doc, hashes))
        hashes, doc, count = hashes[order], doc[order], count[order]
        # A long text comes in parts; its counts are summed.
        first = np.flatnonzero(np.diff(doc, prepend=-1) | (np.diff(hashes, prepend=np.uint64(0)) != 0))
        if not len(first):
            return
        hashes, doc, count = hashes[first], doc[first], np.add.reduceat(count, first)
        lengths = np.bincount(doc, weights=count, minlength=self.docs).astype(np.int64)
        begins = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
        sizes = np.diff(np.append(begins, len(doc)))
        ids = pa.concat_arrays(self.ids)
        yield pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([None], pa.string()), pa.array([int((lengths > 0).sum())]), pa.array([None], pa.binary()), pa.array([None], pa.binary()),
            pa.array([None], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([lengths.tolist()], pa.list_(pa.int64())),
        ], _COLUMNS)

        place = np.arange(len(doc)) - np.repeat(begins, sizes)
        opens = np.flatnonzero(place % BLOCK == 0)
        inside = np.diff(np.append(opens, len(doc)))
        gap = np.diff(doc, prepend=-1)
        gap[begins] = doc[begins] + 1
        head = np.zeros(len(opens), _HEAD)
        head["last"], head["most"] = doc[opens + inside - 1], np.maximum.reduceat(count, opens)
        head["shortest"] = np.minimum.reduceat(lengths[doc], opens)
        of_list = np.searchsorted(begins, opens, side="right") - 1
        heads = np.append(np.searchsorted(of_list, np.arange(len(begins))), len(opens))
        packed = [_binary(head.tobytes(), heads * _HEAD.itemsize)]
        for name, values in (("entry", gap), ("count", count)):
            greatest = np.maximum.reduceat(values, opens)
            wide = np.select([greatest < 1 << 8, greatest < 1 << 16], [1, 2], 4)
            ends = np.concatenate([[0], np.cumsum(wide * inside)])
            head[f"{name}_bytes"], head[f"{name}_at"] = wide, ends[:-1] - ends[heads[of_list]]
            kept = np.arange(4) < np.repeat(wide, inside)[:, None]
            packed.append(_binary(values.astype("<u4").view(np.uint8).reshape(-1, 4)[kept].tobytes(), ends[heads]))
        packed[0] = _binary(head.tobytes(), heads * _HEAD.itemsize)
        total = len(begins)
        none = [pa.nulls(total, pa.list_(ids.type)), pa.nulls(total, pa.list_(pa.int64()))]
        names = pa.array([self.names[x].decode() for x in hashes[begins].tolist()], pa.string())
        rows = pa.RecordBatch.from_arrays([pa.array(np.full(total, number)), names, pa.array(sizes), *packed, *none], _COLUMNS)
        yield from (rows.slice(i, 10_000) for i in range(0, total, 10_000))


_COLUMNS = ["shard", "term", "n_docs", "heads", "entries", "counts", "ids", "lengths"]


def _binary(data: bytes, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index of ``docs``. Null text has no terms; each row is a document of its own."""
    rows = docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for batch in batches:
            for row, part in slices(batch["text"]):
                if shard.docs and (shard.docs + len(part) > SHARD_DOCS or shard.size + part.nbytes > SHARD_BYTES):
                    yield from shard.rows(number)
                    number, shard = number + 1, _Shard()
                shard.add(batch["doc_id"].slice(row, len(part)), part)
        if shard.docs:
            yield from shard.rows(number)

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"shard long, term string, n_docs long, heads binary, entries binary, counts binary, ids array<{kind}>, lengths array<long>"
    return settled(rows.mapInArrow(index, schema))


def _part(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied by; it grows with ``count`` and falls with ``norm``."""
    count = count.astype(np.int64)
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


class _List:
    """The documents of a term in one shard; blocks are unpacked when first needed."""

    def __init__(self, heads: bytes, entries: bytes, counts: bytes, size: int, norms: np.ndarray, norm_of: Callable[[np.ndarray], np.ndarray]):
        self.heads = np.frombuffer(heads, _HEAD)
        self.entries, self.counts, self.norms = entries, counts, norms
        self.last = self.heads["last"].astype(np.int64)
        self.sizes = np.full(len(self.heads), BLOCK)
        self.sizes[-1] = size - BLOCK * (len(self.heads) - 1)
        self.bounds = _part(self.heads["most"], norm_of(self.heads["shortest"].astype(np.int64)))
        # A packed block stands as copies of its last document, so that the list is in order throughout.
        self.docs, self.parts = np.repeat(self.last, self.sizes), np.zeros(size, np.int64)
        self.packed = np.ones(len(self.heads), bool)

    def unpack(self, blocks: np.ndarray) -> None:
        for i in blocks[self.packed[blocks]].tolist():
            head, size, at = self.heads[i], int(self.sizes[i]), i * BLOCK
            gaps = np.frombuffer(self.entries, f"<u{head['entry_bytes']}", size, int(head["entry_at"]))
            counts = np.frombuffer(self.counts, f"<u{head['count_bytes']}", size, int(head["count_at"]))
            docs = np.cumsum(gaps, dtype=np.int64) + (self.last[i - 1] if i else -1)
            self.docs[at : at + size], self.parts[at : at + size] = docs, _part(counts, self.norms[docs])
            self.packed[i] = False

    def between(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``low`` on and before ``high``, and what they score."""
        first, last = np.searchsorted(self.last, [low, high - 1])
        self.unpack(np.arange(first, min(last + 1, len(self.last))))
        a, b = np.searchsorted(self.docs[first * BLOCK : (last + 1) * BLOCK], [low, high]) + first * BLOCK
        return self.docs[a:b], self.parts[a:b]


def best_of_shard(lists: list[tuple[int, _List]], docs: int, rank: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents with a score above 0 for ``(weight, list)`` of a query's terms; of equal scores, lesser ``rank`` goes first."""
    lists = sorted(lists, key=lambda x: x[0] * int(x[1].bounds.max()))
    reach = np.cumsum([weight * int(x.bounds.max()) for weight, x in lists])
    top, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    low, width = 0, _FIRST_WINDOW
    while low < docs:
        high = min(low + width, docs)
        optional = int(np.searchsorted(reach, least))  # so many lists stay below the least score together
        total = np.zeros(high - low, np.int64)
        for weight, x in lists[optional:]:
            found, parts = x.between(low, high)
            total[found - low] += weight * parts
        found = np.flatnonzero(total)
        score, found = total[found], found + low
        for i in range(optional - 1, -1, -1):
            if not len(found):
                break
            weight, x = lists[i]
            block = np.minimum(np.searchsorted(x.last, found), len(x.last) - 1)
            others = reach[i - 1] if i else 0
            possible = score + others + weight * x.bounds[block] >= least
            found, score, block = found[possible], score[possible], block[possible]
            x.unpack(np.unique(block))
            at = np.minimum(np.searchsorted(x.docs, found), len(x.docs) - 1)
            score = score + np.where(x.docs[at] == found, weight * x.parts[at], 0)
        found, score = found[score >= least], score[score >= least]
        top, scores = np.concatenate([top, found]), np.concatenate([scores, score])
        order = np.lexsort((rank[top], -scores))[:best]
        top, scores = top[order], scores[order]
        least = int(scores[-1]) if len(top) == best else 1
        low, width = high, 4 * width
    return top, scores


def _answer(
    shard: pa.Table, asked: list[tuple], weight: dict[str, int], norm_of: Callable[[np.ndarray], np.ndarray], best: int, schema: pa.Schema
) -> pa.Table:
    """The best documents of a shard for each ``(id, mark, terms)`` asked."""
    about = shard.filter(pc.is_null(shard["term"]))
    norms = norm_of(about["lengths"].combine_chunks().flatten().to_numpy())
    ids = about["ids"].combine_chunks().flatten()
    rank = np.empty(len(ids), np.int64)
    rank[np.asarray(pc.sort_indices(ids))] = np.arange(len(ids))
    held = {
        r["term"]: _List(r["heads"], r["entries"], r["counts"], r["n_docs"], norms, norm_of)
        for r in shard.filter(pc.is_valid(shard["term"])).select(_COLUMNS[1:6]).to_pylist()
    }
    found = [best_of_shard([(weight[t] * n, held[t]) for t, n in own.items() if t in held], len(ids), rank, best) for *_, own in asked]
    query = np.repeat(np.arange(len(asked)), [len(top) for top, _ in found])
    names, marks = pa.array([x[0] for x in asked], schema.field("query_id").type), pa.array([x[1] for x in asked])
    top, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.Table.from_arrays([names.take(pa.array(query)), marks.take(pa.array(query)), ids.take(pa.array(top)), pa.array(scores)], schema=schema)


def _lots(queries: DataFrame) -> Iterator[list[tuple]]:
    """Rows of ``queries`` in lots of about ``LOT_BYTES`` of text."""
    lot, size = [], 0
    for row in queries.toLocalIterator():
        lot.append(tuple(row))
        size += len(row[1])
        if size > LOT_BYTES:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def search(index: DataFrame, queries: DataFrame, query_id: str = "item_id", text: str = "text", best: int = BEST) -> DataFrame:
    """(query id, rank, doc_id, score): the ``best`` documents of ``index`` for each row of ``queries``.

    Equal scores go by ascending doc_id, and ranks are unique. Documents that score
    0 are left out. Equal rows of ``queries`` are answered once, rows that share an
    id but not the text each on their own, and null texts not at all.
    """
    spark = index.sparkSession
    count, total = index.where("term is null").agg(F.sum("n_docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    kind, doc_kind = queries.schema[query_id].dataType, index.schema["ids"].dataType.elementType.simpleString()
    schema = f"query_id {kind.simpleString()}, mark long, doc_id {doc_kind}, score long"
    asked = queries.select(column(query_id).alias("query_id"), column(text).cast("string").alias("text")).where("text is not null").distinct()
    norm_of = lambda length: 25 + 75 * length * (count or 0) // max(total or 0, 1)
    answers = spark.createDataFrame([], schema)
    out = answers.toArrow().schema
    for lot in _lots(asked.select("query_id", "text", F.xxhash64("text").alias("mark"))):
        own = [(name, mark, terms(body)) for name, body, mark in lot]
        words = spark.createDataFrame([(x,) for x in set().union(*(c for _, _, c in own))], "term string")
        lists = settled(index.join(F.broadcast(words), "term").select(index.columns))
        known = {r[0]: r[1] for r in lists.groupBy("term").agg(F.sum("n_docs")).collect()}
        weight = {term: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for term, n in known.items()}

        shards = lists.union(index.where("term is null"))
        found = shards.groupBy("shard").applyInArrow(lambda shard: _answer(shard, own, weight, norm_of, best, out), schema)
        answers = answers.union(settled(found))
    place = F.row_number().over(Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return answers.withColumn("rank", place).where(F.col("rank") <= best).select(F.col("query_id").alias(query_id), "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, source: str) -> DataFrame:
    """The ten stored documents that match each benchmark item best."""
    return search(build_index(documents(spark, source)), documents(spark, source, "benchmark"))
