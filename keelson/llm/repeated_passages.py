"""Passages that stand in the corpus more than once, removed wherever they stand.

Every string of ``LENGTH`` bytes that starts at two places of the corpus is
removed at both, exactly and without looking at every pair of places:

1. Of the grams in a window of that length, the one with the least hash is its
   anchor. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so a text is described by few anchors, each with the stretch of
   text that its windows cover.
2. Where all stretches of an anchor are equal, all their windows repeat.
3. Elsewhere, mostly where a shared passage begins or ends, the windows of the
   anchor's different stretches are sorted by their hashes, which prefix sums
   give in constant time, and neighbours with equal hashes are compared by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frames import column, documents, settled
from keelson.llm.textscan import PrefixHash, mix, slices

LENGTH = 400
GRAM = 32
# Stretches compared at once, and of one anchor before they are split into blocks.
BUCKET_STRETCHES = 4_000
BLOCK_STRETCHES = 20_000
_SLICE_BYTES = 2 << 20


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` values in a row, from running minima within blocks of that width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], onward[width - 1 : width - 1 + count])


def stretches(texts: pa.Array, length: int, gram: int) -> dict[str, np.ndarray]:
    """Per anchor: its text, first and last window start there, and hashes of the anchor and of what its windows cover."""
    data, offsets = _bytes_of(texts)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return {"text": none, "low": none, "high": none, "anchor": none, "covered": none}
    hashes = PrefixHash(data)
    at = np.arange(len(data) - gram + 1)
    # The upper half of a gram's hash, then its place, so that of equal grams the first one counts.
    grams = (hashes.of(at, at + gram) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchor = (sliding_minimum(grams, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(anchor)), side="right") - 1
    whole = np.arange(len(anchor)) + length <= offsets[text + 1]
    change = np.ones(len(anchor), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    low = np.flatnonzero(change & whole)
    ends = np.flatnonzero(np.concatenate([change[1:] | ~whole[1:], [True]]) & whole)
    begin = offsets[text[low]]
    return {
        "text": text[low], "low": low - begin, "high": ends - begin,
        "anchor": hashes.of(anchor[low], anchor[low] + gram).view(np.int64), "covered": hashes.of(low, ends + length).view(np.int64),
    }


def repeated_windows(contents: list[bytes], anchors: np.ndarray, blocks: np.ndarray | None, length: int) -> Iterator[tuple[int, int, int]]:
    """(content, first start, last start) of runs of windows that another place of ``contents`` holds too.

    Only windows under the same anchor are equal. With ``blocks``, a window counts
    only if its equal is in the other block.
    """
    data = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.array([len(x) for x in contents])
    counts, begins = sizes - length + 1, np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(contents)), counts)
    first = np.cumsum(counts) - counts
    starts = np.arange(len(owner)) - first[owner] + begins[owner]
    keys = PrefixHash(data).of(starts, starts + length) ^ mix(anchors.view(np.uint64))[owner]
    order = np.argsort(keys, kind="stable")
    near = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    one, two = order[near], order[near + 1]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    same = np.zeros(len(near), bool)
    for i in range(0, len(near), 8192):
        a, b = starts[one[i : i + 8192]], starts[two[i : i + 8192]]
        same[i : i + 8192] = (windows[a] == windows[b]).all(axis=1)
    again = np.zeros(len(owner) + 1, bool)
    if blocks is None:
        again[one[same]] = again[two[same]] = True
    else:  # within a run of equal windows, all count as soon as it holds both blocks
        joined = np.zeros(len(order), bool)
        joined[near[same] + 1] = True
        run = np.cumsum(~joined) - 1
        side = blocks[owner[order]]
        low, high = np.full(run[-1] + 1, np.iinfo(np.int64).max), np.full(run[-1] + 1, -1)
        np.minimum.at(low, run, side)
        np.maximum.at(high, run, side)
        again[order[(low < high)[run]]] = True
    edge = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
    opens = np.flatnonzero(again[:-1] & (edge[:-1] | ~np.concatenate([[False], again[:-2]])))
    closes = np.flatnonzero(again[:-1] & (edge[1:] | ~again[1:]))
    yield from zip(owner[opens].tolist(), (opens - first[owner[opens]]).tolist(), (closes - first[owner[closes]]).tolist(), strict=True)


def _marked(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, mark, text); the mark tells rows apart that share an id or have none."""
    body = F.coalesce(column(text).cast("string"), F.lit(""))
    return docs.select(column(doc_id).alias("doc_id"), F.xxhash64(body).alias("mark"), body.alias("text"))


def _same_row(doc_id: str, mark: str) -> Column:
    return (F.col("mark") == F.col(mark)) & F.col("doc_id").eqNullSafe(F.col(doc_id))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, mark, low, high) of bytes to remove, for ``docs(doc_id, mark, text)``; spans may overlap."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(2), _SLICE_BYTES):
                found = stretches(part, length, gram)
                rows = pa.array(found.pop("text") + row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, found.values())], ["doc_id", "mark", *found])

    anchors = settled(docs.mapInArrow(sample, f"doc_id {kind}, mark long, low long, high long, anchor long, covered long"))
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("covered") == F.max("covered")).alias("alike")).where("n > 1")
    # Stored first, so that the join can split an anchor with very many places.
    shared = settled(anchors.join(settled(shared.drop("n")), "anchor"))
    span = [F.col("doc_id"), F.col("mark"), F.col("low"), (F.col("high") + length).alias("high")]

    # Different stretches under one anchor; equal ones are compared once.
    mixed = shared.where("not alike").drop("alike")
    contents = settled(mixed.groupBy("anchor", "covered").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "mark", "low", "high")).alias("one")))
    copies = mixed.join(contents.where("n > 1").select("anchor", "covered"), ["anchor", "covered"])
    blocks = contents.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK_STRETCHES).alias("blocks"))
    buckets = max(1, -(-contents.count() // BUCKET_STRETCHES))
    dealt = contents.join(blocks, "anchor").withColumn("block", F.pmod(F.xxhash64("covered"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    task = F.struct(
        F.when(F.col("blocks") == 1, F.pmod("anchor", F.lit(buckets))).otherwise(F.col("anchor")).alias("bucket"),
        F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "anchor", (F.col("n") == 1).alias("single"),
        F.col("one.low").alias("low"), F.col("one.high").alias("high"),
    )
    wanted = dealt.groupBy(F.col("one.doc_id").alias("own_id"), F.col("one.mark").alias("own_mark")).agg(F.collect_list(task).alias("tasks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "left", "right", "block", "anchor", "single", "low"]
        for batch in batches:
            for i in range(len(batch)):  # a text of any length, then its pieces
                data = batch.column(2)[i].as_py().encode()
                tasks = batch.column(3)[i].as_py()
                table = pa.Table.from_pylist([{k: t[k] for k in names} | {"content": data[t["low"] : t["high"] + length]} for t in tasks])
                row = pa.array([i] * len(tasks))
                yield from table.add_column(0, "mark", batch.column(1).take(row)).add_column(0, "doc_id", batch.column(0).take(row)).to_batches()

    def compare(group: pa.Table) -> pa.Table:
        blocks = group["block"].to_numpy() if group["left"][0] != group["right"][0] else None
        single, low = group["single"].to_numpy(), group["low"].to_numpy()
        found = [x for x in repeated_windows(group["content"].to_pylist(), group["anchor"].to_numpy(), blocks, length) if single[x[0]]]
        rows, begin, end = np.array(found, np.int64).reshape(-1, 3).T
        own = group.select(["doc_id", "mark"]).take(pa.array(rows))
        return own.append_column("low", pa.array(low[rows] + begin)).append_column("high", pa.array(low[rows] + end + length))

    pieces = docs.join(wanted, _same_row("own_id", "own_mark")).select("doc_id", "mark", "text", "tasks").mapInArrow(
        cut, f"doc_id {kind}, mark long, bucket long, left long, right long, block long, anchor long, single boolean, low long, content binary"
    )
    partly = pieces.groupBy("bucket", "left", "right").applyInArrow(compare, f"doc_id {kind}, mark long, low long, high long")
    return shared.where("alike").select(*span).union(copies.select(*span)).union(partly)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Per row of ``docs``: n_bytes, n_removed, n_spans, and ``kept``, the bytes that remain.

    Null text counts as empty. A cut may fall within a character, so ``kept`` is binary.
    """
    rows = _marked(docs, doc_id, text)
    spans = repeated_spans(rows, length, gram).groupBy(F.col("doc_id").alias("own_id"), F.col("mark").alias("own_mark"))
    spans = spans.agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    kind = docs.schema[doc_id].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = batch.column(1)[i].as_py().encode()
                kept, at, removed = [], 0, []
                for low, high in sorted((s["low"], s["high"]) for s in batch.column(2)[i].as_py() or ()):
                    if removed and low <= at:
                        removed[-1] = max(at, high) - removed_from
                    else:
                        kept.append(data[at:low])
                        removed_from = low
                        removed.append(high - low)
                    at = max(at, high)
                kept.append(data[at:])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), *(pa.array([x], pa.int64()) for x in (len(data), sum(removed), len(removed))), pa.array([b"".join(kept)], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    joined = rows.join(settled(spans), _same_row("own_id", "own_mark"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_documents(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every stored document without its repeated passages.

    ``text`` is the rest as text, in which a character that a cut went through is replaced.
    """
    found = remove_repeats(documents(spark, source))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))
