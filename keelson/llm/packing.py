"""Packing token sequences: first-fit decreasing within random groups of documents.

Documents are tokenized, and those longer than a sequence are cut. The pieces
are dealt at random into groups of a bounded number of tokens. Each group is
packed by itself: the longest piece first, into the first sequence with room,
which a tournament tree over the free room of all sequences finds in
logarithmic time. Only piece lengths are moved; no group depends on another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.frames import column, documents, settled, tokenizer_file
from keelson.llm.textscan import slices
from keelson.llm.tokens import encoder

SEQUENCE_TOKENS = 4096
END_ID = 2
# Tokens of one group: about two thousand sequences, of which one stays partly empty.
GROUP_TOKENS = 8 << 20

_PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
    capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
) -> DataFrame:
    """Every document's ids, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    Null text counts as empty and gives the end id alone. Rows with the same or
    no id are separate documents. ``ids_crc32`` is the checksum of a piece's ids
    as little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for row, part in slices(batch.column(1)):
                ids, bounds = known.encode(part)
                data = memoryview(ids.astype("<u4").tobytes())
                found = []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    own = bytes(data[4 * a : 4 * b]) + end
                    total = b - a + 1
                    for start in range(0, total, capacity):
                        piece = own[4 * start : 4 * (start + capacity)]
                        found.append((row + i, start, len(piece) // 4, zlib.crc32(piece), total))
                rows, *values = np.array(found, np.int64).T
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, values)], names)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, {_PIECE}"
    )


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """For each piece, its sequence and its offset there.

    ``room`` is a tournament tree: a leaf holds the free room of one sequence,
    every other node the larger of its two children, so that going down to the
    left wherever there is room enough ends at the first sequence that fits.
    """
    # At most one sequence is filled to half or less, which bounds their number.
    most = min(len(lengths), 2 * sum(lengths) // capacity + 1)
    leaves = 1 << (most - 1).bit_length() if most else 1
    room = [capacity] * (2 * leaves)
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size, node = lengths[piece], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        sequences[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; any further columns pass through.

    ``pieces`` has a ``length`` from 1 to ``capacity``. It is stored first: the
    number of groups follows from its total, and a repeated task must find the
    same pieces. An empty table gives an empty one.
    """
    pieces = settled(pieces)
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, -(-total // group_tokens))

    def packed(group: pa.Table) -> pa.Table:
        # By content, so that a repeated task packs alike whatever order the rows come in.
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        sequences, offsets = first_fit_decreasing(group["length"].to_pylist(), capacity)
        first = group["pack_group"][0].as_py() << 32
        group = group.drop_columns(["pack_group"])
        return group.append_column("sequence_id", pa.array([first + x for x in sequences], pa.int64())).append_column(
            "offset", pa.array(offsets, pa.int64())
        )

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    return dealt.groupBy("pack_group").applyInArrow(packed, f"{kinds}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack(token_pieces(docs, tokenizer, capacity=capacity, end_id=end_id), capacity)


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """The stored documents packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, source), tokenizer_file("word_bpe_49k.json"))
