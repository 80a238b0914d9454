"""Token ids in compressed binary files with access to single documents.

Short documents compress badly on their own. All of them therefore share one
zstandard dictionary, trained on the serialized ids of a bounded sample, while
every document stays a frame of its own. A file is laid out as

    "KTOK" | dictionary hash (32 bytes) | frames | index | index size (8 bytes) | "KTOK"

The index is an Arrow table with one row per frame, in the order of the ids:
doc_id, position and size of the frame, number of tokens. The dictionary lies
beside the files under its hash, which every reader checks.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm import files
from keelson.llm.frames import column, documents, settled, tokenizer_file
from keelson.llm.textscan import slices
from keelson.llm.tokens import encoder
from keelson.session import scratch_path

MAGIC = b"KTOK"
END_ID = 1
SAMPLE_DOCUMENTS = 2000
DICTIONARY_BYTES = 64 << 10
# Longer documents say little about short ones; of these the sample takes the first ids.
SAMPLE_TOKENS = 4096
FILE_TEXT_BYTES = 64 << 20


def _serialized(tokenizer: str, end_id: int):
    """A function that turns batches of (doc_id, text) into (doc_id, ids as little-endian bytes)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes]]:
        known = encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for row, part in slices(batch.column(1)):
                ids, bounds = known.encode(part)
                data = memoryview(ids.astype("<u4").tobytes())
                names = batch.column(0).slice(row, len(part)).to_pylist()
                for name, a, b in zip(names, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    yield name, bytes(data[4 * a : 4 * b]) + end

    return encode


def train_dictionary(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, sample_documents: int = SAMPLE_DOCUMENTS
) -> bytes:
    """A zstandard dictionary from at most ``sample_documents`` documents, chosen by a hash of their id.

    Empty bytes, which mean no dictionary, if the documents are too few to train one.
    """
    total = docs.count()
    encode = _serialized(tokenizer, end_id)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data in encode(batches):
            yield pa.RecordBatch.from_pydict({"ids": pa.array([data[: 4 * SAMPLE_TOKENS]], pa.binary())})

    share = max(1, total // sample_documents)
    rows = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).limit(sample_documents)
    samples = [bytes(r.ids) for r in rows.mapInArrow(sampled, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_tokens(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all ``docs`` in ascending id order; one row per file: its place, path and tokens.

    Null text counts as empty and gives the end id alone. Rows without an id come
    first, rows that share one follow each other. An empty table gives no file.
    """
    docs = docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text"))
    dictionary = train_dictionary(docs, tokenizer, end_id)
    key = hashlib.sha256(dictionary).digest()
    path, out = files.create(folder, ".zdict")
    with out:
        out.write(dictionary)
    encode = _serialized(tokenizer, end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        first = next(batches, None)
        if first is None:
            return
        name, out = files.create(folder, ".tok")
        index, at = [], len(MAGIC) + len(key)
        with out:
            out.write(MAGIC + key)
            for document, data in encode(_chain(first, batches)):
                frame = packer.compress(data)
                out.write(frame)
                index.append((document, at, len(frame), len(data) // 4))
                at += len(frame)
            sink = pa.BufferOutputStream()
            columns = [pa.array(x, k) for x, k in zip(zip(*index, strict=True), [first.column(0).type, *[pa.int64()] * 3], strict=True)]
            table = pa.table(columns, ["doc_id", "position", "size", "tokens"])
            with pa.ipc.new_file(sink, table.schema) as writer:
                writer.write_table(table)
            stored = sink.getvalue().to_pybytes()
            out.write(stored + len(stored).to_bytes(8, "little") + MAGIC)
        yield pa.RecordBatch.from_pydict({
            "place": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": [name], "dictionary": [path],
            "tokens": pa.array([sum(x[3] for x in index)], pa.int64()),
        })

    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Small tables still use the cores at hand; large ones get files of an even size.
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-text_bytes // FILE_TEXT_BYTES))
    ordered = docs.repartitionByRange(int(parts), "doc_id").sortWithinPartitions("doc_id")
    return settled(ordered.mapInArrow(write, "place long, path string, dictionary string, tokens long"))


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


class TokenFile:
    """One file; ``get`` reads a single document without the others."""

    def __init__(self, path: str, dictionary: str):
        with files.stream(dictionary) as source:
            shared = source.read()
        self._file = files.seekable(path)
        end = self._file.size()
        tail = self._file.read_at(12, end - 12)
        size = int.from_bytes(tail[:8], "little")
        if tail[8:] != MAGIC or self._file.read_at(36, 0) != MAGIC + hashlib.sha256(shared).digest():
            raise ValueError(f"{path} is damaged or was written with another dictionary")
        self.index = pa.ipc.open_file(pa.py_buffer(self._file.read_at(size, end - 12 - size))).read_all()
        self._unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
        self._frames = [self.index[x].to_pylist() for x in ("position", "size", "tokens")]

    def ids(self, row: int) -> np.ndarray:
        position, size, tokens = (x[row] for x in self._frames)
        data = self._unpacker.decompress(self._file.read_at(size, position), max_output_size=4 * tokens)
        return np.frombuffer(data, "<u4")

    def get(self, doc_id: object) -> list[np.ndarray]:
        """The ids of every document of this id."""
        return [self.ids(i) for i, x in enumerate(self.index["doc_id"].to_pylist()) if x == doc_id]


def read_tokens(written: DataFrame) -> DataFrame:
    """Per document of the files that :func:`write_tokens` returned: where its ids start among all, and the ids' size and checksum."""
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source = TokenFile(row["path"], row["dictionary"])
                tokens = source.index["tokens"].to_numpy()
                sums = [zlib.crc32(source.ids(i).tobytes()) for i in range(len(tokens))]
                yield pa.RecordBatch.from_arrays(
                    [source.index["doc_id"].combine_chunks(), pa.array(row["before"] + np.cumsum(tokens) - tokens), pa.array(tokens), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = placed.select("path", "dictionary", "before").repartition(max(1, written.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Write the ids of all documents and describe each document as read back from the files."""
    folder = scratch_path(spark, "tokens")
    return read_tokens(write_tokens(documents(spark, source), tokenizer_file("word_bpe_49k.json"), folder))
