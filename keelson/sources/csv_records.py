"""The records of one CSV file, read by many tasks although quoted fields hold line breaks.

Spark deals a text file to tasks by lines, and a line break inside quotes does not
end a record. Whether a line begins inside quotes depends on all quotes before it:

1. A first pass counts lines and quotes of every block of the file (one row per block).
2. Running sums of these tell each block whether it begins inside quotes, and on which line.
3. Each task then puts the lines of its blocks together to records. A record that
   goes on in the next block leaves a piece in both; only these pieces are shuffled.

Quotes stand only around fields and, doubled, within quoted ones (RFC 4180).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARSING = {
    "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_SCHEMA = "block long, place long, line long, record string"


@dataclass(frozen=True)
class Block:
    """What is known of a block when it is read: its first line's number, from 1, and whether that begins inside quotes."""

    line: int
    inside: bool


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_block_start").alias("block"), "value")


def file_blocks(spark: SparkSession, path: str) -> dict[int, Block]:
    """Every block of the file by its first byte. The driver holds one entry for each."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = _lines(spark, path).groupBy("block").agg(F.count("*").alias("lines"), F.sum(quotes).alias("quotes")).collect()
    blocks, line, open_quotes = {}, 1, 0
    for row in sorted(counted):
        blocks[row["block"]] = Block(line, open_quotes % 2 == 1)
        line, open_quotes = line + row["lines"], open_quotes + row["quotes"]
    return blocks


class _Reader:
    """Puts lines together to records, block by block."""

    def __init__(self, blocks: dict[int, Block], pieces: bool):
        self.blocks, self.pieces = blocks, pieces

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        self.block, self.held, self.rows = None, [], []
        for batch in batches:
            for block, value in zip(batch["block"].to_pylist(), batch["value"].to_pylist(), strict=True):
                if block != self.block:
                    self._end_block()
                    self._begin_block(block)
                self._add(value)
            yield self._taken()
        self._end_block()
        yield self._taken()

    def _begin_block(self, block: int) -> None:
        if block not in self.blocks:
            raise RuntimeError("the file was dealt into other blocks than before; read it again")
        self.block, self.inside, self.line = block, self.blocks[block].inside, self.blocks[block].line
        self.first, self.place, self.late = self.line, 0, self.inside

    def _add(self, value: str) -> None:
        if value.count('"') % 2:
            self.inside = not self.inside
        self.held.append(value)
        self.line += 1
        if not self.inside:
            self._give(piece=self.late)
            self.late = False

    def _end_block(self) -> None:
        if self.held:
            self._give(piece=True)

    def _give(self, piece: bool) -> None:
        """Hand out the held lines: a whole record, or a piece of one that another block begins or ends."""
        record, self.held = "\n".join(self.held), []
        if piece == self.pieces and (piece or record not in ("", "\r")):
            # Pieces that go on from an earlier block have no place of their own.
            self.rows.append((self.block, -1 if self.late else self.place, self.first, record))
        if not self.late and record not in ("", "\r"):
            self.place += 1
        self.first = self.line

    def _taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [(), (), (), ()]
        self.rows = []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["block", "place", "line", "record"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(block, place, line, record) of the file's records but for the header.

    ``line`` is the one a record begins on, from 1; ``place`` counts the records
    that begin in a block, from 0. Blank lines are no records. Records are in no
    order, and none is read until it is asked for.
    """
    blocks = file_blocks(spark, path)
    records = _lines(spark, path).mapInArrow(_Reader(blocks, pieces=False), _SCHEMA)
    if any(b.inside for b in blocks.values()):
        pieces = _lines(spark, path).mapInArrow(_Reader(blocks, pieces=True), _SCHEMA)
        # At most two pieces a block, so one task can number them.
        begun = F.sum(F.when(F.col("place") >= 0, 1).otherwise(0)).over(Window.orderBy("line"))
        parts = F.array_sort(F.collect_list(F.struct("line", "block", "place", "record")))
        joined = pieces.withColumn("begun", begun).groupBy("begun").agg(parts.alias("parts"))
        first = F.col("parts")[0]
        records = records.union(joined.select(first["block"], first["place"], first["line"], F.array_join(F.col("parts")["record"], "\n")))
    return records.where("block > 0 or place > 0").withColumn("record", F.regexp_replace("record", "\r$", ""))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The file's data rows with columns of ``schema``; a row of another width, or with a value of another type, fails the job."""
    parsed = csv_records(spark, path).select(F.from_csv("record", schema, PARSING).alias("row"))
    return parsed.select("row.*")


def faulty_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """(record, line, fields) of the data records that do not have ``width`` fields: their number and first line in the file."""
    records = csv_records(spark, path)
    counted = records.groupBy("block").agg(F.count("*").alias("n"), F.min("place").alias("low"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = counted.select("block", "low", before.alias("before"))  # one row a block
    fields = F.size(F.split(F.regexp_replace("record", '"[^"]*"', ""), ","))
    faulty = records.withColumn("fields", fields).where(F.col("fields") != width)
    return faulty.join(before, "block").select((F.col("before") + F.col("place") - F.col("low") + 1).alias("record"), "line", "fields")
