"""Quality rules kept as a ledger: measure once, judge as often as needed.

Each text is measured in one pass. The ledger stores the measurements and one
bit per failed rule. A policy is a named set of rules; applying another policy,
or asking what a policy would keep without one of its rules, only reads the
ledger's bits and never a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.frames import column, documents, unused
from keelson.llm.textscan import Scan, repeats, slices

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

# Rule: condition on the measures under which a text fails it. A rule's bit is its place here;
# new rules go to the end, so that stored ledgers keep their meaning.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 25 * n_words)",
    "mostly_capitals": "2 * n_capitals > word_chars",
}
# Version of a policy: the rules whose failure rejects a text.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(RULES),
}

_IS_CAPITAL = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_IS_SYMBOL = np.isin(np.arange(256), [ord(x) for x in SYMBOLS])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text of one slice, as ``MEASURES`` names them."""
    scan = Scan(texts)
    counts = scan.word_counts
    text_of_word = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)

    windows, whole = scan.shingles(REPEAT_WINDOW)
    at = np.flatnonzero(whole)
    again, _ = repeats(windows[at] + text_of_word[at] * np.uint64(0x9E3779B97F4A7C15))
    step = np.zeros(len(windows) + REPEAT_WINDOW + 1, np.int64)
    step[at[again]] += 1
    step[at[again] + REPEAT_WINDOW] -= 1
    in_repeat = np.cumsum(step)[: len(windows)] > 0

    # A line ends at a line feed or with its text.
    feeds = np.flatnonzero(scan.data == 0x0A)
    line_starts = np.unique(np.concatenate([scan.offsets[:-1], feeds + 1]))
    line_starts = line_starts[line_starts < len(scan.data)]
    line_ends = np.concatenate([line_starts[1:], [len(scan.data)]])[: len(line_starts)]
    line_ends = line_ends - (scan.data[line_ends - 1] == 0x0A)
    letters = np.concatenate([[0], np.cumsum(scan.in_word)])
    with_word = letters[line_ends] > letters[line_starts]
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    lines_of = np.searchsorted(line_starts, scan.offsets)
    text_of_line = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(lines_of))
    _, later = repeats(scan.hashes.of(line_starts, line_ends) + text_of_line * np.uint64(0x9E3779B97F4A7C15))

    return {
        "n_words": counts.astype(np.int64),
        "word_chars": scan.per_text(scan.in_word & ((scan.data & 0xC0) != 0x80)),
        "n_symbols": scan.per_text(_IS_SYMBOL[scan.data]),
        "n_dup_lines": scan.per_text(later, lines_of),
        "n_repeat_words": scan.per_text(in_repeat, scan.first),
        "n_lines": np.diff(lines_of).astype(np.int64),
        "n_capitals": scan.per_text(_IS_CAPITAL[scan.data]),
    }


def policy_bits(policy: str) -> int:
    """The bits of the rules that ``policy`` holds."""
    return sum(1 << place for place, rule in enumerate(RULES) if rule in POLICIES[policy])


def add_ledger(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one struct column more, and that column's name.

    The struct holds ``MEASURES`` and ``failed``, a bit per failed rule. Null text
    is measured as empty. Every row is kept, repeated rows included, and other
    columns are passed through whatever their names are.
    """
    name = unused(docs, "ledger")
    given = docs.schema

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = given.names.index(text)
        for batch in batches:
            for row, part in slices(batch.column(place)):
                values = measure(part)
                struct = pa.StructArray.from_arrays([pa.array(values[x], pa.int64()) for x in MEASURES], list(MEASURES))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(row, len(part)).columns, struct], [*given.names, name]
                )

    struct = T.StructType([T.StructField(x, T.LongType()) for x in MEASURES])
    rows = docs.mapInArrow(measured, T.StructType([*given.fields, T.StructField(name, struct)]))
    failed = sum(
        (F.when(_condition(rule, name), F.lit(1 << place)).otherwise(F.lit(0)) for place, rule in enumerate(RULES)),
        F.lit(0),
    )
    return rows.withColumn(name, F.col(name).withField("failed", failed.cast("long"))), name


def _condition(rule: str, ledger: str) -> Column:
    text = RULES[rule]
    for measure_name in MEASURES:
        text = text.replace(measure_name, f"{ledger}.{measure_name}")
    return F.expr(text)


def passes(ledger: str, policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col(ledger)["failed"].bitwiseAND(F.lit(policy_bits(policy))) == 0


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` whose text passes ``policy``, with their own columns."""
    judged, ledger = add_ledger(docs)
    return judged.where(passes(ledger, policy)).select(*map(column, docs.columns))


def ablation(judged: DataFrame, ledger: str, policy: str = "v1") -> DataFrame:
    """Per rule of ``policy``: rows that fail it, and rows that only it rejects.

    Rows are first counted per combination of failed rules, of which there are
    at most two to the power of the number of rules.
    """
    combined = judged.groupBy(F.col(ledger)["failed"].bitwiseAND(F.lit(policy_bits(policy))).alias("failed")).count()
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << place).cast("long").alias("bit"))
        for place, rule in enumerate(RULES) if rule in POLICIES[policy]
    ])
    one = combined.select("failed", "count", F.explode(rules).alias("r")).select("failed", "count", "r.*")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return one.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(fails, F.col("count"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count"))), F.lit(0)).alias("rejected_only_by_it"),
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Measures and verdict of every document: ``kept`` under the current policy."""
    judged, ledger = add_ledger(documents(spark, source).select("doc_id", "text"))
    return judged.select(
        "doc_id",
        *[F.col(ledger)[x].alias(x) for x in MEASURES[:5]],
        (~passes(ledger, "base")).alias("base_failed"),
        passes(ledger, "v1").alias("kept"),
        F.col(ledger)["failed"].alias("failed_rules"),
    )
