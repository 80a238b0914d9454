"""Spelling variants: words one edit apart, and the common word that a rare one stands for.

Two words are near if one inserted, deleted or replaced character turns one into
the other. They are found by a scan of the sorted vocabulary:

1. One edit leaves the half of a word before it or the half after it as it was.
   So words are dealt into ranges that share a half, and near words meet in
   exactly one range. A range of too many words is halved again, down to a single
   free character, so no task depends on how many words begin or end alike.
2. In a task, the words of a range are sorted. Rows of the edit matrix, of which
   only the three cells about the diagonal matter, are worked out once for all
   words that share a prefix; where each cell exceeds one edit, the whole run of
   words with that prefix is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.frames import column, settled

LETTER = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A near word is the form of another if it is so many times as common.
RATIO = 10
# Most words of a range before it is halved again; about as many make a task.
RANGE_WORDS = 40_000
# Characters of text searched at once, and words followed through the sorted list at once.
_PIECE_CHARS = 1 << 20
_TOGETHER = 4_096


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for all runs of letters in ``docs`` of at least so many characters and occurrences.

    Only A to Z are folded to lower case. Null text has no words.
    """
    words, other = re.compile(f"[{LETTER}]{{{least_length},}}"), re.compile(f"[^{LETTER}]")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for value in batch.column(0):
                body, at = value.as_py() or "", 0
                while at < len(body):  # long texts in pieces that end between words
                    gap = other.search(body, at + _PIECE_CHARS)
                    end = gap.start() if gap else len(body)
                    found.update(words.findall(body[at:end].encode().lower().decode()))
                    at = end
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = docs.select(column(text).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _ranges(words: DataFrame) -> DataFrame:
    """Each word in the ranges where it meets its near words: size, low, high, key.

    A range holds words of ``size`` or one more characters that share the first
    ``low`` and all after ``high`` (of the shorter); it is for the pairs that
    first differ from ``low`` on and before ``high``.
    """
    length = F.length("word")
    todo = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"), F.lit(0).alias("low")).withColumn("high", F.col("size") + 1)
    done = None
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
        todo = todo.withColumn("half", F.explode(halves)).select("word", "n", "size", "half.low", "half.high")
        end = F.expr("right(word, greatest(size - high, 0))")
        todo = todo.withColumn("key", F.xxhash64("size", "low", "high", F.expr("left(word, low)"), end))
        large = settled(todo.where("high - low > 1").groupBy("key").count().where(F.col("count") > RANGE_WORDS).select("key"))
        if large.isEmpty():
            return todo if done is None else done.union(todo)
        small = todo.join(large, "key", "left_anti").select(todo.columns)
        done = small if done is None else done.union(small)
        todo = todo.join(large, "key", "left_semi").select(todo.columns)


class SortedWords:
    """Words in order, each with the number of characters it shares with the one before."""

    def __init__(self, words: pa.Array, opens: np.ndarray):
        """``opens`` says where a word begins a list of its own."""
        self.sizes = np.asarray(pc.utf8_length(words), np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.codes = np.frombuffer(("".join(words.to_pylist()) + "\0\0").encode("utf-32-le"), np.uint32)
        self.shared = np.where(opens, -1, 0)
        active, depth = np.flatnonzero(~opens), 0
        while len(active):
            active = active[np.minimum(self.sizes[active], self.sizes[active - 1]) > depth]
            active = active[self.codes[self.begins[active] + depth] == self.codes[self.begins[active - 1] + depth]]
            depth += 1
            self.shared[active] = depth
        # Where the list branches after ``depth`` characters: depth * n + place, in order.
        self.branches = np.sort(np.maximum(self.shared, 0) * len(words) + np.arange(len(words)))

    def near(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, other) one edit apart; the others are sought in ``[low, high)``, which share ``depth`` characters with the query."""
        total, found = len(self.sizes), []
        # Cells of the edit matrix one before, on and one after the diagonal; 2 stands for more than one edit.
        before, on, after = np.where(depth > 0, 1, 2).astype(np.int8), np.zeros(len(query), np.int8), np.ones(len(query), np.int8)
        while len(query):
            ends = self.sizes[low] == depth
            ahead = self.sizes[query] - depth
            edits = np.select([ahead == -1, ahead == 0, ahead == 1], [before, on, after], 2)
            hit = ends & (edits == 1)
            found.append((query[hit], low[hit]))
            low = low + ends
            first = np.searchsorted(self.branches, depth * total + low, side="right")
            times = np.where(low < high, np.searchsorted(self.branches, depth * total + high) - first + 1, 0)
            # One state for each character that follows the shared prefix.
            state = np.repeat(np.arange(len(query)), times)
            turn = np.arange(len(state)) - np.repeat(np.cumsum(times) - times, times)
            place = self.branches[np.minimum(first[state] + turn, total - 1)] % total
            high = np.where(turn == times[state] - 1, high[state], place)
            low = np.where(turn == 0, low[state], np.concatenate([[0], place[:-1]]))
            query, depth = query[state], depth[state]
            sign, at, size = self.codes[self.begins[low] + depth], self.begins[query] + depth, self.sizes[query]
            was, is_on, next_on = before[state], on[state], after[state]
            before = np.minimum(was + (self.codes[at - 1] != sign), is_on + 1)
            on = np.minimum(np.minimum(is_on + (self.codes[at] != sign), next_on + 1), before + 1)
            on = np.where(depth + 1 > size, 2, on)
            after = np.where(depth + 2 > size, 2, np.minimum(next_on + (self.codes[at + 1] != sign), on + 1))
            alive = np.minimum(np.minimum(before, on), after) <= 1
            query, low, high, depth = query[alive], low[alive], high[alive], depth[alive] + 1
            before, on, after = (x[alive].astype(np.int8) for x in (before, on, after))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (query, query)


def _scan(task: pa.Table) -> pa.Table:
    """Per word of a task's ranges: its near words there, how many and the most common one."""
    task = task.sort_by([("size", "ascending"), ("low", "ascending"), ("high", "ascending"), ("spelling", "ascending")])
    size, low, high, count, head = (task[x].to_numpy() for x in ("size", "low", "high", "n", "head"))
    depth = np.where(low > 0, low, np.maximum(size - high, 0)).astype(np.int64)
    opens = np.ones(len(size), bool)
    opens[1:] = (size[1:] != size[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    words = SortedWords(task["spelling"].combine_chunks(), opens)
    starts = np.flatnonzero(words.shared < depth)
    number = np.searchsorted(starts, np.arange(len(size)), side="right") - 1
    start, end = starts[number], np.append(starts[1:], len(size))[number]
    # Pairs of equal length meet as queries of each other; of two lengths, the shorter one looks.
    asked = np.flatnonzero((words.sizes == size) & (end - start > 1))
    pairs = [words.near(q, start[q], end[q], depth[q]) for q in np.split(asked, range(_TOGETHER, len(asked), _TOGETHER))]
    query, other = (np.concatenate(x) for x in zip(*pairs, strict=True))
    own = head[query] != head[other]
    query, other = query[own], other[own]
    longer = words.sizes[other] > words.sizes[query]
    query, other = np.concatenate([query, other[longer]]), np.concatenate([other, query[longer]])
    names = task["word"].combine_chunks()
    rank = np.empty(len(names), np.int64)
    rank[np.asarray(pc.sort_indices(names))] = np.arange(len(names))
    order = np.lexsort((rank[other], -count[other], query))
    query, other = query[order], other[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    return pa.table({
        "word": names.take(pa.array(query[first])), "n_near": np.diff(np.append(first, len(query))),
        "near_n": count[other[first]], "near": names.take(pa.array(other[first])),
    })


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) of ``words(word, n)`` that have near words: how many, and the most common one.

    Of equally common ones, the first in code-point order counts. Words must be distinct and not null.
    """
    tasks = 1 + 4 * words.count() // RANGE_WORDS
    ranges = _ranges(words).select(
        F.pmod("key", F.lit(tasks)).alias("task"), "word", "n", "size", "low", "high",
        # Words that share only their ends are read backwards.
        F.when(F.col("low") > 0, F.col("word")).otherwise(F.reverse("word")).alias("spelling"),
        F.xxhash64(F.expr("left(word, high)")).alias("head"),
    )
    found = ranges.groupBy("task").applyInArrow(_scan, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of ``forms(word, form)``, following forms to the last; each turn doubles the steps taken."""
    roots, moved = settled(forms.select("word", F.col("form").alias("root"))), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = settled(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")))
        roots, moved = step.drop("moved"), not step.where("moved").isEmpty()
    return roots


def spelling_forms(docs: DataFrame, text: str = "text", ratio: int = RATIO) -> DataFrame:
    """Every word of ``docs`` with its count, its near words and the form it is a variant of.

    ``form`` is the most common near word, if at least ``ratio`` times as common
    as the word, else null; ``root`` follows forms to the last. ``n_near`` counts
    all near words. Null texts have no words, repeated rows count each time, and
    an empty table gives an empty result.
    """
    words = settled(word_counts(docs, text))
    is_form = F.col("near_n") >= ratio * F.col("n")
    known = settled(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    ))
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
