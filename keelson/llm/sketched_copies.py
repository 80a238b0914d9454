"""Near copies by SetSketch registers: banded for candidates, judged by likelihood, then confirmed.

A text is the set of its three-word shingles. Each register of its sketch holds
the least of the shingles' exponential hash values, cut down to a power of
``BASE``. Such registers agree the more often the more alike two sets are, and
the registers of a union are the greater ones of its parts.

1. Texts that agree in all registers of a band meet in a group.
2. From how many registers of two sketches are greater, less and equal, together
   with the sizes of the sets, follows the likelihood of each similarity. Pairs
   for which the wanted similarity is out of the question are dropped.
3. What is left is compared by full sets.

Groups yield links that connect what belongs together, never all pairs. A large
group is dealt into blocks that each hold its first member too, which connects
most of it; only the members left apart are then compared with every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.frames import column, documents, settled
from keelson.llm.similar_texts import shared_items
from keelson.llm.textscan import SLICE_BYTES, Scan, mix, passages, repeats, slices

SHINGLE_WORDS = 3
# Texts are linked if so many hundredths of their shingles are common to both.
LINK_PERCENT = 85
# At that similarity, two texts agree in none of the bands once in 300,000 times.
BANDS, BAND_REGISTERS = 24, 6
REGISTERS = BANDS * BAND_REGISTERS
BASE, RATE = 1.2, 20.0
# A pair is dropped if another similarity explains its registers better by this much in log-likelihood.
DOUBT = 12.0
# Most texts and shingles of one block of a group.
BLOCK_TEXTS = 800
BLOCK_SHINGLES = 2_000_000
_TOGETHER = 100_000


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, number of rows, owner, hash)`` of the distinct shingles of some texts in a row, ordered by owner.

    Only A to Z are folded. A text of one or two words is one shingle.
    """
    for row, part in slices(texts):
        if len(part) == 1 and part.nbytes > 2 * SLICE_BYTES:
            found = [_shingles(x)[1] for x in passages(part[0].as_py(), SHINGLE_WORDS)]
            hashes = np.unique(np.concatenate(found))
            yield row, 1, np.zeros(len(hashes), np.int64), hashes
        else:
            yield row, len(part), *_shingles(part)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    scan = Scan(pc.ascii_lower(texts))
    hashes, whole = scan.shingles(SHINGLE_WORDS)
    for words in range(1, SHINGLE_WORDS):
        short = scan.first[:-1][scan.word_counts == words]
        hashes[short], whole[short] = scan.shingles(words)[0][short], True
    owner = np.repeat(np.arange(len(texts)), scan.word_counts)[whole]
    hashes = hashes[whole]
    _, again = repeats(hashes ^ mix(owner.astype(np.uint64)))
    return owner[~again], hashes[~again]


def registers(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One row of registers for each owner that has shingles; ``owner`` is in order."""
    factors = np.random.default_rng(13).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    least = np.empty((len(begins), REGISTERS), np.uint64)
    for i, factor in enumerate(factors if len(begins) else ()):
        least[:, i] = np.minimum.reduceat(hashes * factor, begins)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 255).astype(np.uint8)


def may_be_linked(one: np.ndarray, two: np.ndarray, size_one: np.ndarray, size_two: np.ndarray, percent: int = LINK_PERCENT) -> np.ndarray:
    """Whether pairs of sketches leave it possible that their sets are ``percent`` hundredths similar."""
    greater, less = (one > two).sum(axis=1), (one < two).sum(axis=1)
    share = size_one / (size_one + size_two)
    most = np.minimum(size_one, size_two) / np.maximum(size_one, size_two)
    wanted = np.minimum(percent / 100, most)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        apart = lambda x: np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)
        above, below = apart(share - (1 - share) * similarity), apart(1 - share - share * similarity)
        return greater * np.log(above) + less * np.log(below) + (REGISTERS - greater - less) * np.log(1 - above - below)

    steps = np.linspace(0, 1, 9)
    linked = np.max([likelihood(wanted + (most - wanted) * x) for x in steps], axis=0)
    other = np.max([likelihood(wanted * x) for x in steps], axis=0)
    return (100 * most >= percent - 1e-9) & (linked >= other - DOUBT)


def _joined(count: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the least one that it is linked to over any number of links."""
    label = np.arange(count)
    while True:
        low = label.copy()
        np.minimum.at(low, one, label[two])
        np.minimum.at(low, two, label[one])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _groups(task: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The task's rows, sorted by group, and where each group begins, with the end as last entry."""
    task = task.sort_by([(x, "ascending") for x in ("lead", "left", "right", "item")]).combine_chunks()
    lead = np.asarray(task["lead"].combine_chunks().dictionary_encode().indices)
    left, right = task["left"].to_numpy(), task["right"].to_numpy()
    change = (lead[1:] != lead[:-1]) | (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    return task, np.concatenate([[0], np.flatnonzero(change) + 1, [len(task)]])


def _likely(task: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that may be similar by their sketches, enough to connect all such rows.

    All are compared with the first of their group, and then with each other
    unless both are linked to the first.
    """
    sketch = np.frombuffer(b"".join(task["registers"].to_pylist()), np.uint8).reshape(len(task), REGISTERS)
    sizes, rows = task["size"].to_numpy(), np.arange(len(task))
    first, end = np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(bounds[1:], np.diff(bounds))
    joined = np.concatenate([
        may_be_linked(sketch[i : i + _TOGETHER], sketch[first[i : i + _TOGETHER]], sizes[i : i + _TOGETHER], sizes[first[i : i + _TOGETHER]])
        for i in range(0, len(task), _TOGETHER)
    ])
    found = [(rows[joined], first[joined])]
    # Those left apart look at the whole group, but at each other only once.
    apart = np.flatnonzero(~joined)
    total, at = np.concatenate([[0], np.cumsum((end - first)[apart])]), 0
    while at < len(apart):
        upto = max(at + 1, int(np.searchsorted(total, total[at] + _TOGETHER, side="right")) - 1)
        one = np.repeat(apart[at:upto], np.diff(total[at : upto + 1]))
        two = first[one] + np.arange(len(one)) - np.repeat(total[at:upto] - total[at], np.diff(total[at : upto + 1]))
        once = joined[two] | (two > one)
        one, two = one[once], two[once]
        likely = may_be_linked(sketch[one], sketch[two], sizes[one], sizes[two])
        found.append((one[likely], two[likely]))
        at = upto
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _compare(task: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that connect the texts of a group whose full sets are similar enough.

    Only texts that likelihood connects are compared.
    """
    task, bounds = _groups(task)
    cluster = _joined(len(task), *_likely(task, bounds))
    order = np.argsort(cluster, kind="stable")
    edges = np.concatenate([[0], np.flatnonzero(np.diff(cluster[order])) + 1, [len(task)]])
    texts, found = task["text"].combine_chunks(), [(order[:0], order[:0])]
    for i in np.flatnonzero(np.diff(edges) > 1):
        rows = order[edges[i] : edges[i + 1]]
        parts = [(row + o, h) for row, _, o, h in shingle_sets(texts.take(pa.array(rows)))]
        owner, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
        common, sizes = shared_items(owner, hashes, len(rows)), np.bincount(owner, minlength=len(rows))
        near = (common > 0) & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
        one, two = np.nonzero(np.triu(near, 1))
        found.append((rows[one], rows[two]))
    root = _joined(len(task), *(np.concatenate(x) for x in zip(*found, strict=True)))
    some, item = np.flatnonzero(root != np.arange(len(task))), task["item"].combine_chunks()
    return pa.table({"a": item.take(pa.array(some)), "b": item.take(pa.array(root[some]))})


def _connected(members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, component)`` of what ``compare`` links within the groups of ``members(lead, item, size)``.

    ``compare`` is given the members of each task (lead, item, left, right) and
    returns links (a, b).
    """
    number = lambda blocks, seed=0: F.pmod(F.xxhash64("item", F.lit(seed)), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES))
    sized = settled(members.join(members.groupBy("lead").agg(blocks.alias("blocks"), F.min("item").alias("first")), "lead"))
    others = sized.where("item != first").select("lead", "item", number(F.col("blocks")).alias("left"))
    dealt = others.union(sized.where("item = first").select("lead", "item", every("blocks")))
    links = settled(compare(dealt.withColumn("right", F.col("left"))))
    found = connected_components(links)
    large = sized.where("blocks > 1")
    if large.isEmpty():
        return found
    large = settled(large.join(found, F.col("item") == F.col("node"), "left").withColumn("root", F.coalesce("component", "item")))
    heads = large.where("item = first").select("lead", F.col("root").alias("head"))
    apart = settled(large.join(heads, "lead").where("root != head").select("lead", "item", "size", "blocks"))
    if apart.isEmpty():
        return found
    parts = settled(apart.groupBy("lead").agg(blocks.alias("parts")))
    left = apart.join(parts, "lead").select("lead", "item", number(F.col("parts"), 1).alias("left"), every("blocks").alias("right"))
    right = large.join(parts, "lead").select("lead", "item", every("parts").alias("left"), number(F.col("blocks")).alias("right"))
    more = settled(compare(left.union(right).distinct()))
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def _task(tasks: int) -> Column:
    """Number of a group's task; several small groups share one."""
    return F.pmod(F.xxhash64("lead", "left", "right"), F.lit(tasks)).alias("task")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = LINK_PERCENT) -> DataFrame:
    """Per row of ``docs``: n_shingles, component_id (the least id linked to it over any number of links) and ``kept``.

    Texts without a word, null ones among them, have no shingles and are linked
    to nothing. A row is kept if its id is its component's; of rows without an id,
    those whose component has none. Rows that share an id stay separate rows.
    """
    content = F.unhex(F.md5(F.encode(F.coalesce(column(text).cast("string"), F.lit("")), "UTF-8")))
    rows = docs.select(column(doc_id).alias("doc_id"), content.alias("content"), column(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, count, owner, hashes in shingle_sets(batch["text"]):
                sizes = np.bincount(owner, minlength=count)
                ends = np.concatenate([[0], np.cumsum(sizes > 0)]).astype(np.int32) * REGISTERS
                own = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(ends), pa.py_buffer(registers(owner, hashes).tobytes())])
                head = batch.slice(row, count)
                yield pa.RecordBatch.from_arrays([head["doc_id"], head["content"], pa.array(sizes), own], ["doc_id", "content", "size", "registers"])

    signed = settled(rows.mapInArrow(sketch, f"doc_id {kind}, content binary, size long, registers binary"))
    contents = signed.where("size > 0").groupBy(F.col("content").alias("item"))
    contents = settled(contents.agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("registers").alias("registers")))

    band = F.struct(F.col("band"), F.substring("registers", F.col("band") * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS)))
    banded = contents.select("item", "size", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    banded = banded.select("item", "size", F.xxhash64(band).alias("band"))
    shared = banded.groupBy("band").agg(F.min("item").alias("lead"), F.max("item").alias("last")).where("lead != last").drop("last")
    members = settled(banded.join(shared, "band").select("lead", "item", "size").distinct())
    # Most groups of one lot of copies have leads that meet in a group too; they become one.
    least = members.groupBy(F.col("item").alias("lead")).agg(F.min("lead").alias("least"))
    members = settled(members.join(least, "lead").select(F.col("least").alias("lead"), "item", "size").distinct())

    tasks = 1 + (members.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES
    met = contents.join(members.select("item").distinct(), "item", "left_semi").select("item", "first_id", "size", "registers")
    wanted = (F.col("content") == F.col("item")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    texts = settled(rows.join(met, wanted).select("item", "text", "size", "registers"))
    judge = lambda dealt: dealt.join(texts, "item").groupBy(_task(tasks)).applyInArrow(lambda task: _compare(task, percent), "a binary, b binary")
    linked = _connected(members, judge)
    named = contents.select("item", "first_id").join(linked, F.col("item") == F.col("node"), "left")
    named = settled(named.select("item", "first_id", F.coalesce("component", "item").alias("component")))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = signed.join(named.join(least, "component").select(F.col("item").alias("content"), "component_id", F.lit(True).alias("known")), "content", "left")
    component = F.when(F.col("known"), F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def copies_in_documents(spark: SparkSession, source: str) -> DataFrame:
    """The component of near copies of every stored document."""
    return near_copies(documents(spark, source))
