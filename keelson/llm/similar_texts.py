"""All pairs of similar texts: a forest of MinHash prefix tries, then exact similarity.

Similarity is the Jaccard coefficient of two texts' sets of shingles, runs of
five words in lower case. Each tree of the forest sorts texts by a signature of
its own, a sequence of minima of hash functions; texts under one node share a
prefix of it. The shared prefix starts at full length and is shortened until a
pair just at the threshold meets in some tree with the target probability.

Equal texts are compared once. Texts that meet under a node are compared in the
group of the node's smallest text; large groups are split into blocks, and each
pair of blocks is a task of its own. Tasks return one row per text, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.frames import column, documents, settled, unused
from keelson.llm.textscan import Scan, mix, slices

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 16
FULL_PREFIX = 8
TARGET_RECALL = 0.9995
# Most texts and shingles of one block of a group.
BLOCK_TEXTS = 800
BLOCK_SHINGLES = 2_000_000


def prefix_length(threshold: float = THRESHOLD, target: float = TARGET_RECALL, trees: int = TREES) -> int:
    """The longest prefix that a pair at ``threshold`` shares in one of the trees with probability ``target``."""
    length = FULL_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < target:
        length -= 1
    return length


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle, in text order. A text of one to four words is one shingle."""
    scan = Scan(pc.utf8_lower(texts))
    hashes, whole = scan.shingles(SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts)), scan.word_counts)
    short = np.flatnonzero((scan.word_counts > 0) & (scan.word_counts < SHINGLE_WORDS))
    at, last = scan.first[short], scan.first[short + 1] - 1
    joined = np.zeros(len(short), np.uint64)
    for step in range(SHINGLE_WORDS - 1):
        word = np.minimum(at + step, last)
        joined = np.where(at + step <= last, mix(joined + scan.hashes.of(scan.starts[word], scan.ends[word])), joined)
    hashes[at] = joined
    whole[at] = True
    return text[whole], hashes[whole]


def trie_nodes(texts: pa.Array, length: int, trees: int = TREES) -> tuple[np.ndarray, np.ndarray]:
    """Number of shingles of each text, and the node it reaches in each tree, as a hash of tree and prefix."""
    text, hashes = shingle_sets(texts)
    sizes = np.bincount(text, minlength=len(texts))
    begins = np.cumsum(sizes)[sizes > 0] - sizes[sizes > 0]
    factors = np.random.default_rng(4).integers(0, 1 << 63, (trees, length), np.uint64) * np.uint64(2) + np.uint64(1)
    nodes = np.zeros((len(begins), trees), np.uint64)
    for tree in range(trees if len(begins) else 0):
        for factor in factors[tree]:
            nodes[:, tree] = mix(nodes[:, tree] + np.minimum.reduceat(hashes * factor, begins) + np.uint64(tree))
    return sizes, nodes


def _signed(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, content, size, nodes) of every row; content is a digest of the text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column(2)):
                sizes, nodes = trie_nodes(part, length)
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * TREES)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes.view(np.int64).ravel()))
                head = batch.slice(row, len(part))
                yield pa.RecordBatch.from_arrays([head.column(0), head.column(1), pa.array(sizes), lists], ["doc_id", "content", "size", "nodes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, content binary, size long, nodes array<long>")


def _groups(contents: DataFrame) -> DataFrame:
    """(content, groups): the smallest texts of the nodes where ``content`` meets others."""
    at = contents.select("content", F.explode("nodes").alias("node"))
    shared = at.groupBy("node").agg(F.min("content").alias("lead"), F.max("content").alias("last")).where("lead != last")
    return at.join(shared, "node").groupBy("content").agg(F.array_sort(F.collect_set("lead")).alias("leads"))


def shared_items(owner: np.ndarray, item: np.ndarray, owners: int) -> np.ndarray:
    """How many items each two owners share; (owner, item) holds no pair twice."""
    _, place, times = np.unique(item, return_inverse=True, return_counts=True)
    often = times > 1
    place, owner = (np.cumsum(often) - 1)[place[often[place]]], owner[often[place]]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    total, width = np.zeros((owners, owners), np.float32), 4096
    for first in range(0, int(often.sum()), width):
        a, b = np.searchsorted(place, [first, first + width])
        some = np.zeros((owners, min(width, int(often.sum()) - first)), np.float32)
        some[owner[a:b], place[a:b] - first] = 1
        total += some @ some.T
    return total


def linked(texts: pa.Array, threshold: float) -> np.ndarray:
    """Which two of ``texts`` are at least ``threshold`` similar, as a matrix."""
    owner, item = shingle_sets(texts)
    own = np.unique(np.stack([owner.astype(np.uint64), item]), axis=1) if len(texts) > 2 else None
    if own is None:  # the common case of two texts, at less cost
        parts = [np.unique(item[owner == i]) for i in range(len(texts))]
        own = np.stack([np.repeat(np.arange(len(texts), dtype=np.uint64), [len(x) for x in parts]), np.concatenate(parts)])
    owner, item = own[0].astype(np.int64), own[1]
    common = shared_items(owner, item, len(texts))
    sizes = np.bincount(owner, minlength=len(texts))
    either = sizes[:, None] + sizes[None, :] - common
    near = (common >= threshold * either - 1e-6) & (common > 0)
    np.fill_diagonal(near, False)
    return near


def _compare(group: pa.Table, threshold: float) -> pa.Table:
    """Links of the texts of one pair of blocks: per text, how many copies of others it is linked to, and the smallest linked text."""
    content = group["content"].to_pylist()
    first = {x: i for i, x in reversed(list(enumerate(content)))}
    if len(first) < len(content):  # a repeated row of the source
        group = group.take(pa.array(sorted(first.values())))
        content = group["content"].to_pylist()
    lead, leads = group["lead"][0].as_py(), group["leads"].to_pylist()
    near = linked(group["text"].combine_chunks().cast(pa.large_string()), threshold)
    # Two texts that share several groups are linked in the first of these alone.
    earlier = [(i, x) for i, own in enumerate(leads) for x in own if x < lead]
    if earlier and near.any():
        numbers = {x: i for i, x in enumerate({x for _, x in earlier})}
        near &= shared_items(np.array([i for i, _ in earlier]), np.array([numbers[x] for _, x in earlier]), len(content)) == 0
    block = group["block"].to_numpy()
    if group["left"][0].as_py() != group["right"][0].as_py():
        near &= block[:, None] != block[None, :]
    label = np.arange(len(content))
    while near.any():
        lower = np.minimum(label, np.where(near, label[None, :], len(content)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    links = near @ group["copies"].to_numpy()
    some = np.flatnonzero(links)
    return pa.table({
        "content": pa.array([content[i] for i in some], pa.binary()),
        "links": pa.array(links[some], pa.int64()),
        "root": pa.array([content[label[i]] for i in some], pa.binary()),
    })


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(F.encode(F.coalesce(text.cast("string"), F.lit("")), "UTF-8")))


def _classes(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Of ``docs(doc_id, content, text)``: each row's id and content, and each content's class."""
    signed = settled(_signed(docs, prefix_length(threshold)))
    contents = signed.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("nodes").alias("nodes")
    )
    met = settled(_groups(contents.where("size > 0")).join(contents.select("content", "first_id", "copies", "size"), "content"))

    # Block numbers of each group, and the pairs of blocks in which a text takes part.
    grouped = met.select("content", "first_id", "copies", "size", "leads", F.explode("leads").alias("lead"))
    blocks = grouped.groupBy("lead").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    dealt = grouped.join(blocks, "lead").withColumn("block", F.pmod(F.xxhash64("content"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tasks = dealt.groupBy("content", "first_id").agg(
        F.collect_list(F.struct("lead", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))).alias("tasks"),
        F.first("leads").alias("leads"), F.first("copies").alias("copies"),
    )
    chosen = tasks.withColumnRenamed("content", "wanted")
    rows = docs.join(chosen, (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    rows = rows.select("content", "text", "leads", "copies", F.inline("tasks"))
    found = settled(rows.groupBy("lead", "left", "right").applyInArrow(
        lambda group: _compare(group, threshold), "content binary, links long, root binary"
    ))

    links = found.groupBy("content").agg(F.sum("links").alias("links"))
    named = connected_components(found.select(F.col("content").alias("a"), F.col("root").alias("b")))
    summed = contents.select("content", "first_id", "copies").join(links, "content", "left")
    summed = summed.join(named.withColumnRenamed("node", "content"), "content", "left")
    summed = summed.withColumn("component", F.coalesce("component", "content"))
    # The class's smallest id and the text that carries it; a text without an id comes last.
    first = F.min(F.struct(F.col("first_id").isNull().alias("none"), "first_id", "content"))
    classes = summed.groupBy("component").agg(first.alias("first"))
    return signed.select("doc_id", "content"), summed.join(classes, "component").select(
        "content", F.col("first.first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("content") == F.col("first.content")).alias("leads_class"),
    )


def _read(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    text_column = F.coalesce(column(text).cast("string"), F.lit(""))
    return docs.select(column(doc_id).alias("doc_id"), _digest(column(text)).alias("content"), text_column.alias("text"))


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: ``class_id``, the smallest id among all texts linked to it over any number of links, and ``n_links``.

    ``n_links`` counts the other rows whose text is equal or at least
    ``threshold`` similar. Null text counts as empty. Texts without a word are
    linked to equal ones alone. Rows that share an id stay separate rows; a class
    in which no row has an id has a null ``class_id``.
    """
    rows, classes = _classes(_read(docs, doc_id, text), threshold)
    return rows.join(classes, "content").select("doc_id", "class_id", "n_links")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each class of similar texts: that with the smallest id.

    Of rows without an id, one is kept if its class has no others. Copies are
    dropped before the shuffle, so that a text with very many copies stays small.
    """
    _, classes = _classes(_read(docs, doc_id, text), threshold)
    content, place = unused(docs, "content"), unused(docs, "place")
    order = Window.partitionBy(content).orderBy(column(doc_id).asc_nulls_last())
    rows = docs.withColumn(content, _digest(column(text))).withColumn(place, F.row_number().over(order)).where(F.col(place) == 1)
    kept = classes.where("leads_class").select(F.col("content").alias(content))
    return rows.join(kept, content, "left_semi").select(*map(column, docs.columns))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """The class of similar texts and the number of links of every stored document."""
    return similar_texts(documents(spark, source))
