"""Which pairs of items can matter for the most similar items of every item.

Two items are as similar as the cosine of their 0/1 basket vectors,
``together / sqrt(n_a * n_b)``, where ``n`` is the number of baskets that hold an
item. Large baskets hold most pairs, yet tell least about any of them:

1. The baskets of each item are counted by class of size. Its smallest baskets
   suggest a few neighbours, whose exact similarities give a floor: the last
   place of the item's final list is at least that high.
2. An item held by ``n`` baskets can spare its largest ones, as long as they are
   fewer than ``floor ** 2 * n``: a neighbour met in none of the others stays
   below the floor.
3. Pairs are listed in every basket, except between two items that can both spare it.

:func:`counted_pairs` lists these pairs one by one, for tables small enough to shuffle
them. The lists themselves come from :func:`most_similar`, which shuffles no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from keelson.session import checkpoint_root

__all__ = ["counted_pairs"]

# Baskets per item that suggest neighbours, and how many of these are compared exactly.
SEED_BASKETS = 16
GUESSES = 8
# Items of a basket that share a key when its pairs are formed.
PART_ITEMS = 1000
# Float noise must not put a neighbour below its own floor.
SLACK = 1e-9


def _size_classes(sized: DataFrame) -> DataFrame:
    """Per item and class of basket size: ``n`` baskets in all, ``upto`` in classes up to this one, ``above`` in higher ones."""
    counted = sized.groupBy("item", "class").agg(F.count("*").alias("baskets"))
    own = Window.partitionBy("item")
    upto = F.sum("baskets").over(own.orderBy("class").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("baskets").over(own)
    return counted.select("item", "class", total.alias("n"), upto.alias("upto"), (total - upto).alias("above"))


def _floors(sized: DataFrame, classes: DataFrame, top_n: int) -> DataFrame:
    """``item, floor``: a similarity that at least ``top_n`` others reach; items with fewer guesses have no row."""
    seed = classes.where((F.col("class") > 0) & (F.col("upto") >= F.least(F.lit(SEED_BASKETS), "n"))).groupBy("item")
    seeds = sized.join(seed.agg(F.min("class").alias("last")), "item").where((F.col("class") > 0) & (F.col("class") <= F.col("last")))
    others = sized.select("basket", F.col("item").alias("other"), "part")
    met = seeds.select("basket", "item", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(others, ["basket", "part"])
    counts = classes.select(F.col("item").alias("other"), F.col("n").alias("n_other")).distinct()
    scored = met.where("item != other").groupBy("item", "other").agg(F.count("*").alias("met")).join(counts, "other")
    best = Window.partitionBy("item").orderBy((F.col("met") / F.sqrt("n_other")).desc(), "other")
    guesses = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= max(GUESSES, top_n)).select("item", "other", "n_other")

    held = sized.select("basket", F.col("item").alias("other"))
    together = guesses.join(sized.select("basket", "item"), "item").join(held, ["other", "basket"])
    exact = together.groupBy("item", "other").agg((F.count("*") / F.sqrt(F.first("n_other"))).alias("share"))
    ordered = F.sort_array(F.collect_list("share"), asc=False)
    floors = exact.groupBy("item").agg(F.get(ordered, F.lit(top_n - 1)).alias("share")).join(classes.select("item", "n").distinct(), "item")
    return floors.select("item", (F.col("share") / F.sqrt("n")).alias("floor"))


def _profiles(sized: DataFrame, top_n: int) -> DataFrame:
    """``item, n, floor, last, spares``: baskets of classes above ``last``, ``spares`` in number, can be spared."""
    classes = _size_classes(sized).checkpoint()
    judged = classes.join(_floors(sized, classes, top_n), "item", "left").withColumn("floor", F.coalesce("floor", F.lit(0.0)) * (1 - SLACK))
    enough = judged.where((F.col("above") == 0) | (F.col("above") < F.col("floor") ** 2 * F.col("n") - SLACK))
    return enough.groupBy("item").agg(
        F.first("n").alias("n"), F.first("floor").alias("floor"), F.min("class").alias("last"), F.max("above").alias("spares")
    )


def counted_pairs(cells: DataFrame, basket: str, item: str, top_n: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Item profiles, cells with their ``spare`` mark, and pairs ``a < b`` with the baskets counted for them so far."""
    checkpoint_root(cells.sparkSession)
    cells = cells.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    parts = F.ceil(F.col("size") / PART_ITEMS).cast("int")
    sized = cells.join(cells.groupBy("basket").agg(F.count("*").alias("size")), "basket").select(
        "basket", "item", F.floor(4 * F.log2("size")).cast("int").alias("class"), parts.alias("parts"),
        F.pmod(F.xxhash64("item"), parts).cast("int").alias("part"),
    ).checkpoint()
    profiles = _profiles(sized, top_n).checkpoint()
    marked = sized.join(profiles, "item").withColumn("spare", F.col("class") > F.col("last"))

    x = marked.where("not spare").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("x")
    y = marked.alias("y")
    same = (F.col("x.basket") == F.col("y.basket")) & (F.col("x.part") == F.col("y.part"))
    once = (F.col("x.item") < F.col("y.item")) | F.col("y.spare")
    # n baskets of one item and m of another, n < m, allow a similarity of sqrt(n / m) at most.
    floor = F.least("x.floor", "y.floor")
    in_reach = F.least("x.n", "y.n") >= floor * floor * F.greatest("x.n", "y.n")
    pairs = x.join(y, same & once & in_reach).groupBy(
        F.least("x.item", "y.item").alias("a"), F.greatest("x.item", "y.item").alias("b")
    ).agg(F.count("*").alias("together"))
    return profiles, marked, pairs
