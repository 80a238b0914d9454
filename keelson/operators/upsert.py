"""Upserts into Parquet tables that hold the latest row per key.

Spark's built-in Parquet tables have no ``MERGE``. A current-state table is
therefore kept partitioned by a hash bucket of the key (``_bucket``), and an
upsert rewrites only the buckets a batch touches (copy-on-write):

1. the batch is reduced to its latest row per key;
2. the touched buckets of the table are read, unioned with the batch and
   reduced again to the latest row per key (an incoming row wins only when
   its order column is strictly later; ties keep the stored row);
3. the result is checkpointed (so the write does not read what it replaces)
   and written back with dynamic partition overwrite, which replaces exactly
   the touched buckets in one job.

Applying the same batch twice gives the same table, so a replayed streaming
micro-batch cannot double anything. More buckets mean smaller rewrites per
batch; size them so one bucket is a few hundred MB at full scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.session import checkpoint_root

BUCKET = "_bucket"


def bucket_of(key_cols: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")


def create_state_table(spark: SparkSession, table: str, like: DataFrame, location: str | None = None) -> None:
    """Create ``table`` with ``like``'s columns plus the bucket partition column, if absent."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, `{BUCKET}` INT) USING parquet PARTITIONED BY (`{BUCKET}`){where}"
    )


def _latest(df: DataFrame, keys: Sequence[str], order_col: str | None) -> DataFrame:
    order = ([F.col(order_col).desc_nulls_last()] if order_col else []) + [F.col("_src").asc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def upsert_latest(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: Sequence[str] | str = "id",
    order_col: str | None = "updated_at",
    buckets: int = 64,
    bucket_cols: Sequence[str] | None = None,
) -> int:
    """Merge ``batch`` into ``table``, keeping the latest row per key; returns buckets rewritten.

    With ``order_col=None`` the stored row always wins (insert-if-absent).
    ``bucket_cols`` (default: the keys) must be functionally determined by
    the keys; bucketing lines by their order id, for instance, co-locates
    them with the order's own bucket.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    bucket_cols = list(bucket_cols or keys)
    checkpoint_root(spark)
    target = spark.table(table)
    cols = [c for c in target.columns if c != BUCKET]
    incoming = batch.select(*cols).withColumn(BUCKET, bucket_of(bucket_cols, buckets)).withColumn("_src", F.lit(1))
    incoming = _latest(incoming, keys, order_col).checkpoint(eager=True)
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return 0
    stored = target.where(F.col(BUCKET).isin(touched)).select(*cols, BUCKET).withColumn("_src", F.lit(0))
    merged = _latest(stored.unionByName(incoming), keys, order_col).drop("_src")
    overwrite_partitions(spark, table, merged.select(*cols, BUCKET).checkpoint(eager=True))
    return len(touched)


def overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace exactly the partitions present in ``rows`` (dynamic partition overwrite)."""
    conf_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(conf_key, previous)


def state_rows(spark: SparkSession, table: str) -> DataFrame:
    """The table without its bucket column."""
    return spark.table(table).drop(BUCKET)
