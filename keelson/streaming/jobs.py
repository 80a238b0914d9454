"""Incremental jobs on Structured Streaming.

All jobs take a streaming DataFrame (any source: files landing in a folder,
Kafka, a table) and a checkpoint location, and return the started
``StreamingQuery``. Restarting with the same checkpoint resumes where the
last committed micro-batch ended.

Exactly-once results come from two mechanisms:

* the source records in the checkpoint which files or rows each micro-batch has;
* all jobs use ``foreachBatch`` with writes that are idempotent per
  batch id: upserts keep the latest row per key (replaying a batch changes
  nothing), and per-batch outputs are written into a partition named by the
  batch id, skipped or replaced when it already exists.

No watermark is used: late rows (recorded weeks after the order was placed)
and older versions are always applied, as the order's ``updated_at`` decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions import normalize_channel, parse_decimal_text, parse_order_timestamp
from keelson.operators.current import latest_per_key
from keelson.operators.upsert import (
    BUCKET,
    bucket_of,
    create_state_table,
    overwrite_partitions,
    upsert_latest,
)
from keelson.operators.sizing import bounded_broadcast
from keelson.plans.base import DIMENSION_BROADCAST_ROWS, VALID_STATUSES
from keelson.sources.csv_ingest import ensure_namespace, read_raw_csv


def _start(stream: DataFrame, checkpoint: str, batch_fn, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- CSV landing folder


BATCH = "_batch"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def csv_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Stream of the paths of the CSV files arriving in ``landing``; what is in them is not read."""
    return (
        spark.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("pathGlobFilter", "*.csv")
        .load(landing)
        .select("path")
    )


def ingest_csv_stream(
    spark: SparkSession,
    landing: str,
    names: Sequence[str],
    table_location: str,
    checkpoint: str,
    namespace: str,
    table: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Load files arriving in ``landing`` into raw table ``namespace.table``, each file once.

    A stream of CSV rows would read every file in one task, because quoted fields
    may hold line breaks. So only the files' names are streamed, and each
    micro-batch reads its files as the other loads do, with many tasks for a large one.

    The source records processed files in the checkpoint, and a micro-batch
    replaces its own partition of the stored rows, so a restart neither loses nor
    repeats a file. These rows are a Parquet table over ``table_location``;
    ``namespace.table`` is a view of it that has the files' columns alone, all text.
    """
    ensure_namespace(spark, namespace)
    stored = f"`{namespace}`.`{table}_batches`"
    cols = ", ".join(f"`{n}`" for n in names)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {stored} ({', '.join(f'`{n}` STRING' for n in names)}, `{BATCH}` BIGINT) "
        f"USING parquet PARTITIONED BY (`{BATCH}`) LOCATION '{table_location}'"
    )
    spark.sql(f"CREATE VIEW IF NOT EXISTS `{namespace}`.`{table}` AS SELECT {cols} FROM {stored}")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        files = [read_raw_csv(batch.sparkSession, row["path"], list(names)) for row in batch.collect()]
        if files:
            rows = reduce(DataFrame.union, files).withColumn(BATCH, F.lit(batch_id).cast("long"))
            overwrite_partitions(batch.sparkSession, stored, rows)

    return _start(csv_file_stream(spark, landing), checkpoint, batch_fn, available_now, f"ingest_{table}")


# ---------------------------------------------------------------- current orders


def current_orders_stream(
    stream: DataFrame, table: str, checkpoint: str, buckets: int = 64, available_now: bool = True
) -> StreamingQuery:
    """Upsert every micro-batch of order rows into current-state table ``table``.

    ``table`` must exist (see :func:`keelson.operators.upsert.create_state_table`).
    An arriving row replaces the stored one only when its ``updated_at`` is
    later.
    """

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, table, batch, "id", "updated_at", buckets)

    return _start(stream, checkpoint, batch_fn, available_now, f"current_{table}")


# ---------------------------------------------------------------- daily sales


DELTA_COLUMNS = "date date, channel string, daily_sales decimal(38,2), orders long, batch_id long"


def create_daily_tables(spark: SparkSession, state_table: str, deltas_table: str, orders_like: DataFrame, location: str) -> None:
    create_state_table(spark, state_table, orders_like, f"{location}/state")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {deltas_table} ({DELTA_COLUMNS.replace(' long', ' bigint')}) "
        f"USING parquet PARTITIONED BY (batch_id) LOCATION '{location}/deltas'"
    )


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        F.to_date(parse_order_timestamp("placed_at")).alias("date"),
        normalize_channel("channel").alias("channel"),
        (parse_decimal_text("total", 18, 2) * sign).alias("sales"),
        F.lit(sign).alias("n"),
    )


def daily_sales_stream(
    stream: DataFrame,
    state_table: str,
    deltas_table: str,
    checkpoint: str,
    buckets: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day, per-channel revenue of current orders as order rows stream in.

    Each micro-batch compares its latest row per order with the stored
    current state. Every order whose version changes retracts its previous
    contribution (its old day and channel) and adds the new one; the signed
    sums per day and channel are written to the ``batch_id`` partition of
    ``deltas_table`` and then the current state is upserted. A replayed batch
    finds its partition and only repeats the (idempotent) upsert.
    """

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = spark.table(deltas_table).where(F.col("batch_id") == batch_id).limit(1).count() > 0
        if not done:
            incoming = latest_per_key(batch, "id", "updated_at").checkpoint(eager=True).alias("n")
            touched = [r[0] for r in incoming.select(bucket_of(["id"], buckets)).distinct().collect()]
            stored = (
                spark.table(state_table)
                .where(F.col(BUCKET).isin(touched))
                .drop(BUCKET)
                .join(incoming.select("id"), "id", "left_semi")
                .alias("o")
            )
            pairs = incoming.join(stored, F.col("n.id") == F.col("o.id"), "left")
            newer = F.col("o.id").isNull() | (F.col("n.updated_at") > F.col("o.updated_at"))
            changed = pairs.where(newer)
            plus = _contribution(changed.select("n.placed_at", "n.channel", "n.total"), 1)
            minus = _contribution(
                changed.where(F.col("o.id").isNotNull()).select("o.placed_at", "o.channel", "o.total"), -1
            )
            deltas = (
                plus.unionByName(minus)
                .groupBy("date", "channel")
                .agg(F.sum("sales").cast("decimal(38,2)").alias("daily_sales"), F.sum("n").cast("long").alias("orders"))
                .withColumn("batch_id", F.lit(batch_id).cast("long"))
            )
            overwrite_partitions(spark, deltas_table, deltas)
        upsert_latest(spark, state_table, batch, "id", "updated_at", buckets)

    return _start(stream, checkpoint, batch_fn, available_now, f"daily_{deltas_table}")


def daily_sales_view(spark: SparkSession, deltas_table: str) -> DataFrame:
    """Current daily revenue and order count per day and channel, from the signed deltas."""
    return (
        summed_deltas(spark, deltas_table, ["date", "channel"], {"daily_sales": "decimal(38,2)", "orders": "bigint"})
        .where(F.col("date").isNotNull() & (F.col("orders") > 0))
    )


# ---------------------------------------------------------------- delta logs


def _snapshot_table(deltas_table: str) -> str:
    return f"{deltas_table}_snapshot"


def _latest_snapshot(spark: SparkSession, deltas_table: str) -> int | None:
    if not spark.catalog.tableExists(_snapshot_table(deltas_table)):
        return None
    row = spark.table(_snapshot_table(deltas_table)).agg(F.max("upto_batch").alias("b")).first()
    return None if row is None or row["b"] is None else int(row["b"])


def summed_deltas(spark: SparkSession, deltas_table: str, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Sum of all signed deltas per key: the latest snapshot plus the batches after it."""
    upto = _latest_snapshot(spark, deltas_table)
    deltas = spark.table(deltas_table)
    if "is_marker" in deltas.columns:
        deltas = deltas.where(~F.col("is_marker"))
    cols = [*keys, *values]
    parts = deltas.select(*cols, "batch_id")
    if upto is not None:
        parts = parts.where(F.col("batch_id") > upto).select(*cols).unionByName(
            spark.table(_snapshot_table(deltas_table)).where(F.col("upto_batch") == upto).select(*cols)
        )
    else:
        parts = parts.select(*cols)
    return parts.groupBy(*keys).agg(*[F.sum(v).cast(t).alias(v) for v, t in values.items()])


def compact_deltas(
    spark: SparkSession, deltas_table: str, keys: list[str], values: dict[str, str], location: str
) -> int | None:
    """Write the sums of all deltas so far as a snapshot; returns the batch it covers.

    The snapshot goes into partition ``upto_batch`` of ``<deltas_table>_snapshot``
    in one job, and readers use the latest complete snapshot plus the
    batches after it, so reads stay bounded however many batches ran. No
    batch partition is deleted, so a stop at any point never loses or
    doubles a delta; old partitions can be expired by a retention policy.
    """
    row = spark.table(deltas_table).agg(F.max("batch_id").alias("b")).first()
    if row is None or row["b"] is None:
        return None
    upto = int(row["b"])
    previous = _latest_snapshot(spark, deltas_table)
    if previous is not None and previous >= upto:
        return previous
    cols = ", ".join(f"`{k}` {t}" for k, t in zip(keys, _key_types(spark, deltas_table, keys)))
    cols += ", " + ", ".join(f"`{v}` {t}" for v, t in values.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_snapshot_table(deltas_table)} ({cols}, upto_batch bigint) USING parquet "
        f"PARTITIONED BY (upto_batch) LOCATION '{location}'"
    )
    deltas = spark.table(deltas_table).where(F.col("batch_id") <= upto)
    if "is_marker" in deltas.columns:
        deltas = deltas.where(~F.col("is_marker"))
    base = deltas.select(*keys, *values)
    if previous is not None:
        base = deltas.where(F.col("batch_id") > previous).select(*keys, *values).unionByName(
            spark.table(_snapshot_table(deltas_table)).where(F.col("upto_batch") == previous).select(*keys, *values)
        )
    snapshot = base.groupBy(*keys).agg(*[F.sum(v).cast(t).alias(v) for v, t in values.items()])
    overwrite_partitions(spark, _snapshot_table(deltas_table), snapshot.withColumn("upto_batch", F.lit(upto).cast("long")))
    return upto


def _key_types(spark: SparkSession, table: str, keys: list[str]) -> list[str]:
    fields = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}
    return [fields[k] for k in keys]


# ---------------------------------------------------------------- purchase pairs


ORDER_STATE_COLUMNS = "id bigint, customer_id bigint, status string, updated_at timestamp_ntz"
LINE_STATE_COLUMNS = "id bigint, order_id bigint, product_variant_id bigint"
SUPPORT_COLUMNS = "customer_id bigint, product_id bigint, support bigint, is_marker boolean"
EVENT_SCHEMA = (
    "kind string, id long, customer_id long, status string, updated_at timestamp_ntz, order_id long, product_variant_id long"
)


def order_events(orders: DataFrame) -> DataFrame:
    """Order rows as pair-maintenance events."""
    return orders.select(
        F.lit("order").alias("kind"),
        "id",
        "customer_id",
        "status",
        "updated_at",
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("long").alias("product_variant_id"),
    )


def line_events(lines: DataFrame) -> DataFrame:
    """Order-line rows as pair-maintenance events."""
    return lines.select(
        F.lit("line").alias("kind"),
        "id",
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        "order_id",
        "product_variant_id",
    )


def create_pair_tables(spark: SparkSession, prefix: str, location: str) -> dict[str, str]:
    """Tables of the incremental pair job: order state, lines, and signed support deltas."""
    names = {k: f"{prefix}_{k}" for k in ("orders", "lines", "deltas")}
    for key, cols, part in (
        ("orders", ORDER_STATE_COLUMNS, f"`{BUCKET}` INT"),
        ("lines", LINE_STATE_COLUMNS, f"`{BUCKET}` INT"),
        ("deltas", SUPPORT_COLUMNS, "batch_id bigint"),
    ):
        part_col = part.split()[0]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {names[key]} ({cols}, {part}) USING parquet "
            f"PARTITIONED BY ({part_col}) LOCATION '{location}/{key}'"
        )
    return names


def _support(lines: DataFrame, orders: DataFrame, sign: int, statuses: Sequence[str]) -> DataFrame:
    """``customer_id, product_variant_id, support``: +-1 per line of a valid order."""
    valid = orders.where(F.col("status").isin(*statuses)).select(F.col("id").alias("order_id"), "customer_id")
    return lines.join(valid, "order_id").select("customer_id", "product_variant_id", F.lit(sign).alias("support"))


def purchase_pairs_stream(
    events: DataFrame,
    tables: dict[str, str],
    variants: DataFrame,
    products: DataFrame,
    checkpoint: str,
    statuses: Sequence[str] = VALID_STATUSES,
    buckets: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the support of every ``(customer_id, product_id)`` purchase pair up to date.

    ``events`` is the union of :func:`order_events` and :func:`line_events`
    streams. The support of a pair is the number of stored lines of valid
    current orders linking the customer to the product; a pair exists while
    its support is positive. Each micro-batch writes the signed change of
    support it causes into its ``batch_id`` partition of the delta table:

    * an order whose version changes retracts its old version's lines (old
      customer, if the old status was valid) and adds them under the new
      version (new customer, if the new status is valid);
    * a new line adds one under its order's current version; a line that
      arrives before its order waits in the line table and is counted when
      the order arrives.

    Only the hash buckets of the orders in the batch are read (lines are
    bucketed by order id, so an order's lines share its bucket): the work of
    a batch is proportional to the batch and the lines of the orders it
    changes, never to a customer's whole history. The deltas are written
    before the order and line state is upserted; a replayed batch finds its
    partition and only repeats the idempotent upserts.
    """
    variant_products = variants.select(F.col("id").alias("product_variant_id"), "product_id").join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    )

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        orders_t, lines_t, deltas_t = (tables[k] for k in ("orders", "lines", "deltas"))
        batch = batch.checkpoint(eager=True)
        new_orders = latest_per_key(
            batch.where(F.col("kind") == "order").select("id", "customer_id", "status", "updated_at"), "id", "updated_at"
        )
        new_lines = batch.where(F.col("kind") == "line").select("id", "order_id", "product_variant_id").dropDuplicates(["id"])
        done = spark.table(deltas_t).where(F.col("batch_id") == batch_id).limit(1).count() > 0
        if not done:
            ids = new_orders.select("id").unionByName(new_lines.select(F.col("order_id").alias("id"))).distinct()
            touched = [r[0] for r in ids.select(bucket_of(["id"], buckets)).distinct().collect()]
            stored_orders = spark.table(orders_t).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
            stored_lines = spark.table(lines_t).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
            n, o = new_orders.alias("n"), stored_orders.alias("o")
            changed = n.join(o, F.col("n.id") == F.col("o.id"), "left").where(
                F.col("o.id").isNull() | (F.col("n.updated_at") > F.col("o.updated_at"))
            )
            old_versions = changed.where(F.col("o.id").isNotNull()).select("o.*")
            new_versions = changed.select("n.*")
            current = stored_orders.join(new_versions.select("id"), "id", "left_anti").unionByName(new_versions)
            fresh_lines = new_lines.join(stored_lines.select("id"), "id", "left_anti")
            deltas = (
                _support(stored_lines, old_versions, -1, statuses)
                .unionByName(_support(stored_lines, new_versions, 1, statuses))
                .unionByName(_support(fresh_lines, current, 1, statuses))
                .join(variant_products, "product_variant_id")
                .groupBy("customer_id", "product_id")
                .agg(F.sum("support").cast("long").alias("support"))
                .where(F.col("support") != 0)
                .select("customer_id", "product_id", "support", F.lit(False).alias("is_marker"))
            )
            # A marker row records the batch even when it changes no support.
            marker = spark.range(1).select(
                F.lit(None).cast("long").alias("customer_id"),
                F.lit(None).cast("long").alias("product_id"),
                F.lit(0).cast("long").alias("support"),
                F.lit(True).alias("is_marker"),
            )
            overwrite_partitions(
                spark, deltas_t, deltas.unionByName(marker).withColumn("batch_id", F.lit(batch_id).cast("long"))
            )
        upsert_latest(spark, orders_t, new_orders, "id", "updated_at", buckets)
        upsert_latest(spark, lines_t, new_lines, "id", None, buckets, bucket_cols=["order_id"])

    return _start(events, checkpoint, batch_fn, available_now, f"pairs_{tables['deltas']}")


def purchase_pairs_view(spark: SparkSession, tables: dict[str, str], products: DataFrame) -> DataFrame:
    """Current purchase pairs: every pair whose summed support is positive, with the product name."""
    support = summed_deltas(spark, tables["deltas"], ["customer_id", "product_id"], {"support": "bigint"}).where(
        F.col("support") > 0
    )
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return support.join(bounded_broadcast(names, DIMENSION_BROADCAST_ROWS), "product_id").select(
        "customer_id", "product_id", "product_name", F.lit(1).cast("int").alias("purchased")
    )
