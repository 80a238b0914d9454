"""Streaming jobs survive a restart without loss or doubling (made-up order rows)."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import uuid

from keelson.operators.upsert import create_state_table, state_rows, upsert_latest
from keelson.streaming import jobs

SCHEMA = (
    "id long, order_number string, channel string, customer_id long, salesperson_id long, location_id long, "
    "status string, subtotal string, discount_amount string, total string, placed_at string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)


def _row(id, status, total, day, version):
    t = dt.datetime(2025, 1, 1) + dt.timedelta(days=version)
    return (id, f"N{id}", "POS", 1, None, None, status, total, "0.00", total, f"2025-01-{day:02d} 10:00:00", t, t)


def _drop(spark, rows, landing):
    staging = tempfile.mkdtemp()
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    for f in os.listdir(os.path.join(staging, "out")):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(staging, "out", f), os.path.join(landing, f"{uuid.uuid4().hex}.parquet"))


def test_current_orders_and_daily_sales_across_restarts(spark):
    work = tempfile.mkdtemp()
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    like = spark.createDataFrame([], SCHEMA)
    suffix = uuid.uuid4().hex[:8]
    current, state, deltas = f"cur_{suffix}", f"st_{suffix}", f"dl_{suffix}"
    create_state_table(spark, current, like, os.path.join(work, "current"))
    jobs.create_daily_tables(spark, state, deltas, like, os.path.join(work, "daily"))
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)

    def run():
        jobs.current_orders_stream(stream, current, os.path.join(work, "ck1")).awaitTermination()
        jobs.daily_sales_stream(stream, state, deltas, os.path.join(work, "ck2")).awaitTermination()

    _drop(spark, [_row(1, "draft", "10.00", 5, 1), _row(2, "paid", "20.00", 5, 1)], landing)
    run()
    values = {"daily_sales": "decimal(38,2)", "orders": "bigint"}
    jobs.compact_deltas(spark, deltas, ["date", "channel"], values, os.path.join(work, "snapshot"))
    # Later version of order 1 moves it to another day; an older version of 2 arrives late; 2 repeats.
    _drop(spark, [_row(1, "paid", "15.00", 6, 2), _row(2, "draft", "99.00", 5, 0), _row(2, "paid", "20.00", 5, 1)], landing)
    run()
    jobs.compact_deltas(spark, deltas, ["date", "channel"], values, os.path.join(work, "snapshot"))
    run()
    got = {r.id: (r.status, r.total) for r in state_rows(spark, current).collect()}
    assert got == {1: ("paid", "15.00"), 2: ("paid", "20.00")}
    daily = {(str(r.date), r.channel): (str(r.daily_sales), r.orders) for r in jobs.daily_sales_view(spark, deltas).collect()}
    assert daily == {("2025-01-05", "pos"): ("20.00", 1), ("2025-01-06", "pos"): ("15.00", 1)}


def test_upsert_is_idempotent(spark):
    work = tempfile.mkdtemp()
    table = f"up_{uuid.uuid4().hex[:8]}"
    like = spark.createDataFrame([], SCHEMA)
    create_state_table(spark, table, like, os.path.join(work, "t"))
    batch = spark.createDataFrame([_row(i, "paid", "1.00", 5, 1) for i in range(50)], SCHEMA)
    upsert_latest(spark, table, batch, buckets=8)
    upsert_latest(spark, table, batch, buckets=8)
    older = spark.createDataFrame([_row(3, "draft", "9.00", 5, 0)], SCHEMA)
    upsert_latest(spark, table, older, buckets=8)
    rows = state_rows(spark, table)
    assert rows.count() == 50
    assert rows.where("id = 3").first().status == "paid"


def test_purchase_pairs_follow_order_versions(spark):
    work = tempfile.mkdtemp()
    order_landing, line_landing = os.path.join(work, "orders"), os.path.join(work, "lines")
    os.makedirs(order_landing)
    os.makedirs(line_landing)
    line_schema = "id long, order_id long, product_variant_id long"
    orders_stream = spark.readStream.schema(SCHEMA).parquet(order_landing)
    lines_stream = spark.readStream.schema(line_schema).parquet(line_landing)
    events = jobs.order_events(orders_stream).unionByName(jobs.line_events(lines_stream))
    tables = jobs.create_pair_tables(spark, f"pp_{uuid.uuid4().hex[:8]}", os.path.join(work, "tables"))
    variants = spark.createDataFrame([(1, 10), (2, 20)], "id long, product_id long")
    products = spark.createDataFrame([(10, "Remo"), (20, "Boia")], "id long, name string")

    def drop_lines(rows):
        staging = tempfile.mkdtemp()
        spark.createDataFrame(rows, line_schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
        for f in os.listdir(os.path.join(staging, "out")):
            if f.endswith(".parquet"):
                shutil.move(os.path.join(staging, "out", f), os.path.join(line_landing, f"{uuid.uuid4().hex}.parquet"))

    def run():
        jobs.purchase_pairs_stream(events, tables, variants, products, os.path.join(work, "ck")).awaitTermination()

    def pairs():
        return sorted((r.customer_id, r.product_id) for r in jobs.purchase_pairs_view(spark, tables, products).collect())

    # Lines of order 1 arrive before the order; order 2 is paid.
    drop_lines([(1, 1, 1), (2, 1, 2), (3, 2, 2)])
    _drop(spark, [_row(2, "paid", "5.00", 5, 1)], order_landing)
    run()
    assert pairs() == [(1, 20)]
    # Order 1 arrives paid; order 2 turns cancelled; a line repeats.
    _drop(spark, [_row(1, "paid", "5.00", 5, 1), _row(2, "cancelled", "5.00", 5, 2)], order_landing)
    drop_lines([(3, 2, 2)])
    run()
    assert pairs() == [(1, 10), (1, 20)]
    jobs.compact_deltas(spark, tables["deltas"], ["customer_id", "product_id"], {"support": "bigint"}, os.path.join(work, "snap"))
    assert pairs() == [(1, 10), (1, 20)]
    # A later version of order 1 moves it to customer 9.
    moved = list(_row(1, "paid", "5.00", 5, 3))
    moved[3] = 9
    _drop(spark, [tuple(moved)], order_landing)
    run()
    run()
    assert pairs() == [(9, 10), (9, 20)]


def test_one_large_csv_file_arrives_through_many_tasks(spark):
    work, namespace = tempfile.mkdtemp(), f"arrived_{uuid.uuid4().hex[:8]}"
    landing, stored = os.path.join(work, "landing"), os.path.join(work, "table")
    os.makedirs(landing)
    small = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in small}

    def arrive(name, ids):
        with open(os.path.join(landing, name), "w") as file:
            file.write("id,note\n" + "".join(f'{n},"line\nof ""{n}"""\n' for n in ids))
        jobs.ingest_csv_stream(spark, landing, ["id", "note"], stored, os.path.join(work, "ck"), namespace, "notes").awaitTermination()

    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        arrive("large.csv", range(10_000))
        files = [f for _, _, names in os.walk(stored) for f in names if f.startswith("part-") and f.endswith(".parquet")]
        assert len(files) > 5
        arrive("later.csv", range(10_000, 10_010))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    rows = spark.table(f"{namespace}.notes")
    assert rows.columns == ["id", "note"]
    assert sorted((int(r.id), r.note) for r in rows.collect()) == [(n, f'line\nof "{n}"') for n in range(10_010)]
