"""CSV ingestion on small files written by the tests (all contents made up)."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from keelson.sources import csv_ingest as C


def _folder(files: dict[str, bytes]) -> str:
    folder = tempfile.mkdtemp(prefix="keelson-csv-")
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    return folder


def _ns() -> str:
    return f"raw_t_{uuid.uuid4().hex[:8]}"


def test_raw_scan_keeps_values_as_written(spark):
    data = '﻿id,name,code,note\r\n1,"a, ""quoted"" name", 007 ,"two\nlines"\n2,,x\\y,\n'.encode("utf-8")
    folder = _folder({"things.csv": data})
    rows = C.scan_raw_csv(spark, os.path.join(folder, "things.csv"))
    assert rows.columns == ["id", "name", "code", "note"]
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("1", 'a, "quoted" name', " 007 ", "two\nlines"), ("2", "", "x\\y", "")]


def test_header_audit_reports_every_problem(spark):
    folder = _folder({
        "a_empty.csv": b"",
        "b_blank.csv": b"a,,b\n1,2,3\n",
        "c_dup.csv": b"id,id\n1,2\n",
        "d_case.csv": b"A,a\n1,2\n",
        "e_ok.csv": b"id,name\n1,x\n",
    })
    issues = {(r.file, r.position, r.issue) for r in C.audit_headers(spark, folder).collect()}
    assert issues == {
        ("a_empty.csv", None, "empty_file"),
        ("b_blank.csv", 2, "blank_name"),
        ("c_dup.csv", 2, "duplicate_name"),
        ("d_case.csv", 2, "case_duplicate"),
    }
    with pytest.raises(C.IngestError):
        C.ingest_directory(spark, folder, _ns())


def test_headers_are_read_without_jobs_and_up_to_their_end(spark):
    long_name = "n" * 100_000
    folder = _folder({f"t{n:02}.csv": b"id,name\n1,x\n" for n in range(40)} | {
        "quoted.csv": '\ufeff\r\n\n"a ""b""","two\nlines",é\r\n1,2,3\r\n'.encode(),
        "long.csv": f"id,{long_name}\n".encode() + b"1,2\n" * 50_000,
        "only.csv": b"id,name",
        "blank.csv": b"\n\r\n",
    })
    spark.sparkContext.setJobGroup("headers", "headers")
    try:
        files = C.list_csv_files(spark, folder)
        names = {f.name: found for f, found in zip(files, C.read_headers(spark, files), strict=True)}
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert names["t07.csv"] == names["only.csv"] == ["id", "name"]
    assert names["quoted.csv"] == ['a "b"', "two\nlines", "é"]
    assert names["long.csv"] == ["id", long_name]
    assert names["blank.csv"] is None


def test_missing_or_empty_folder_fails(spark):
    with pytest.raises(C.IngestError):
        C.list_csv_files(spark, os.path.join(tempfile.mkdtemp(), "nothing-here"))
    with pytest.raises(C.IngestError):
        C.list_csv_files(spark, tempfile.mkdtemp())


def test_ragged_row_fails_its_file_and_stops_the_load(spark):
    folder = _folder({
        "a.csv": b"id,v\n1,x\n2,y\n",
        "b.csv": b"id,v\n1,x\n2\n",
        "c.csv": b"id,v\n1,x\n",
    })
    ns = _ns()
    C.create_raw_tables(spark, folder, ns)
    with pytest.raises(C.IngestError) as err:
        C.append_directory(spark, folder, ns)
    assert err.value.loaded == [("a", 2)]
    assert spark.table(f"{ns}.a").count() == 2
    assert spark.table(f"{ns}.b").count() == 0
    assert spark.table(f"{ns}.c").count() == 0


def test_append_twice_doubles_but_reload_does_not(spark):
    folder = _folder({"a.csv": b"id,v\n1,x\n\n2,y\n", "b.csv": b"k\n7\n"})
    ns = _ns()
    first = {r.table_name: r.row_count for r in C.ingest_directory(spark, folder, ns).collect()}
    assert first == {"a": 2, "b": 1}
    C.append_directory(spark, folder, ns)
    assert spark.table(f"{ns}.a").count() == 4
    reloaded = {r.table_name: r.row_count for r in C.reload_directory(spark, folder, ns).collect()}
    assert reloaded == {"a": 2, "b": 1}
    again = {r.table_name: r.row_count for r in C.reload_directory(spark, folder, ns).collect()}
    assert again == reloaded
    assert sorted(r.v for r in spark.table(f"{ns}.a").collect()) == ["x", "y"]
    summary = {r.table_name: r.rows_loaded for r in C.load_summary(spark.createDataFrame(list(first.items()), "table_name string, row_count long")).collect()}
    assert summary == {"a": 2, "b": 1, "TOTAL": 3}


def test_typed_scan_names_every_missing_file(spark):
    folder = _folder({"products.csv": b"id,name\n1,x\n"})
    with pytest.raises(C.IngestError) as err:
        C.read_typed_csvs(spark, folder)
    for name in ("product_variants.csv", "store_orders.csv", "order_items.csv"):
        assert name in str(err.value)


@pytest.mark.parametrize("row", [b"2,b,surplus\n", b"2\n"])
def test_rows_of_another_length_are_never_cut_or_padded(spark, row):
    folder = _folder({"t.csv": b"id,name\n1,a\n" + row})
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        C.scan_raw_csv(spark, os.path.join(folder, "t.csv")).collect()


def test_failed_reload_keeps_the_old_table(spark):
    ns = _ns()
    C.reload_directory(spark, _folder({"t.csv": b"id,name\n1,a\n2,b\n"}), ns)
    with pytest.raises(Exception):
        C.reload_directory(spark, _folder({"t.csv": b"id,name\n1,a\n3,c,surplus\n"}), ns)
    assert sorted(r.id for r in spark.table(f"{ns}.t").collect()) == ["1", "2"]


def test_file_that_spark_would_skip_is_named(spark):
    with pytest.raises(C.IngestError, match="_x.csv"):
        C.list_csv_files(spark, _folder({"_x.csv": b"id\n1\n", "a.csv": b"id\n1\n"}))


def test_typed_counts_parse_every_value(spark):
    folder = _folder({"t.csv": b"id,price\n1,2.50\n2,junk\n"})
    frames = C.read_typed_csvs(spark, folder, {"t": "id long, price decimal(18,2)"})
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|malformed"):
        C.typed_row_counts(frames).collect()
