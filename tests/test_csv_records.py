"""CSV files dealt to several tasks give the rows that one reader gives (all contents made up)."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from keelson.sources import csv_records


def _file(rows: list[list[str]], end: str = "\n") -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="keelson-csv-"), "t.csv")
    with open(path, "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh, lineterminator=end).writerows(rows)
    return path


@pytest.fixture
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1000"}
    before = {k: spark.conf.get(k) for k in names}
    for key, value in names.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _made_rows() -> list[list[str]]:
    pick = random.Random(6)
    notes = ["plain", 'a "quoted", word', "two\nlines", "\n\n", '"', "É, ü\r\nwindows", "", " padded ", 'x\n"y"\nz' * 3]
    rows = [[str(i), pick.choice(notes), pick.choice(notes)] for i in range(600)]
    rows[200][1] = 'long "text"\n' * 400  # over several blocks
    return rows


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_tasks_read_one_file(spark, small_blocks, end):
    rows = _made_rows()
    path = _file([["id", "a\nname", "note"], *rows], end)
    assert len(csv_records.file_blocks(spark, path)) > 10
    found = csv_records.read_csv(spark, path, "id string, name string, note string").na.fill("")
    assert found.rdd.getNumPartitions() > 10
    assert sorted(map(list, found.collect())) == sorted(rows)


def test_faulty_rows_are_reported_by_place(spark, small_blocks):
    rows = _made_rows()
    for i in range(0, 600, 13):
        rows[i] = rows[i][:2] if i % 2 else [*rows[i], "x"]
    path = _file([["id", "name", "note"], *rows])
    expected, line = [], 2
    for number, row in enumerate(rows, 1):
        if len(row) != 3:
            expected.append((number, line, len(row)))
        line += 1 + sum(v.count("\n") for v in row)
    assert sorted(tuple(r) for r in csv_records.faulty_records(spark, path, 3).collect()) == expected


def test_file_with_only_a_header(spark):
    path = _file([["id", "name"]])
    assert csv_records.read_csv(spark, path, "id string, name string").collect() == []
