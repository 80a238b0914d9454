"""Versioned output folders.

A job that "replaces earlier output" at a location writes each run into a new
sub-folder ``run-<millis>-<id>`` and readers take the latest complete run
(one holding Spark's ``_SUCCESS`` marker). Earlier runs are left in place,
so a failed or concurrent run never destroys the last good output, and no
job deletes anything under a location it was given.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

RUN_PREFIX = "run-"


def new_run_path(base: str) -> str:
    return f"{base.rstrip('/')}/{RUN_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_run_path(spark: SparkSession, base: str) -> str | None:
    """The newest complete run under ``base``, or ``None`` when there is none."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    runs = sorted(
        status.getPath().toString()
        for status in fs.listStatus(path)
        if status.isDirectory()
        and status.getPath().getName().startswith(RUN_PREFIX)
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    )
    return runs[-1] if runs else None
