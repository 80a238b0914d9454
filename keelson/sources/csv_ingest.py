"""Load folders of CSV exports into all-text raw tables.

Every ``*.csv`` file of a folder becomes the table named by its stem in a raw
namespace (``raw`` by default), one string column per header name, values
exactly as written: no trimming, no type inference, empty fields as empty
text. Files are read with standard CSV quoting (doubled quotes, line breaks
inside quotes), each by as many tasks as its size asks for
(:mod:`keelson.sources.csv_records`); pass ``multi_line=False`` for files known
to hold no quoted line breaks to save the pass that counts quotes.

Loading is append-only and all or nothing per file: the rows of a file are
written by one Spark job, so a failure (for instance a row of the wrong
width, which ``FAILFAST`` turns into an error while the full-width rows are
written) leaves the table unchanged, and later files are not attempted.
``reload_directory`` instead replaces each table with its file's rows and
records what it loaded, so re-running after a stop never loads a file twice.

Files are listed through Hadoop's ``FileSystem`` (metadata only), so the
folder can live on any file system Spark can read.
"""

from __future__ import annotations

import csv
import io
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import scratch_path
from keelson.sources.csv_records import faulty_records, read_csv

RAW_NAMESPACE = "raw"
LEDGER_TABLE = "_load_ledger"
# Blank lines, then a record up to the first line break outside quotes.
FIRST_RECORD = re.compile(rb'(?:\xef\xbb\xbf)?[\r\n]*((?:[^"\n]|"[^"]*")+)\n')
HEADER_BYTES, MOST_HEADER_BYTES = 1 << 16, 1 << 24
HEADER_READERS = 32


class IngestError(RuntimeError):
    """A folder or file cannot be loaded; ``loaded`` lists what was loaded before."""

    def __init__(self, message: str, loaded: list[tuple[str, int]] | None = None) -> None:
        super().__init__(message)
        self.loaded = loaded or []


@dataclass(frozen=True)
class CsvFile:
    path: str
    name: str
    length: int
    modified: int  # milliseconds since the epoch

    @property
    def stem(self) -> str:
        return self.name[: -len(".csv")] if self.name.lower().endswith(".csv") else self.name


@dataclass
class HeaderIssue:
    file: str
    position: int | None
    name: str | None
    issue: str


AUDIT_SCHEMA = "file string, position int, name string, issue string"


def _reader(spark: SparkSession, multi_line: bool = True):
    return (
        spark.read.option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def list_csv_files(spark: SparkSession, folder: str) -> list[CsvFile]:
    """``*.csv`` files of ``folder`` in file-name order; fails on a missing or empty folder.

    The listing goes through Hadoop's ``FileSystem`` for the folder's scheme,
    so it sees zero-byte files too (Spark's file sources skip them), and it
    reads metadata only.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        raise IngestError(f"folder {folder!r} does not exist")
    files = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and name.lower().endswith(".csv"):
            if name.startswith((".", "_")):
                raise IngestError(f"{name}: Spark skips files whose name starts with '.' or '_'; rename it to load it")
            files.append(CsvFile(status.getPath().toString(), name, int(status.getLen()), int(status.getModificationTime())))
    if not files:
        raise IngestError(f"folder {folder!r} holds no CSV file")
    return sorted(files, key=lambda f: f.name)


def read_header(spark: SparkSession, path: str) -> list[str] | None:
    """The first record of a file that is no blank line, as a list of names; ``None`` if there is none.

    Only the beginning of the file is read, through Hadoop's ``FileSystem`` and
    without a Spark job. A leading byte-order mark is dropped.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(place)
    try:
        head, size = b"", HEADER_BYTES
        while more := bytes(stream.readNBytes(size)):
            head, size = head + more, len(head) + len(more)
            if FIRST_RECORD.match(head):
                break
            if size > MOST_HEADER_BYTES:
                raise IngestError(f"{path}: no end of the header within {size} bytes; is a quote left open?")
    finally:
        stream.close()
    found = FIRST_RECORD.match(head)
    record = (found[1] if found else head).decode("utf-8-sig", "replace").strip("\r\n")
    return next(csv.reader(io.StringIO(record, newline=""))) if record else None


def read_headers(spark: SparkSession, files: list[CsvFile]) -> list[list[str] | None]:
    """The header of every file, many files at a time."""
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        return list(pool.map(lambda f: read_header(spark, f.path), files))


def header_issues(file_name: str, names: list[str] | None) -> list[HeaderIssue]:
    """Problems of one header that would block loading."""
    if names is None:
        return [HeaderIssue(file_name, None, None, "empty_file")]
    if all(not n.strip() for n in names):
        return [HeaderIssue(file_name, None, None, "empty_header")]
    issues: list[HeaderIssue] = []
    seen: set[str] = set()
    seen_folded: set[str] = set()
    for pos, name in enumerate(names, start=1):
        if not name.strip():
            issues.append(HeaderIssue(file_name, pos, name, "blank_name"))
            continue
        if name in seen:
            issues.append(HeaderIssue(file_name, pos, name, "duplicate_name"))
        elif name.lower() in seen_folded:
            issues.append(HeaderIssue(file_name, pos, name, "case_duplicate"))
        seen.add(name)
        seen_folded.add(name.lower())
    return issues


def audit_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per header problem of every CSV file in ``folder``."""
    files = list_csv_files(spark, folder)
    issues = [i for f, names in zip(files, read_headers(spark, files), strict=True) for i in header_issues(f.name, names)]
    rows = [(i.file, i.position, i.name, i.issue) for i in issues]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_namespace(spark: SparkSession, namespace: str = RAW_NAMESPACE, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}{where}")


def ensure_raw_table(spark: SparkSession, namespace: str, table: str, names: list[str]) -> None:
    """Create ``namespace.table`` with one string column per name, if absent."""
    cols = ", ".join(f"{_quote(n)} STRING" for n in names)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(namespace)}.{_quote(table)} ({cols}) USING parquet")


def string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_raw_csv(spark: SparkSession, path: str, names: list[str], multi_line: bool = True) -> DataFrame:
    """Rows of one file as all-text columns, empty fields as empty text; a row of another length fails the job."""
    if multi_line:
        return read_csv(spark, path, ", ".join(f"{_quote(n)} STRING" for n in names)).na.fill("")
    reader = _reader(spark, multi_line).option("header", True).schema(string_schema(names))
    return reader.option("mode", "FAILFAST").csv(path).na.fill("")


def table_schemas(spark: SparkSession, namespace: str, tables: list[str]) -> DataFrame:
    """``table_name, position, column_name, data_type`` of tables, from the catalog."""
    rows = []
    for table in tables:
        for pos, col in enumerate(spark.catalog.listColumns(f"{namespace}.{table}"), start=1):
            rows.append((table, pos, col.name, col.dataType))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def create_raw_tables(
    spark: SparkSession,
    folder: str,
    namespace: str = RAW_NAMESPACE,
    location: str | None = None,
) -> DataFrame:
    """Create the namespace and one all-text table per CSV header (if absent); list their columns."""
    ensure_namespace(spark, namespace, location)
    tables, files = [], list_csv_files(spark, folder)
    for f, names in zip(files, read_headers(spark, files), strict=True):
        problems = header_issues(f.name, names)
        if problems:
            raise IngestError(f"{f.name}: header cannot be loaded ({problems[0].issue})")
        ensure_raw_table(spark, namespace, f.stem, names)
        tables.append(f.stem)
    return table_schemas(spark, namespace, tables)


def append_file(spark: SparkSession, f: CsvFile, namespace: str, multi_line: bool = True) -> int:
    """Append one file by column position; returns the rows written.

    The row count is observed during the write itself, not by a second scan.
    """
    names = read_header(spark, f.path)
    rows = read_raw_csv(spark, f.path, names, multi_line)
    obs = Observation(f"load_{f.stem}")
    counted = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.insertInto(f"{_quote(namespace)}.{_quote(f.stem)}", overwrite=False)
    return int(obs.get["rows"])


LOAD_SCHEMA = "table_name string, rows_appended long"


def append_directory(spark: SparkSession, folder: str, namespace: str = RAW_NAMESPACE, multi_line: bool = True) -> DataFrame:
    """Append every file to its existing raw table, in name order; stop at the first failure."""
    loaded: list[tuple[str, int]] = []
    for f in list_csv_files(spark, folder):
        try:
            loaded.append((f.stem, append_file(spark, f, namespace, multi_line)))
        except Exception as exc:
            raise IngestError(f"{f.name} failed to load; later files were not attempted: {exc}", loaded) from exc
    return spark.createDataFrame(loaded, LOAD_SCHEMA)


def ingest_directory(
    spark: SparkSession,
    folder: str,
    namespace: str = RAW_NAMESPACE,
    location: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Audit every header, create missing tables, then append each file: ``table_name, row_count``."""
    files = list_csv_files(spark, folder)
    problems = audit_headers(spark, folder).collect()
    if problems:
        shown = "; ".join(f"{p['file']}: {p['issue']}" for p in problems[:5])
        raise IngestError(f"header audit failed: {shown}")
    create_raw_tables(spark, folder, namespace, location)
    loaded = append_directory(spark, folder, namespace, multi_line)
    names = [f.stem for f in files]
    return loaded.select(F.col("table_name"), F.col("rows_appended").alias("row_count")).where(
        F.col("table_name").isin(names)
    )


def load_summary(loaded: DataFrame) -> DataFrame:
    """Rows loaded per table plus a ``TOTAL`` row."""
    per_table = loaded.select("table_name", F.col("row_count").cast("long").alias("rows_loaded"))
    total = per_table.agg(F.sum("rows_loaded").cast("long").alias("rows_loaded")).select(
        F.lit("TOTAL").alias("table_name"), F.coalesce("rows_loaded", F.lit(0).cast("long")).alias("rows_loaded")
    )
    return per_table.unionByName(total)


def column_counts(spark: SparkSession, namespace: str, tables: list[str]) -> DataFrame:
    """Number of catalog columns of each raw table."""
    rows = [(t, len(spark.catalog.listColumns(f"{namespace}.{t}"))) for t in tables]
    return spark.createDataFrame(rows, "table_name string, column_count int")


def audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the folder's files that would make its file's load fail for its width.

    Says where it stands: file, record (its number, from 1), line (the one it
    begins on), fields and expected_fields. Files without a header have no rows.
    """
    found = spark.createDataFrame([], "file string, record long, line long, fields int, expected_fields int")
    files = list_csv_files(spark, folder)
    for f, names in zip(files, read_headers(spark, files), strict=True):
        width = len(names or ())
        if width:
            found = found.union(faulty_records(spark, f.path, width).select(F.lit(f.name), "record", "line", "fields", F.lit(width)))
    return found


# ---------------------------------------------------------------- reload


@dataclass
class _Ledger:
    namespace: str
    entries: dict[str, tuple] = field(default_factory=dict)


def _ledger_name(namespace: str) -> str:
    return f"{_quote(namespace)}.{_quote(LEDGER_TABLE)}"


def _read_ledger(spark: SparkSession, namespace: str) -> dict[str, tuple]:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_ledger_name(namespace)} "
        "(table_name STRING, file_name STRING, length BIGINT, modified BIGINT, row_count BIGINT) USING parquet"
    )
    rows = spark.table(_ledger_name(namespace)).collect()
    return {r["table_name"]: (r["file_name"], r["length"], r["modified"], r["row_count"]) for r in rows}


def reload_directory(
    spark: SparkSession,
    folder: str,
    namespace: str = RAW_NAMESPACE,
    location: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Make every raw table hold its file's rows exactly once, whatever earlier runs did.

    A table is skipped when the ledger records the same file (name, size and
    modification time) with the row count the table holds now; otherwise its
    content is replaced by the file's rows in one overwrite job, which either
    commits in full or leaves the previous content. The ledger entry is
    written after the table, so a stop in between only causes a harmless
    reload on the next run.
    """
    files = list_csv_files(spark, folder)
    problems = audit_headers(spark, folder).collect()
    if problems:
        raise IngestError(f"header audit failed: {problems[0]['file']}: {problems[0]['issue']}")
    ensure_namespace(spark, namespace, location)
    ledger = _read_ledger(spark, namespace)
    result = []
    for f in files:
        names = read_header(spark, f.path)
        ensure_raw_table(spark, namespace, f.stem, names)
        table = f"{_quote(namespace)}.{_quote(f.stem)}"
        current = spark.table(table).count()
        if ledger.get(f.stem) == (f.name, f.length, f.modified, current):
            result.append((f.stem, current))
            continue
        # The file is read in full before the table is touched, so a faulty row leaves the old content.
        staged = scratch_path(spark, "reload")
        read_raw_csv(spark, f.path, names, multi_line).write.parquet(staged)
        rows = spark.read.schema(string_schema(names)).parquet(staged)
        obs = Observation(f"reload_{f.stem}")
        rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table, overwrite=True)
        n = int(obs.get["rows"])
        ledger[f.stem] = (f.name, f.length, f.modified, n)
        spark.createDataFrame(
            [(k, *v) for k, v in ledger.items()],
            "table_name string, file_name string, length long, modified long, row_count long",
        ).write.insertInto(_ledger_name(namespace), overwrite=True)
        result.append((f.stem, n))
    return spark.createDataFrame(result, "table_name string, row_count long")


# ---------------------------------------------------------------- scans


def scan_raw_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """One CSV file as all-text rows, values untouched, empty fields as empty text."""
    names = read_header(spark, path)
    if names is None:
        raise IngestError(f"{path} is empty")
    return read_raw_csv(spark, path, names, multi_line)


# Declared column types of the four files the models read.
TYPED_SCHEMAS = {
    "products": "id long, name string, description string, brand_id long, category_id long, ncm_code string, "
    "unit_of_measure string, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "product_variants": "id long, product_id long, sku string, barcode_ean string, sale_price decimal(18,2), "
    "cost_price decimal(18,2), weight_kg double, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "store_orders": "id long, order_number string, channel string, customer_id long, salesperson_id long, "
    "location_id long, status string, subtotal string, discount_amount string, total string, placed_at string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    "order_items": "id long, order_id long, product_variant_id long, quantity string, unit_price decimal(18,2), "
    "icms_rate decimal(6,4), ipi_rate decimal(6,4), line_total decimal(18,2)",
}


def read_typed_csvs(
    spark: SparkSession, folder: str, schemas: dict[str, str] | None = None, multi_line: bool = True
) -> dict[str, DataFrame]:
    """Read the named CSV files with declared types; one error lists every missing file."""
    schemas = schemas or TYPED_SCHEMAS
    present = {f.stem: f for f in list_csv_files(spark, folder)}
    missing = [f"{name}.csv" for name in schemas if name not in present]
    if missing:
        raise IngestError(f"missing files in {folder!r}: {', '.join(missing)}")
    if multi_line:
        return {name: read_csv(spark, present[name].path, schema) for name, schema in schemas.items()}
    return {
        name: _reader(spark, multi_line)
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(present[name].path)
        for name, schema in schemas.items()
    }


def typed_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    from functools import reduce

    # The count takes in a hash of every column, else Spark would not parse their values.
    rows = lambda df: F.count(F.lit(1)) + F.coalesce(F.max(F.xxhash64(*df.columns)).bitwiseAND(F.lit(0)), F.lit(0))
    parts = [df.agg(rows(df).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)
