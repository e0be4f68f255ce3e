"""Writers for the job outputs.

Three patterns are used:

* ``publish`` replaces a whole table.  Each write goes to a new version
  folder and a small ``_CURRENT`` file then names it; the pointer is written
  to a temporary name and renamed, so a failed write leaves the previous
  version readable and readers never see a half-written table.
* ``merge_snapshots`` and ``merge_price_rows`` upsert into tables that are
  partitioned by date.  Only the partitions that the incoming rows touch are
  read, merged and rewritten (dynamic partition overwrite), so a rerun
  replaces a portfolio-day or a bar and never appends to it.  When stored
  rows take part, the merged rows are first written to the shared folder,
  which cuts the lineage from the partitions being overwritten.
* CSV hand-offs between jobs keep every value: quotes are escaped with a
  doubled quote, leading and trailing spaces are kept, null is an empty cell
  and the empty string is a quoted empty cell.
"""

from __future__ import annotations

import contextlib
import contextvars
import datetime as _dt
import functools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubfolio.sources.tables import shared_dir

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# An unquoted empty cell is null and a quoted one ("") the empty string.  The
# reader's null marker must differ from "" for the two to stay apart, so it is
# a NUL character, which never stands alone in an unquoted cell.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    fs, target, jvm = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(tmp, target, options)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def _delete(spark: SparkSession, path: str) -> None:
    fs, p, _ = _hadoop_fs(spark, path)
    fs.delete(p, True)


def _writer(df: DataFrame, fmt: str, partition_by):
    w = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


# Version folders that this process has written and not yet removed, by table.
_versions: dict[str, list[str]] = {}


def publish(df: DataFrame, root: str, fmt: str = "parquet", partition_by=None,
            single_file: bool = False) -> str:
    """Replace the table at ``root`` with ``df``; returns the new version folder.

    Of the versions that this process has written, the current and the previous
    one stay, so a stream that publishes every batch does not pile them up.
    """
    spark = df.sparkSession
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"version={stamp}-{uuid.uuid4().hex[:8]}"
    folder = os.path.join(root, version)
    if single_file:
        df = df.repartition(1)  # only the write is single, not the stage before it
    _writer(df, fmt, partition_by).save(folder)
    _write_text_atomically(spark, os.path.join(root, "_CURRENT"), version)
    written = _versions.setdefault(root, [])
    written.append(folder)
    while len(written) > 2:
        _delete(spark, written.pop(0))
    return folder


def current_version(spark: SparkSession, root: str) -> str:
    """Folder of the table's current version."""
    version = _read_text(spark, os.path.join(root, "_CURRENT"))
    if not version:
        raise FileNotFoundError(f"no published table at {root}")
    return os.path.join(root, version.strip())


def read_published(spark: SparkSession, root: str, fmt: str = "parquet",
                   schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a published table."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(current_version(spark, root))


_temporary: contextvars.ContextVar[list | None] = contextvars.ContextVar("temporary_tables", default=None)


@contextlib.contextmanager
def temporary_tables():
    """Remove the tables that ``materialize`` writes meanwhile when the block or decorated function ends.

    For jobs whose result is stored: nothing that they return may still read
    an intermediate table.
    """
    written: list[tuple[SparkSession, str]] = []
    token = _temporary.set(written)
    try:
        yield
    finally:
        _temporary.reset(token)
        for spark, path in written:
            _delete(spark, path)


def stored_result(job):
    """Make a job write its result as a table that stays and remove all tables that it wrote on the way.

    A job's result is lazy and may read its intermediate tables, so they can
    only go once it is stored.  Within another such job the result is itself an
    intermediate table and goes with the others.
    """
    @functools.wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        outer = _temporary.get()
        with temporary_tables():
            result = job(*args, **kwargs)
            path = _new_path(result.sparkSession)
            if outer is not None:
                outer.append((result.sparkSession, path))
            return _store(result, path)

    return run


def _new_path(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "clubfolio", "tables", uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Jobs use this for intermediate tables that several branches of a plan
    read (positions, priced holdings, returns).  Without it every branch
    would re-derive the table from the raw scans.  The written copy cuts the
    lineage, survives the loss of the executors that computed it, and gives
    the optimizer the table's real size, so a small one can be broadcast.
    """
    spark = df.sparkSession
    path = _new_path(spark)
    if _temporary.get() is not None:
        _temporary.get().append((spark, path))
    return _store(df, path)


def _store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, by default a new one that outlives ``temporary_tables``, and read it back."""
    path = path or _new_path(df.sparkSession)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    fs, p, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def _stored_months(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored rows of the months that ``incoming`` touches; a list of months, so other folders are never opened."""
    return stored.filter(F.col("month").isin([r["month"] for r in incoming.select("month").distinct().collect()]))


def _overwrite_partitions(merged: DataFrame, path: str, partition_col: str) -> None:
    # The hint brings a month's rows together, but lets adaptive execution split a large month.
    (merged.hint("rebalance", F.col(partition_col)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path))


SNAPSHOT_TABLE = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("export_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("month", T.DateType()),
])

PRICE_TABLE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("month", T.DateType()),
])


def read_snapshot_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored snapshot table (empty when nothing has passed yet)."""
    return spark.read.schema(SNAPSHOT_TABLE).parquet(path)


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean price table (empty when nothing usable has arrived)."""
    return spark.read.schema(PRICE_TABLE).parquet(path)


@temporary_tables()
def merge_snapshots(snaps: DataFrame, path: str) -> None:
    """Upsert daily snapshots into a table partitioned by the month of ``as_of``.

    ``snaps`` holds whole exports: portfolio_id, as_of, ticker, shares, name,
    sector, export_id, exported_at.  For each portfolio and day the rows of
    the latest export (exported_at, then export_id) win, whether stored or
    incoming, so replaying a run changes nothing and a rerun replaces only
    that portfolio-day.  An export that comes in again replaces all rows stored
    from it, so a corrected sheet leaves none of its old rows behind.  Month partitions keep the number of folders small;
    only the months the incoming rows touch are read and rewritten.
    """
    spark = snaps.sparkSession
    cols = ["portfolio_id", "as_of", "ticker", "shares", "name", "sector", "export_id", "exported_at"]
    incoming = snaps.select(*cols).withColumn("month", F.trunc("as_of", "month")).withColumn("_new", F.lit(1))
    exists = path_exists(spark, path)
    if exists:
        incoming = materialize(incoming)
        stored = _stored_months(incoming, read_snapshot_table(spark, path)).select(*cols, "month")
        incoming = incoming.unionByName(stored.withColumn("_new", F.lit(0)))
    keys = ["portfolio_id", "as_of"]
    winners = incoming.groupBy(*keys).agg(F.max(F.struct("exported_at", "export_id", "_new")).alias("w"))
    merged = (
        incoming.join(winners, keys)
        .filter((F.col("exported_at") == F.col("w.exported_at")) & (F.col("export_id") == F.col("w.export_id"))
                & (F.col("_new") == F.col("w._new")))
        .drop("w", "_new")
        .dropDuplicates(["portfolio_id", "as_of", "ticker", "export_id"])
    )
    # Rows read from the partitions being replaced are written aside first.
    _overwrite_partitions(materialize(merged) if exists else merged, path, "month")


PRICE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "fetched_at"]


def latest_delivery(rows: DataFrame, keys=("ticker", "date")) -> DataFrame:
    """One row per key: the delivery with the latest fetched_at, ties to the greater close."""
    rest = [c for c in PRICE_COLUMNS if c not in keys and c not in ("fetched_at", "close")]
    best = F.max(F.struct("fetched_at", "close", *rest)).alias("w")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS if c not in keys]
    ).select(*PRICE_COLUMNS)


@temporary_tables()
def price_changes(bars: DataFrame, path: str) -> DataFrame:
    """What merging ``bars`` into the stored price table would insert or replace, worked out before it does.

    Returns ticker, date, change ('inserted' or 'replaced'), old_close,
    new_close and fetched_at, written to the shared folder.
    """
    spark = bars.sparkSession
    incoming = materialize(latest_delivery(bars).withColumn("month", F.trunc("date", "month")))
    stored = spark.createDataFrame([], PRICE_TABLE)
    if path_exists(spark, path):
        stored = _stored_months(incoming, read_price_table(spark, path))
    old = stored.select("ticker", "date", F.struct("fetched_at", "close").alias("old"))
    later = F.col("old").isNull() | (F.struct("fetched_at", "close") > F.col("old"))
    changes = incoming.join(old, ["ticker", "date"], "left").filter(later).select(
        "ticker", "date", F.when(F.col("old").isNull(), "inserted").otherwise("replaced").alias("change"),
        F.col("old.close").alias("old_close"), F.col("close").alias("new_close"), "fetched_at")
    return _store(changes)


@temporary_tables()
def merge_price_rows(bars: DataFrame, path: str) -> None:
    """Upsert clean bars into a price table partitioned by month of ``date``.

    An incoming bar replaces the stored one when its fetched_at is later, or
    equal with a greater close; otherwise it is ignored.  The merge is a
    maximum, so replaying a batch or merging batches in any order gives the
    same table.
    """
    spark = bars.sparkSession
    incoming = bars.select(*PRICE_COLUMNS).withColumn("month", F.trunc("date", "month"))
    exists = path_exists(spark, path)
    if exists:
        incoming = materialize(incoming)
        stored = _stored_months(incoming, read_price_table(spark, path))
        incoming = incoming.unionByName(stored.select(*PRICE_COLUMNS, "month"))
    merged = latest_delivery(incoming.drop("month")).withColumn("month", F.trunc("date", "month"))
    _overwrite_partitions(materialize(merged) if exists else merged, path, "month")
