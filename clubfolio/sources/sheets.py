"""Holdings-sheet exports delivered as CSV text files.

Every file is one export of one portfolio's tab, named
``<portfolio_id>_<export_id>.csv`` or, with the time of the export in UTC,
``<portfolio_id>_<export_id>_<yyyyMMddTHHmmssffffffZ>.csv``; a folder of that
name may hold the file instead, as Spark writes it.  Without a time in the name
the file's modification time counts.

Column order differs between files, header cells may be padded, and portfolios
may name their columns in their own way, so columns are matched by their
stripped header names per file.  Spark's CSV reader maps columns by position
for a whole read, so each file is parsed on its own: Spark's binary-file source
lists and loads them (one row per file, spread over tasks) and a small helper
parses each file's text with Python's CSV reader, which handles quoted commas,
doubled quotes and line breaks inside cells.  Every cell stays text exactly as
typed; an empty cell is null.
"""

from __future__ import annotations

import csv
import datetime as _dt
import io
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfolio.sources.sinks import materialize

SHEET_COLUMNS = ("TICKER", "SHARES", "STOCK", "SECTOR", "NOTES")
#: The sheet column behind each part of a column mapping.
MAPPED_COLUMNS = {"ticker": "TICKER", "shares": "SHARES", "name": "STOCK", "sector": "SECTOR"}
EXPORT_NAME = r"(\d+)_(\d+)(?:_(\d{8}T\d{12}Z))?(?:\.csv|/part-[^/]+)$"
_PARSED = ("portfolio_id long, export_id long, exported_micros long, sheet_row int, "
           + ", ".join(f"{c} string" for c in SHEET_COLUMNS) + ", rule string, detail string")


class SheetHeaderError(ValueError):
    """A sheet export's header lacks a mapped column."""


class ColumnMappingError(ValueError):
    """A portfolio's column mapping lacks its ticker or shares column."""


def export_file_name(portfolio_id: int, export_id: int, exported_at: _dt.datetime | None = None) -> str:
    """File name of one export, with its time when one is given."""
    time = "" if exported_at is None else exported_at.astimezone(_dt.timezone.utc).strftime("_%Y%m%dT%H%M%S%fZ")
    return f"{portfolio_id}_{export_id}{time}.csv"


def _sheet_rows(content: bytes, wanted: dict[str, str | None], optional: set[str]) -> pd.DataFrame:
    """Rows of one file, or the rule that it breaks, by the header name behind each sheet column."""
    reader = csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline=""))
    header = [name.strip() for name in next(reader, [])]
    missing = [name for column, name in wanted.items() if name and column not in optional and name not in header]
    if missing:
        return pd.DataFrame({"rule": ["missing_column"], "detail": [f"header lacks {missing}"]})
    places = {column: header.index(name) for column, name in wanted.items() if name in header}
    rows = [{"sheet_row": number, **{column: cells[i] or None for column, i in places.items() if i < len(cells)}}
            for number, cells in enumerate(reader, start=2)]
    return pd.DataFrame(rows) if rows else pd.DataFrame({"rule": ["empty_sheet"]})


def parse_sheet_exports(spark: SparkSession, path: str, mapping: DataFrame | None = None) -> DataFrame:
    """One row per data line of every export file; a file that cannot be used has one row with its ``rule``.

    ``mapping`` has a row per portfolio: portfolio_id and, in ``ticker``,
    ``shares``, ``name`` and ``sector``, what its files call these columns.  A
    null name or sector is not read; any other mapped column must be there.
    Without a mapping the usual names apply, and only TICKER and SHARES must
    be there.
    """
    def part(group):
        return F.regexp_extract("path", EXPORT_NAME, group)

    named_time = F.try_to_timestamp(part(3), F.lit("yyyyMMdd'T'HHmmssSSSSSSX"))
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.{csv,txt}").option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content", part(1).try_cast("long").alias("portfolio_id"), part(2).try_cast("long").alias("export_id"),
                F.unix_micros(F.coalesce(named_time, "modificationTime")).alias("exported_micros"))
    )
    if mapping is None:
        files = files.select("*", *[F.lit(column).alias(part) for part, column in MAPPED_COLUMNS.items()])
        optional = {"STOCK", "SECTOR", "NOTES"}
    else:
        if not mapping.filter(F.col("ticker").isNull() | F.col("shares").isNull()).isEmpty():
            raise ColumnMappingError("a portfolio's mapping lacks its ticker or shares column")
        files = files.join(mapping.select("portfolio_id", *MAPPED_COLUMNS), "portfolio_id", "left")
        optional = {"NOTES"}
    names = [field.strip().split(" ")[0] for field in _PARSED.split(",")]

    def parse(batches):
        csv.field_size_limit(sys.maxsize)  # notes may be long
        for batch in batches:
            for file in batch.itertuples():
                if pd.isna(file.export_id):
                    rows = pd.DataFrame({"rule": ["file_name"], "detail": [f"unexpected file name {file.path}"]})
                elif file.ticker is None:
                    rows = pd.DataFrame({"rule": ["missing_column"], "detail": ["no column mapping for this portfolio"]})
                else:
                    wanted = {column: getattr(file, part) for part, column in MAPPED_COLUMNS.items()}
                    rows = _sheet_rows(file.content, {**wanted, "NOTES": "NOTES"}, optional)
                ids = {name: getattr(file, name) for name in names[:3]}
                yield rows.assign(**ids).reindex(columns=names).astype({**{n: "Int64" for n in names[:4]}, **{n: object for n in names[4:]}})

    return files.mapInPandas(parse, _PARSED).withColumn("exported_at", F.timestamp_micros("exported_micros"))


def read_sheet_exports(spark: SparkSession, path: str) -> DataFrame:
    """All-text sheet rows of every export file under ``path``, as the position sync takes them.

    Raises ``SheetHeaderError`` when a file's header lacks TICKER or SHARES.
    The parsed rows are written once to the shared folder, so the check and
    the caller read them without parsing the files again.
    """
    rows = materialize(parse_sheet_exports(spark, path))
    bad = rows.filter(F.col("rule").isin("missing_column", "file_name")).select("export_id", "detail").limit(5).collect()
    if bad:
        raise SheetHeaderError("; ".join(f"export {r['export_id']}: {r['detail']}" for r in bad))
    return rows.filter(F.col("rule").isNull()).select("portfolio_id", "export_id", "exported_at", "sheet_row", *SHEET_COLUMNS)
