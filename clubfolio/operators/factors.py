"""Monthly factor file: text lines to clean monthly factor returns.

The file is read as text lines, never by position: monthly rows are the
lines that start with exactly six digits and a comma, and the header is the
first line starting with a comma.  Values are percent and become fractions.
The missing-value code -99.99 is a number in the file and stays one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.functions import parse_number

MONTHLY_LINE = r"^[0-9]{6},"

# Header names of the four factor columns, and the names used in our tables.
FACTOR_NAMES = {"Mkt-RF": "mkt_rf", "SMB": "smb", "HML": "hml", "RF": "rf"}


class FactorFileError(ValueError):
    """The factor file is missing, has no header or holds an impossible or repeated month."""


def header_order(lines: DataFrame) -> list[str]:
    """Our column names in the order the header line lists them.

    The header is one line of the file, so it is the only value brought to
    the driver.
    """
    head = (
        lines.filter(F.col("value").startswith(","))
        .orderBy("line_no")
        .select("value")
        .limit(1)
        .collect()
    )
    if not head:
        raise FactorFileError("factor file has no header line")
    names = [n.strip() for n in head[0]["value"].split(",")[1:]]
    out = []
    for n in names[:4]:
        if n not in FACTOR_NAMES:
            raise FactorFileError(f"unexpected factor column {n!r} in header")
        out.append(FACTOR_NAMES[n])
    if sorted(out) != sorted(FACTOR_NAMES.values()):
        raise FactorFileError("header does not name Mkt-RF, SMB, HML and RF")
    return out


def _fields(order: list[str]):
    parts = F.split(F.col("value"), ",")
    return {name: F.trim(F.get(parts, i + 1)) for i, name in enumerate(order)}


def parse_lines(lines: DataFrame, order: list[str]) -> DataFrame:
    """Monthly lines with their month text and parsed fields (null when not a number)."""
    monthly = lines.filter(F.col("value").rlike(MONTHLY_LINE))
    fields = _fields(order)
    return monthly.select(
        "line_no", "value",
        F.substring("value", 1, 6).alias("yyyymm"),
        *[parse_number(fields[n]).alias(n) for n in FACTOR_NAMES.values()],
    )


def clean_factors(lines: DataFrame, order: list[str] | None = None) -> DataFrame:
    """(month, mkt_rf, smb, hml, rf) as fractions, one row per month.

    A month outside 01-12 on any monthly line raises; repeated
    months are checked by ``validate_factors``.
    """
    order = order or header_order(lines)
    parsed = parse_lines(lines, order)
    names = list(FACTOR_NAMES.values())
    mm = F.substring("yyyymm", 5, 2).cast("int")
    impossible = F.raise_error(F.concat(F.lit("impossible month in factor file: "), F.col("yyyymm"))).cast("boolean")
    # The month is checked in the filter itself, so lines with a bad field are checked too.
    kept = parsed.filter(F.when((mm >= 1) & (mm <= 12), ~F.greatest(*[F.col(n).isNull() for n in names])).otherwise(impossible))
    month = F.to_date(F.concat(F.col("yyyymm"), F.lit("01")), "yyyyMMdd")
    return kept.select(month.alias("month"), *[(F.col(n) / F.lit(100.0)).alias(n) for n in names])


def validate_factors(factors: DataFrame) -> None:
    """Raise when the clean table is empty or repeats a month (one small action)."""
    check = factors.groupBy("month").count().agg(
        F.count(F.lit(1)).alias("months"),
        F.max(F.when(F.col("count") > 1, F.col("month"))).alias("repeated"),
    ).collect()[0]
    if check["repeated"] is not None:
        raise FactorFileError(f"month {check['repeated']} appears on two monthly lines")
    if check["months"] == 0:
        raise FactorFileError("factor file has no monthly rows")


def rejected_lines(lines: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Every line not kept as a monthly row: not_monthly or bad_field."""
    order = order or header_order(lines)
    names = list(FACTOR_NAMES.values())
    not_monthly = lines.filter(~F.col("value").rlike(MONTHLY_LINE)).select(
        "line_no", F.lit("not_monthly").alias("reason"), "value"
    )
    bad = parse_lines(lines, order).filter(F.greatest(*[F.col(n).isNull() for n in names])).select(
        "line_no", F.lit("bad_field").alias("reason"), "value"
    )
    return not_monthly.unionByName(bad)


def head_tail(factors: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest and ``n`` latest months, labelled head and tail."""
    head = factors.orderBy("month").limit(n).withColumn("part", F.lit("head"))
    tail = factors.orderBy(F.col("month").desc()).limit(n).withColumn("part", F.lit("tail"))
    return head.unionByName(tail).select("part", "month", "mkt_rf", "smb", "hml", "rf")
