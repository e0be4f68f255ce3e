"""Macro series exports: current vintages, revisions and month-end panels.

Each (series, observation date) may be published in several vintages; the
latest vintage is current.  Values are text, with '.' for missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.functions import month_start, parse_number, strip_space

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def current_observations(obs: DataFrame) -> DataFrame:
    """Latest vintage per (series_id, observation_date), value kept as text."""
    best = F.max(F.struct("vintage_date", "value")).alias("w")
    return obs.groupBy("series_id", "observation_date").agg(best).select(
        "series_id", "observation_date", F.col("w.vintage_date").alias("vintage_date"),
        F.col("w.value").alias("value"),
    )


def clean_series(obs: DataFrame) -> DataFrame:
    """One numeric value per series and date: the current vintage when it is a number.

    An older vintage never fills in for a missing current value.
    """
    cur = current_observations(obs)
    parsed = cur.select(
        "series_id",
        F.when(F.col("observation_date").rlike(_DATE_PATTERN),
               F.try_to_date(F.col("observation_date"), "yyyy-MM-dd")).alias("date"),
        parse_number(strip_space("value")).alias("value"),
        "vintage_date",
    )
    return parsed.filter(F.col("date").isNotNull() & F.col("value").isNotNull())


def revisions(obs: DataFrame) -> DataFrame:
    """Observations published more than once: first and latest vintage and value."""
    first = F.min(F.struct("vintage_date", "value")).alias("first")
    last = F.max(F.struct("vintage_date", "value")).alias("last")
    out = obs.groupBy("series_id", "observation_date").agg(
        F.count(F.lit(1)).alias("vintages"), first, last
    ).filter(F.col("vintages") >= 2)
    fv = strip_space("first.value")
    lv = strip_space("last.value")
    fn = parse_number(fv)
    ln = parse_number(lv)
    same = (
        F.when((fv == F.lit(".")) & (lv == F.lit(".")), F.lit(True))
        .when((fv == F.lit(".")) | (lv == F.lit(".")), F.lit(False))
        .when(fn.isNotNull() & ln.isNotNull(), fn == ln)
        .otherwise(fv == lv)
    )
    return out.select(
        "series_id", "observation_date", F.col("vintages").cast("long").alias("vintages"),
        F.col("first.vintage_date").alias("first_vintage"),
        F.col("last.vintage_date").alias("latest_vintage"),
        F.col("first.value").alias("first_value"),
        F.col("last.value").alias("latest_value"),
        (~same).alias("changed"),
    )


def latest_values(clean: DataFrame) -> DataFrame:
    """Latest and previous value of every series.

    ``row_number`` with a filter of 2 is planned as a per-partition group
    limit before the shuffle, so only two rows per series cross the network.
    """
    w = Window.partitionBy("series_id").orderBy(F.col("date").desc())
    top = clean.select("series_id", "date", "value", F.row_number().over(w).alias("rn")).filter(
        F.col("rn") <= 2
    )
    out = top.groupBy("series_id").agg(
        F.max(F.when(F.col("rn") == 1, F.struct("date", "value"))).alias("latest"),
        F.max(F.when(F.col("rn") == 2, F.struct("date", "value"))).alias("previous"),
    )
    return out.select(
        "series_id",
        F.col("latest.date").alias("latest_date"),
        F.col("latest.value").alias("latest_value"),
        F.col("previous.date").alias("previous_date"),
        F.col("previous.value").alias("previous_value"),
        (F.col("latest.value") - F.col("previous.value")).alias("change"),
    )


def monthly_panel(clean: DataFrame, months: DataFrame) -> DataFrame:
    """Month-end value of every series in each factor month where it has one.

    ``months`` is the factor table's month column, a bounded dimension.
    """
    best = F.max(F.struct("date", "value")).alias("w")
    m = clean.groupBy("series_id", month_start("date").alias("month")).agg(best)
    return m.join(F.broadcast(months.select("month").distinct()), "month").select(
        "series_id", "month", F.col("w.date").alias("date"), F.col("w.value").alias("value")
    )


def monthly_changes(panel: DataFrame) -> DataFrame:
    """(series_id, month, change): each month's value minus the calendar month before's, where both exist."""
    before = panel.select("series_id", F.add_months("month", 1).alias("month"), F.col("value").alias("before"))
    return panel.join(before, ["series_id", "month"]).select(
        "series_id", "month", (F.col("value") - F.col("before")).alias("change"))
