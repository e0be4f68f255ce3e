"""Tracked-ticker universe lists: cleaning, rule violations and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubfolio.functions import VALID_ROLES, clean_role, clean_ticker


def _cleaned(entries: DataFrame) -> DataFrame:
    return entries.select(
        "portfolio_id",
        clean_ticker("ticker").alias("ticker"),
        clean_role("role").alias("clean_role"),
        F.col("role").alias("raw_role"),
        "added_on",
    )


def clean_universe(entries: DataFrame) -> DataFrame:
    """One row per (portfolio, ticker, valid role); added_on is the earliest given."""
    c = _cleaned(entries)
    return (
        c.filter((F.col("ticker") != F.lit("")) & F.col("clean_role").isin(*VALID_ROLES))
        .groupBy("portfolio_id", "ticker", F.col("clean_role").alias("role"))
        .agg(F.min("added_on").alias("added_on"))
    )


def universe_violations(entries: DataFrame) -> DataFrame:
    """Blank tickers, unknown roles and tickers listed under conflicting roles."""
    c = _cleaned(entries)
    valid = F.coalesce(F.col("clean_role").isin(*VALID_ROLES), F.lit(False))
    blank = (
        c.filter(F.col("ticker") == F.lit(""))
        .groupBy("portfolio_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("portfolio_id", F.lit("blank_ticker").alias("rule"),
                F.lit(None).cast("string").alias("ticker"),
                F.lit(None).cast("string").alias("detail"), "rows")
    )
    unknown = (
        c.filter((F.col("ticker") != F.lit("")) & ~valid)
        .groupBy("portfolio_id", "ticker", "raw_role")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("portfolio_id", F.lit("unknown_role").alias("rule"), "ticker",
                F.col("raw_role").alias("detail"), "rows")
    )
    conflicting = (
        c.filter((F.col("ticker") != F.lit("")) & valid)
        .groupBy("portfolio_id", "ticker")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.array_sort(F.collect_set("clean_role")).alias("roles"))
        .filter(F.size("roles") >= 2)
        .select("portfolio_id", F.lit("conflicting_roles").alias("rule"), "ticker",
                F.array_join("roles", ",").alias("detail"), "rows")
    )
    return blank.unionByName(unknown).unionByName(conflicting)


def _with_one_left_out(ticker: Column) -> Column:
    """The text itself, and every text that is left when one of its characters goes."""
    gone = F.transform(F.sequence(F.lit(1), F.length(ticker)),
                       lambda i: F.concat(F.substring(ticker, F.lit(1), i - 1), F.substring(ticker, i + 1, F.length(ticker))))
    return F.array_distinct(F.concat(F.array(ticker), gone))


def _neighbours_swapped(a: Column, b: Column) -> Column:
    """Whether ``b`` is ``a`` with two neighbouring characters swapped, for texts of equal length."""
    places = F.when(F.length(a) > 1, F.sequence(F.lit(1), F.length(a) - 1)).otherwise(F.array().cast("array<int>"))
    return F.exists(places, lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))))


def one_slip_away(typed: DataFrame, known: DataFrame) -> DataFrame:
    """(ticker, suggestion): known tickers one slip away from each typed one that isn't known.

    A slip is a character replaced, added or left out, or two neighbours
    swapped.  Texts one slip apart agree after one character is left out of one
    or both, so they meet in a join on these shorter texts; what meets there by
    chance is then compared.
    """
    known = known.select(F.col("ticker").alias("suggestion")).distinct()
    unknown = typed.select("ticker").distinct().join(known, F.col("ticker") == F.col("suggestion"), "left_anti")
    longest = known.agg(F.coalesce(F.max(F.length("suggestion")), F.lit(0))).first()[0]
    unknown = unknown.filter(F.length("ticker") <= longest + 1)  # longer ones are more than a slip away
    a = unknown.select("ticker", F.explode(_with_one_left_out(F.col("ticker"))).alias("shorter"))
    b = known.select("suggestion", F.explode(_with_one_left_out(F.col("suggestion"))).alias("shorter"))
    pairs = a.join(b, "shorter").select("ticker", "suggestion").distinct()
    swapped = (F.length("ticker") == F.length("suggestion")) & _neighbours_swapped(F.col("ticker"), F.col("suggestion"))
    return pairs.filter((F.levenshtein("ticker", "suggestion") == 1) | swapped)


def reconcile(held: DataFrame, tracked: DataFrame) -> DataFrame:
    """Tickers held but not tracked as HOLDING, and tracked as HOLDING but not held."""
    h = held.select("portfolio_id", "ticker").distinct().withColumn("h", F.lit(True))
    t = (
        tracked.filter(F.col("role") == F.lit("HOLDING"))
        .select("portfolio_id", "ticker").distinct().withColumn("t", F.lit(True))
    )
    j = h.join(t, ["portfolio_id", "ticker"], "full_outer")
    return j.filter(F.col("h").isNull() | F.col("t").isNull()).select(
        "portfolio_id", "ticker",
        F.when(F.col("t").isNull(), F.lit("held_not_tracked")).otherwise(F.lit("tracked_not_held")).alias("status"),
    )
