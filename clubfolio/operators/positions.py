"""Holdings-sheet cleaning, validation and snapshot selection.

Each export of a portfolio's holdings tab is one run of the sync job.  Rows
are cleaned in one narrow stage; the pass/fail status of every export comes
from a two-level aggregate (per export and ticker, then per export), which
combines map-side and never gathers an export's rows into one task.  Status
is joined back by ``export_id``; the status table has one row per export, so
adaptive execution broadcasts it when it is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.functions import (
    as_date,
    clean_ticker,
    is_blank,
    is_junk_shares,
    parse_shares,
    strip_space,
    utc_date,
)


# Sheet header of each canonical column; name and sector are optional.
DEFAULT_MAPPING = {"ticker": "TICKER", "shares": "SHARES", "name": "STOCK", "sector": "SECTOR"}


class SheetMappingError(ValueError):
    """The column mapping lacks ticker or shares, or names a column the sheet lacks."""


def check_mapping(columns, mapping: dict[str, str]) -> None:
    """Raise unless ticker and shares are mapped and every mapped column exists.

    Names are compared case-sensitively, as the sheet's header is typed.
    """
    missing = [k for k in ("ticker", "shares") if k not in mapping]
    if missing:
        raise SheetMappingError(f"mapping lacks {missing}")
    absent = [mapping[k] for k in ("ticker", "shares", "name", "sector") if k in mapping
              and mapping[k] not in columns]
    if absent:
        raise SheetMappingError(f"sheet lacks mapped column(s) {absent}; it has {list(columns)}")


def clean_sheet_rows(sheets: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Every sheet row with its cleaned ticker and parsed shares.

    ``mapping`` names the sheet column behind each canonical column.
    Columns: export_id, portfolio_id, exported_at, as_of, sheet_row, ticker
    ('' when blank), shares (null when empty or junk), junk, raw_shares, name,
    sector.
    """
    mapping = mapping or DEFAULT_MAPPING
    check_mapping(sheets.columns, mapping)
    ticker, shares = F.col(mapping["ticker"]), F.col(mapping["shares"])
    optional = {k: (F.col(mapping[k]) if k in mapping else F.lit(None).cast("string")) for k in ("name", "sector")}
    return sheets.select(
        "export_id",
        "portfolio_id",
        "exported_at",
        utc_date("exported_at").alias("as_of"),
        "sheet_row",
        clean_ticker(ticker).alias("ticker"),
        parse_shares(shares).alias("shares"),
        is_junk_shares(shares).alias("junk"),
        shares.alias("raw_shares"),
        optional["name"].alias("name"),
        optional["sector"].alias("sector"),
    )


def export_status(rows: DataFrame) -> DataFrame:
    """One row per export with the outcome of every position rule.

    An export passes when no row (blank-ticker rows included) has junk shares,
    some row has a non-empty ticker, no cleaned ticker repeats and no
    non-blank row has negative shares.
    """
    nonblank = F.col("ticker") != F.lit("")
    per_ticker = rows.groupBy("export_id", "portfolio_id", "exported_at", "as_of", "ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("junk").cast("int")).alias("junk_rows"),
        F.count(F.when(nonblank & (F.col("shares") < 0), F.lit(1))).alias("negative_rows"),
    )
    status = per_ticker.groupBy("export_id", "portfolio_id", "exported_at", "as_of").agg(
        F.sum("junk_rows").alias("junk_rows"),
        F.coalesce(F.sum(F.when(nonblank, F.col("n"))), F.lit(0)).alias("nonblank_rows"),
        F.coalesce(F.max(F.when(nonblank, F.col("n"))), F.lit(0)).alias("max_ticker_rows"),
        F.sum("negative_rows").alias("negative_rows"),
    )
    return status.withColumn(
        "passed",
        (F.col("junk_rows") == 0)
        & (F.col("nonblank_rows") > 0)
        & (F.col("max_ticker_rows") <= 1)
        & (F.col("negative_rows") == 0),
    )


def canonical_positions(rows: DataFrame, status: DataFrame) -> DataFrame:
    """Canonical position rows of every export whose shares all parse.

    Rows with an empty cleaned ticker are dropped; repeated tickers and
    negative or zero shares are kept (validation reports them).
    """
    parsed = status.filter(F.col("junk_rows") == 0).select("export_id")
    return (
        rows.filter(F.col("ticker") != F.lit(""))
        .join(parsed, "export_id", "left_semi")
        .select("export_id", "sheet_row", "portfolio_id", "as_of", "ticker", "shares", "name", "sector")
    )


def position_violations(rows: DataFrame, status: DataFrame) -> DataFrame:
    """Every rule each export breaks.

    Rules: junk_shares (per row, blank tickers included), negative_shares (per
    non-blank row), duplicate_ticker (once per repeated ticker, detail = row
    count) and empty_sheet (once per export without a non-empty ticker).
    """
    base = ["export_id", "portfolio_id", "as_of"]
    named = F.col("ticker") != F.lit("")
    # Junk shares have no number, so a row breaks one of the two rules at most.
    row_rule = F.when(F.col("junk"), "junk_shares").when(named & (F.col("shares") < 0), "negative_shares")
    by_row = rows.select(
        *base, row_rule.alias("rule"), "sheet_row",
        F.when(named, F.col("ticker")).alias("ticker"), F.col("raw_shares").alias("detail"),
    ).filter(F.col("rule").isNotNull())
    duplicate = (
        rows.filter(F.col("ticker") != F.lit(""))
        .groupBy(*base, "ticker")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            *base, F.lit("duplicate_ticker").alias("rule"), F.lit(None).cast("int").alias("sheet_row"),
            "ticker", F.col("n").cast("string").alias("detail"),
        )
    )
    empty = status.filter(F.col("nonblank_rows") == 0).select(
        *base, F.lit("empty_sheet").alias("rule"), F.lit(None).cast("int").alias("sheet_row"),
        F.lit(None).cast("string").alias("ticker"), F.lit(None).cast("string").alias("detail"),
    )
    return by_row.unionByName(duplicate).unionByName(empty)


def daily_winners(status: DataFrame) -> DataFrame:
    """The export that counts for each portfolio and day: the latest passing one.

    Latest means greatest exported_at, then greatest export_id.  A partial
    ``max`` over a struct picks it without sorting any day's exports.
    """
    return (
        status.filter(F.col("passed"))
        .groupBy("portfolio_id", "as_of")
        .agg(F.max(F.struct("exported_at", "export_id")).alias("w"))
        .select("portfolio_id", "as_of", F.col("w.exported_at").alias("exported_at"),
                F.col("w.export_id").alias("export_id"))
    )


def snapshots(rows: DataFrame, status: DataFrame) -> DataFrame:
    """Daily position snapshots: the non-blank rows of each day's winning export.

    Columns: portfolio_id, as_of, ticker, shares, name, sector, export_id,
    exported_at.
    """
    winners = daily_winners(status).select("export_id")
    return (
        rows.filter(F.col("ticker") != F.lit(""))
        .join(winners, "export_id", "left_semi")
        .select("portfolio_id", "as_of", "ticker", "shares", "name", "sector", "export_id", "exported_at")
    )


def latest_winners(status: DataFrame, as_of) -> DataFrame:
    """Per portfolio, its newest passing export dated on or before ``as_of``."""
    return (
        status.filter(F.col("passed") & (F.col("as_of") <= F.lit(as_date(as_of))))
        .groupBy("portfolio_id")
        .agg(F.max(F.struct("exported_at", "export_id", "as_of")).alias("w"))
        .select("portfolio_id", F.col("w.export_id").alias("export_id"),
                F.col("w.as_of").alias("snapshot_date"))
    )


def latest_positions(rows: DataFrame, status: DataFrame, as_of) -> DataFrame:
    """Current positions: the non-blank rows of each portfolio's newest passing export.

    Columns: portfolio_id, snapshot_date, ticker, shares, name, sector.
    """
    winners = latest_winners(status, as_of)
    return (
        rows.filter(F.col("ticker") != F.lit(""))
        .join(winners.drop("portfolio_id"), "export_id")
        .select("portfolio_id", "snapshot_date", "ticker", "shares", "name", "sector")
    )


def position_changes(snaps: DataFrame) -> DataFrame:
    """Trades implied by consecutive snapshots of each portfolio.

    Each snapshot is compared with the portfolio's previous snapshot date by
    a full outer join on (portfolio, later date, ticker).  The window that
    numbers snapshot dates holds one row per portfolio and day, so it is
    bounded by the calendar rather than by the data volume.
    """
    dates = snaps.select("portfolio_id", "as_of").distinct()
    w = Window.partitionBy("portfolio_id").orderBy("as_of")
    dates = dates.select(
        "portfolio_id", "as_of",
        F.lag("as_of").over(w).alias("previous_as_of"),
        F.lead("as_of").over(w).alias("next_as_of"),
    )
    cur = (
        snaps.select("portfolio_id", "as_of", "ticker", F.col("shares").alias("new_shares"))
        .join(dates.select("portfolio_id", "as_of", "previous_as_of"), ["portfolio_id", "as_of"])
        .filter(F.col("previous_as_of").isNotNull())
    )
    prev = (
        snaps.select("portfolio_id", F.col("as_of").alias("prev_date"), "ticker",
                     F.col("shares").alias("old_shares"))
        .join(dates.select("portfolio_id", F.col("as_of").alias("prev_date"), "next_as_of"),
              ["portfolio_id", "prev_date"])
        .filter(F.col("next_as_of").isNotNull())
        .withColumnRenamed("next_as_of", "as_of")
    )
    joined = cur.join(prev, ["portfolio_id", "as_of", "ticker"], "full_outer")
    change = (
        F.when(F.col("previous_as_of").isNull(), F.lit("removed"))
        .when(F.col("prev_date").isNull(), F.lit("added"))
        .when(~F.col("old_shares").eqNullSafe(F.col("new_shares")), F.lit("changed"))
    )
    return (
        joined.select(
            "portfolio_id", "as_of",
            F.coalesce("previous_as_of", "prev_date").alias("previous_as_of"),
            "ticker", change.alias("change"), "old_shares", "new_shares",
        )
        .filter(F.col("change").isNotNull())
    )


def sheet_quality(sheets: DataFrame) -> DataFrame:
    """Per-export data-quality counts of the raw sheet cells."""
    blank = is_blank("TICKER")
    stripped = strip_space("TICKER")
    cleaned = F.upper(stripped)
    shares = parse_shares("SHARES")
    per_ticker = sheets.select(
        "export_id", "portfolio_id",
        blank.alias("blank"),
        F.when(~blank, cleaned).alias("ticker"),
        (~blank & (stripped != F.col("TICKER"))).alias("padded"),
        (~blank & F.col("TICKER").rlike(r"\p{Ll}")).alias("lower"),
        is_blank("SHARES").alias("empty_shares"),
        is_junk_shares("SHARES").alias("junk"),
        (~blank & (shares < 0)).alias("negative"),
    ).groupBy("export_id", "portfolio_id", "ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("blank").cast("long")).alias("blank_rows"),
        F.sum(F.col("padded").cast("long")).alias("padded_tickers"),
        F.sum(F.col("lower").cast("long")).alias("lower_case_tickers"),
        F.sum(F.col("empty_shares").cast("long")).alias("empty_shares"),
        F.sum(F.col("junk").cast("long")).alias("junk_shares"),
        F.sum(F.col("negative").cast("long")).alias("negative"),
    )
    nb = F.col("ticker").isNotNull()
    out = per_ticker.groupBy("export_id", "portfolio_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("blank_rows").alias("blank_rows"),
        F.sum("padded_tickers").alias("padded_tickers"),
        F.sum("lower_case_tickers").alias("lower_case_tickers"),
        F.sum("empty_shares").alias("empty_shares"),
        F.sum("junk_shares").alias("junk_shares"),
        (F.coalesce(F.sum(F.when(nb, F.col("rows"))), F.lit(0))
         - F.count(F.when(nb, F.lit(1)))).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(nb, F.col("rows"))), F.lit(0)).alias("_nonblank"),
        F.sum("negative").alias("_negative"),
    )
    return out.select(
        "export_id", "portfolio_id", "rows", "blank_rows", "padded_tickers",
        "lower_case_tickers", "empty_shares", "junk_shares", "duplicate_rows",
        ((F.col("junk_shares") == 0) & (F.col("_nonblank") > 0) & (F.col("duplicate_rows") == 0)
         & (F.col("_negative") == 0)).alias("passed"),
    )


def first_violations(violations: DataFrame, status: DataFrame) -> DataFrame:
    """Of each failing export, the violations of the first rule it breaks.

    The order is junk_shares, empty_sheet, duplicate_ticker, negative_shares.
    """
    first = (F.when(F.col("junk_rows") > 0, "junk_shares").when(F.col("nonblank_rows") == 0, "empty_sheet")
             .when(F.col("max_ticker_rows") > 1, "duplicate_ticker").when(F.col("negative_rows") > 0, "negative_shares"))
    return violations.join(status.filter(~F.col("passed")).select("export_id", first.alias("rule")), ["export_id", "rule"], "left_semi")


def security_master(snaps: DataFrame) -> DataFrame:
    """One name and sector per ticker: what most snapshot rows call it, ties to the smallest text.

    Names are compared without surrounding spaces, sectors also in upper case;
    null and empty cells do not vote.  Votes are counted for each spelling
    first, so a ticker that everyone holds reaches a task as its few spellings.
    """
    values = {"name": strip_space("name"), "sector": F.upper(strip_space("sector")),
              "portfolio": F.col("portfolio_id").cast("string")}
    votes = snaps.select("ticker", F.explode(F.create_map(*[x for k, v in values.items() for x in (F.lit(k), v)]))
                         .alias("kind", "value")).filter(F.col("value") != F.lit(""))
    counted = votes.groupBy("ticker", "kind", "value").agg(F.count(F.lit(1)).alias("n"))

    def of(kind):
        return F.when(F.col("kind") == F.lit(kind), F.struct(-F.col("n"), "value"))

    return counted.groupBy("ticker").agg(
        F.min(of("name"))["value"].alias("name"), F.min(of("sector"))["value"].alias("sector"),
        F.count(of("name")).alias("name_variants"), F.count(of("sector")).alias("sector_variants"),
        F.count(of("portfolio")).alias("portfolios"))
