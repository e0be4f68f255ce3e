"""Macro series jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubfolio.operators import macro
from clubfolio.sources import tables


def clean_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current numeric value per series and observation date."""
    return macro.clean_series(tables.macro_observations(spark, data_dir))


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations published more than once, with first and latest values."""
    return macro.revisions(tables.macro_observations(spark, data_dir))


def macro_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest and previous value of every series."""
    return macro.latest_values(clean_macro_series(spark, data_dir))


def macro_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end macro values in the factor table's months."""
    from clubfolio.plans.model import factor_file_load

    return macro.monthly_panel(clean_macro_series(spark, data_dir), factor_file_load(spark, data_dir))
