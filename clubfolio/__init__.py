"""Portfolio analytics for an investment club, as Spark DataFrame jobs.

The library cleans holdings-sheet exports into validated position snapshots,
cleans a vendor price feed into one current bar per ticker and day, values
holdings and weights, turns prices into monthly portfolio returns and fits
three-factor regressions for every portfolio in one job.

Layout:

* ``functions`` - column expressions (text cleaning, number parsing, dates,
  distribution functions).
* ``sources`` - declared-schema readers and writers (Parquet tables, sheet CSV
  exports, factor text lines, position and holdings CSV hand-offs).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans`` - the named jobs, each a function of ``(spark, data_dir, ...)``.
* ``streaming`` - Structured Streaming versions of the sync and price jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]


def _ship_helpers_by_value() -> None:
    """Send the package's Python helpers (pandas UDF bodies) to executors by value.

    Executors then need no installed copy of the package, as with a job
    submitted from a notebook or a zip that is not on the workers' path.
    """
    try:
        import sys

        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_helpers_by_value()
