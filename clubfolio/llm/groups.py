"""Join rows back to what was worked out once for each group of equal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, broadcast_groups: int = 1000) -> DataFrame:
    """Inner join on ``key``, where ``groups`` has one row for each key and its number of rows in ``size``.

    Fewer than ``broadcast_groups`` groups can hold more than that part of all
    rows.  Only these are broadcast, so their rows stay where they are and no
    task gets a whole large group; the rest is joined by a shuffle.  ``rows`` is
    read twice.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    large = F.col(size) * broadcast_groups > total
    many, few = groups.filter(large), groups.filter(~large)
    rest = rows.join(F.broadcast(many.select(key)), key, "left_anti").join(few, key)
    return rows.join(F.broadcast(many), key).unionByName(rest)
