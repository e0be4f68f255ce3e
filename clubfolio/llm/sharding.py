"""Sharding: groups of rows that must stay together, dealt to shards of near equal size.

Longest-processing-time scheduling: units sorted by size, each given to the
least loaded shard through a heap.  A group larger than a small share of a
shard is a unit of its own; there can only be ``shards * units_per_shard`` of
those.  The many smaller groups are first bundled by hash into as many units,
so the schedule that reaches the driver has a fixed bound whatever the number
of rows and groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.llm.ranks import rank_within
from clubfolio.sources.sinks import materialize


def schedule(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """Shard of each unit: largest unit first, to the least loaded shard; ties by name and shard number."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for unit in sorted(sizes, key=lambda u: (-sizes[u], u)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + sizes[unit], shard))
        out[unit] = shard
    return out


def shard_groups(rows: DataFrame, key: str, group: str, size: str, shards: int,
                 units_per_shard: int = 512, parts: int = 64) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in its shard) to rows of (key, group, size).

    Rows with an equal ``group`` (a string, not null) share a shard; shards
    come out near equal in total size unless one group is larger than a
    shard.  ``key`` identifies a row.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    groups = materialize(rows.groupBy(group).agg(F.sum(size).alias("_size")))
    total = groups.agg(F.sum("_size")).first()[0] or 0
    bundles = shards * units_per_shard
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64(group), F.lit(bundles)).cast("string"))
    large = F.col("_size") * bundles > total
    units = (groups.groupBy(F.when(large, F.concat(F.lit("group "), F.col(group))).otherwise(bundle).alias("unit"))
             .agg(F.sum("_size").alias("size")))
    plan = schedule({r.unit: r.size for r in units.collect()}, shards)
    table = F.broadcast(spark.createDataFrame(list(plan.items()), "_unit string, _shard int"))
    single = table.filter(F.col("_unit").startswith("group ")).withColumnRenamed("_shard", "_single")
    placed = (rows.withColumn("_own", F.concat(F.lit("group "), F.col(group))).withColumn("_bundle", bundle)
              .join(F.broadcast(single), F.col("_own") == F.col("_unit"), "left").drop("_unit")
              .join(table, F.col("_bundle") == F.col("_unit"), "left")
              .withColumn("shard", F.coalesce("_single", "_shard"))
              .select(*rows.columns, "shard"))
    return rank_within(placed, ["shard"], [key], parts, "slot")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into a shard; equal texts stay together and null counts as the empty text.

    Returns doc_id, size (UTF-8 bytes and 8 more), text_crc32, shard and slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    light = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("_text")))
    return shard_groups(light, "doc_id", "_text", "size", shards).drop("_text")
