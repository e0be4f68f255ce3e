"""Drop most rows that a semi-join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def likely_members(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """The rows of ``rows`` whose ``key`` may be in ``members``; none that is in it gets lost.

    Keys are hashed to a bitmap of 8 MB, which is broadcast, so rows are dropped
    where they are.  It lets up to an eighth of the other rows through, so an
    exact join has to follow, of what is computed from these rows: Spark would
    run a join of the rows first.  More members than the bitmap can tell apart
    take that join at once, which shuffles the rows but nothing made from them.
    """
    if members.count() > BITS // 8:
        return rows.join(members, key, "left_semi")
    place = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    bitmap = (members.select(place.alias("_place"))
              .groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    bit = F.bitmap_bit_position("_place")
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_place", place).withColumn("_bucket", F.bitmap_bucket_number("_place"))
            .join(F.broadcast(bitmap), "_bucket").filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
            .select(*rows.columns))
