"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is first taken whole, once for each
complete epoch.  What is left of the target is drawn by Efraimidis-Spirakis
sampling: every document gets an exponential key divided by its quality, the
smallest keys come first, and a running sum of sizes stops at the target.
Keys come from a hash of the document, so a rerun draws the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.sources.sinks import materialize

SYMBOLS = "#*$%&|<>"


def source_targets(sources: DataFrame, budget: float, most: float, weights: list[float]) -> DataFrame:
    """Add ``target`` to a table of (source, source_size): a share of ``budget`` times all sizes.

    Sources in code-point order, null last, weigh ``weights`` in turn.  No
    target exceeds ``most`` times its source's size; the excess goes to the
    others by weight.  With sources sorted by the level at which they fill,
    the common level is the largest of (budget left after filling the sources
    before) / (weight of the others), so no loop is needed.  The table has a
    row for each source, not for each document.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn(
        "_w", F.get(cycle, ((F.row_number().over(named) - 1) % len(weights)).cast("int")))
    full = F.col("source_size") * float(most)
    filling = Window.orderBy(full / F.col("_w"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * float(budget) - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
             / F.sum("_w").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (weighed.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(full, F.col("_level") * F.col("_w"))).drop("_w", "_level"))


def mix_sources(docs: DataFrame, budget: float = 1.5, most: float = 2.0, weights=(3, 1, 2),
                seed: int = 17, buckets: int = 1024) -> DataFrame:
    """How many words a mix takes of every row of (doc_id, source, size, quality).

    Returns doc_id, size, source_size, target, taken, times (copies in the mix)
    and source.  ``quality`` is a positive weight; null counts as 1.  Documents of size 0 are taken
    with 0 words.  After the prefix that fits the rest of a target, the one
    further document that comes nearest to filling it is added if that helps.
    A source may hold most rows: its keys are summed in ``buckets`` ranges,
    and only within a range does a window run over documents.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    key = -F.log(draw) / F.greatest(F.coalesce(F.col("quality"), F.lit(1.0)), F.lit(1e-6))
    rows = docs.select("doc_id", "source", "size", key.alias("_key"))
    rows = materialize(rows.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * buckets).cast("int")))

    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    sources = ranges.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    targets = source_targets(sources, budget, most, list(weights))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = materialize(targets.withColumn("_epochs", epochs)
                          .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    ranges = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select("r.*", "source_size", "target", "_epochs", "_rest")

    inner = Window.partitionBy("source", "_range").orderBy("_key", "doc_id")
    placed = (rows.alias("d").join(ranges.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d._range") == F.col("r._range")))
              .select("d.*", "_before", "source_size", "target", "_epochs", "_rest")
              .withColumn("_upto", F.col("_before") + F.sum("size").over(inner))
              .withColumn("_drawn", F.col("_upto") <= F.col("_rest")))
    placed = materialize(placed.drop("_before", "_range", "_upto"))

    drawn = placed.groupBy("source").agg(
        (F.first("_rest") - F.sum(F.when(F.col("_drawn"), F.col("size")).otherwise(0))).alias("_gap"))
    off = F.abs(F.col("size") - F.col("_gap"))
    last = (placed.filter(~F.col("_drawn")).alias("p").join(drawn.alias("g"), F.col("p.source").eqNullSafe(F.col("g.source")))
            .filter(off < F.col("_gap")).groupBy("p.source")
            .agg(F.min(F.struct(off.alias("off"), F.col("_key"), F.col("doc_id"))).alias("_last"))
            .select("source", "_last.doc_id"))
    return (placed.alias("p").join(last.alias("l"), F.col("p.doc_id") == F.col("l.doc_id"), "left")
            .withColumn("times", (F.col("_epochs") + F.when(F.col("_drawn") | F.col("l.doc_id").isNotNull(), 1).otherwise(0)).cast("long"))
            .select("p.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times", "p.source"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, word count and quality of every document; null text has no words.

    Quality is the share of a text's characters that are not markup or table
    symbols, at least 0.05; an empty text has 1.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    clean = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return docs.select("doc_id", "source", F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
                       F.when(F.length(text) == 0, F.lit(1.0)).otherwise(F.greatest(clean, F.lit(0.05))).alias("quality"))
