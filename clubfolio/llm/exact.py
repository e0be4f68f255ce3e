"""Exact deduplication of documents that arrive in batches.

A finished batch is a snapshot that no longer changes: its exact buckets say
which document first had each new text, and static binary fuse filters over
the texts' digests are built from them.  The digests of a new batch first pass
the filters of all snapshots.  Only what a filter lets through is looked up in
the exact buckets, and there the texts themselves are compared.  Copies within
the new batch are grouped apart from that.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubfolio.llm.fuse import FuseFilter, build_filter
from clubfolio.llm.groups import join_groups
from clubfolio.llm.prefilter import likely_members
from clubfolio.sources.sinks import materialize

#: Keys of one filter, and digests that are looked up in it at once.
FILTER_KEYS = 1 << 16
FILTER = "shard long, seed long, segment long, segments long, table binary"


def squeezed(text: Column) -> Column:
    """The text without spaces and the characters 0x09 to 0x0D; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), " \t\n\x0b\x0c\r", F.coalesce(text, F.lit("")))


class Snapshot(NamedTuple):
    """A finished batch: its documents, (digest, class_id) of texts new in it, and the filters over these digests."""

    docs: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int


def take_snapshot(docs: DataFrame, buckets: DataFrame) -> Snapshot:
    """Build a snapshot's filters, each over about ``FILTER_KEYS`` digests."""
    digests = buckets.select("digest").distinct()
    shards = max(1, -(-digests.count() // FILTER_KEYS))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        made = build_filter(rows["digest"].to_numpy().view(np.uint64))
        return pa.table({"shard": [key[0].as_py()], "seed": [made.seed], "segment": [made.segment],
                         "segments": [made.segments], "table": [made.table.tobytes()]})

    filters = digests.groupBy(F.pmod("digest", F.lit(shards)).alias("shard")).applyInArrow(build, FILTER)
    return Snapshot(docs, buckets, materialize(filters), shards)


def screen(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests that the snapshot's filters let through: all that it has, and about 1 in 256 others."""
    parts = max(1, -(-digests.count() // (snapshot.shards * FILTER_KEYS)))

    def ask(rows: pa.Table, filters: pa.Table) -> pa.Table:
        if not len(filters):
            return rows.select(["digest"]).slice(0, 0)
        row = filters.to_pylist()[0]
        known = FuseFilter(row["seed"], row["segment"], row["segments"], np.frombuffer(row["table"], np.uint8))
        return rows.select(["digest"]).filter(pa.array(known.contains(rows["digest"].to_numpy().view(np.uint64))))

    asked = digests.select("digest", F.pmod("digest", F.lit(snapshot.shards)).alias("shard"),
                           F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part"))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return asked.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(ask, "digest long")


def group_batch(docs: DataFrame, rows: DataFrame, snapshots: list[Snapshot], digest) -> DataFrame:
    """One row for each different text of a batch: digest, text_sha256, class_id, fresh, copies and best.

    ``rows`` has doc_id, chars, digest and text_sha256 of every document.
    class_id is the document that first had the text, in this batch or in a
    snapshot; ``fresh`` says that no snapshot has it.  best orders the copies:
    most characters first, then the smallest doc_id.
    """
    best = F.min(F.struct((-F.col("chars")).alias("chars"), "doc_id")).alias("best")
    counts = [F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), best]
    alike = materialize(rows.groupBy("digest").agg(F.min("text_sha256").alias("text_sha256"), *counts))
    known = [materialize(screen(alike, s).join(s.buckets, "digest")) for s in snapshots]
    suspects = reduce(DataFrame.unionByName, [k.select("digest") for k in known], alike.filter("copies > 1").select("digest"))

    # A document that is let through by mistake forms a group of its own, so no exact join has to follow.
    texts = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), squeezed(F.col("text")).alias("text"))
    compared = (likely_members(texts.withColumn("digest", digest(F.col("text"))), materialize(suspects), "digest")
                .groupBy("digest", "text").agg(*counts))
    if snapshots:
        stored = [likely_members(s.docs.select("doc_id", "text"), k.select(F.col("class_id").alias("doc_id")), "doc_id")
                  .select(F.col("doc_id").alias("class_id"), squeezed(F.col("text")).alias("text")).join(k, "class_id")
                  for s, k in zip(snapshots, known, strict=True)]
        compared = compared.join(reduce(DataFrame.unionByName, stored), ["digest", "text"], "left")
    else:
        compared = compared.withColumn("class_id", F.lit(None).cast("long"))
    columns = ["digest", "text_sha256", "class_id", "fresh", "copies", "best"]
    compared = materialize(compared.select(
        "digest", F.sha2("text", 256).alias("text_sha256"), F.coalesce("class_id", "first").alias("class_id"),
        F.col("class_id").isNull().alias("fresh"), "copies", "best"))
    single = alike.join(compared.select("digest").distinct(), "digest", "left_anti").withColumn("class_id", F.col("first")).withColumn("fresh", F.lit(True))
    return materialize(compared.select(columns).unionByName(single.select(columns)))


def mark_copies(batches: list[DataFrame], digest_bits: int = 64) -> DataFrame:
    """Which document stays of every group of equal texts in batches of (doc_id, text).

    Texts are equal if they are after all characters 0x20 and 0x09 to 0x0D are
    deleted; null counts as empty, and empty texts equal each other.  Of a
    group, the document with the most characters in its own text stays, then
    the one with the smallest doc_id.  Returns one row per document: doc_id,
    keep_id, group_size, kept and text_sha256 (of the text without white space).
    doc_id must be unique over all batches; other columns are ignored, and
    empty batches add nothing.

    ``digest_bits`` shortens the digests that sort texts into buckets.  It
    changes the work, not the result, as texts in one bucket are compared.
    """
    def digest(text: Column) -> Column:
        return F.shiftright(F.xxhash64(text), 64 - digest_bits) if digest_bits < 64 else F.xxhash64(text)

    snapshots, groups, rows = [], [], []
    for docs in batches:
        text = squeezed(F.col("text"))
        light = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), text.alias("text")).select(
            "doc_id", "chars", digest(F.col("text")).alias("digest"), F.sha2("text", 256).alias("text_sha256"))
        rows.append(materialize(light))
        groups.append(group_batch(docs, rows[-1], snapshots, digest))
        if len(groups) < len(batches):
            snapshots.append(take_snapshot(docs, groups[-1].filter("fresh").select("digest", "class_id")))
    final = reduce(DataFrame.unionByName, groups).groupBy("class_id", "text_sha256").agg(
        F.sum("copies").alias("group_size"), F.min("best")["doc_id"].alias("keep_id"))
    members = reduce(DataFrame.unionByName, [r.select("doc_id", "text_sha256") for r in rows])
    return join_groups(members, materialize(final), "text_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
