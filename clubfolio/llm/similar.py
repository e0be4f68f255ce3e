"""Join of documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

A chosen-path join.  Each text is reduced to MinHash values, which two texts
share as often as they share shingles.  A run puts texts into buckets by one
sampled value and splits buckets that are still large by a second one; small
buckets are compared by brute force.  Runs are repeated until a pair at the
threshold is missed with a chance below ``1 - recall``.  Pairs that look alike
by their MinHash values are then checked on their exact shingle sets.

Equal texts take part once, with the number of their copies.  A pair that
meets in several runs counts in the first.  Buckets that stay large, such as
thousands of near copies, are compared in pairs of blocks, so no task holds more
than two blocks.  Splitting them further would part pairs at the threshold more
often than the number of runs allows for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.llm.components import smallest_members
from clubfolio.llm.prefilter import likely_members
from clubfolio.llm.textbytes import Texts, text_slices, whole_groups, whole_windows, window_hashes, words_of
from clubfolio.sources.sinks import materialize

SHINGLE_WORDS = 5
VALUES = 64
#: A run's buckets share at most so many values; the number of runs follows from it.
LEVELS = 2
SPLIT_ABOVE = 8192
BLOCK = 2048
#: Text whose shingles are hashed together; every byte needs many times its size.
SIGNED_BYTES = 1 << 18
#: Pairs looked at together; two blocks of near copies have over eight million.
PAIRS = 1 << 18
#: How far below the threshold a pair's share of equal MinHash values may lie: five standard deviations.
SLACK = 5 * math.sqrt(0.8 * 0.2 / VALUES)

_seeds = np.random.default_rng(5).integers(1, 2**63, (2, VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text after text, and each text's first; shorter texts are one shingle."""
    words = words_of(texts)
    n_words = np.diff(words.offsets)
    hashes, owners = [], []
    for size in range(1, SHINGLE_WORDS + 1):
        found = window_hashes(words.hashes, size)
        if size == SHINGLE_WORDS:
            at = np.flatnonzero(whole_windows(words.offsets, size))
        else:
            at = words.offsets[:-1][n_words == size]
        hashes.append(found[at])
        owners.append(np.searchsorted(words.offsets, at, "right") - 1)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(hashes)[order], np.searchsorted(owner[order], np.arange(texts.n + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"], SIGNED_BYTES):
            hashes, offsets = shingles(texts)
            filled = np.flatnonzero(np.diff(offsets))
            out = np.empty((len(filled), VALUES), np.int32)
            if len(filled):
                for i, (times, plus) in enumerate(_seeds.T):
                    out[:, i] = (np.minimum.reduceat(hashes * times + plus, offsets[filled]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(texts.first, texts.n).take(pa.array(filled)),
                 batch["print"].slice(texts.first, texts.n).take(pa.array(filled)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * VALUES, pa.int32()), pa.array(out.ravel()))],
                ["doc_id", "print", "values"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"]):
            hashes, offsets = shingles(texts)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch["rep"].slice(texts.first, texts.n), pa.array(sets, pa.binary())], ["rep", "set"])


def _lists(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _new_pairs(leaves: np.ndarray, run: np.ndarray, side: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows a and b of a bucket are compared here, not in an earlier run or another pair of blocks."""
    met = (leaves[a] == leaves[b]) & (leaves[a] != 0) & (np.arange(leaves.shape[1]) < run[a][:, None])
    return ~met.any(axis=1) & (side[a] != side[b])


def _promising(least: float):
    """A task that keeps the rows of each bucket with a new partner of at least this share of equal values."""
    columns = ["bucket", "run", "side", "rep", "copies", "leaves"]

    def keep_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket, run, side = (table[c].to_numpy() for c in ("bucket", "run", "side"))
            values, leaves = _lists(table["values"], len(table)), _lists(table["leaves"], len(table))
            keep = np.zeros(len(table), bool)
            for shift in range(1, len(table)):
                near = np.flatnonzero(bucket[shift:] == bucket[:-shift])
                if not len(near):
                    break
                for at in range(0, len(near), 8192):
                    a = near[at:at + 8192]
                    a = a[(values[a] == values[a + shift]).mean(axis=1) >= least]
                    a = a[_new_pairs(leaves, run, side, a, a + shift)]
                    keep[a] = keep[a + shift] = True
            yield from table.select(columns).filter(pa.array(keep)).to_batches()

    return keep_rows


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets, by products of incidence matrices."""
    members, counts = np.unique(np.concatenate(sets), return_counts=True)
    members = members[counts > 1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = np.searchsorted(members, np.concatenate(sets))
    found = np.append(members, 0)[place] == np.concatenate(sets) if len(members) else np.zeros(len(owner), bool)
    owner, place = owner[found & (place < len(members))], place[found & (place < len(members))]
    width = max(1, (4 << 20) // len(sets))
    for at in range(0, len(members), width):
        part = (place >= at) & (place < at + width)
        incidence = np.zeros((len(sets), min(width, len(members) - at)), np.float32)
        incidence[owner[part], place[part] - at] = 1
        out += incidence @ incidence.T
    return out


def _linked(threshold: float):
    """A task that counts the partners of each row of a bucket on exact sets, and names its smallest connected row."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket = table["bucket"].to_numpy()
            run, side, rep, copies = (table[c].to_numpy() for c in ("run", "side", "rep", "copies"))
            leaves, packed = _lists(table["leaves"], len(table)), table["set"].combine_chunks()
            edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
            reps, links, roots = [], [], []
            for start, end in zip(edges, edges[1:], strict=False):
                if end - start < 2:
                    continue
                sets = [np.frombuffer(packed[int(i)].as_buffer(), np.uint64) for i in range(start, end)]
                sizes = np.array([len(s) for s in sets])
                common = overlaps(sets)
                a, b = np.nonzero(np.triu(common >= threshold * (sizes[:, None] + sizes - common) - 1e-3, 1))
                new = [_new_pairs(leaves, run, side, a[i:i + PAIRS] + start, b[i:i + PAIRS] + start) for i in range(0, len(a), PAIRS)]
                new = np.concatenate([np.zeros(0, bool), *new])
                a, b = a[new], b[new]
                own = copies[start:end]
                count = np.bincount(a, own[b], end - start) + np.bincount(b, own[a], end - start)
                root, before = rep[start:end].copy(), None
                while before is None or (before != root).any():
                    before = root.copy()
                    np.minimum.at(root, a, before[b])
                    np.minimum.at(root, b, before[a])
                tied = count > 0
                reps.append(rep[start:end][tied])
                links.append(count[tied].astype(np.int64))
                roots.append(root[tied])
            if reps:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (reps, links, roots)], ["rep", "links", "root"])

    return link


def _leaves(texts: DataFrame, runs: int) -> DataFrame:
    """(run, rep, leaf, size) for every text that shares its final bucket with another."""
    order = np.random.default_rng(8).permuted(np.tile(np.arange(VALUES), (runs, 1)), axis=1)[:, :LEVELS]
    paths = [F.array(*[F.xxhash64(F.lit(run), *[F.get("values", F.lit(int(i))) for i in order[run][:level + 1]])
                       for level in range(LEVELS)]) for run in range(runs)]
    open_ = texts.select("rep", F.posexplode(F.array(*paths)).alias("run", "path"))
    done = None
    for level in range(LEVELS):
        keyed = open_.withColumn("leaf", F.get("path", F.lit(level)))
        sizes = keyed.groupBy("run", "leaf").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        met = materialize(keyed.join(sizes, ["run", "leaf"]))
        small = met.filter(F.col("size") <= SPLIT_ABOVE) if level < LEVELS - 1 else met
        small = small.select("run", "rep", "leaf", "size")
        done = small if done is None else done.unionByName(small)
        open_ = met.filter(F.col("size") > SPLIT_ABOVE).select("rep", "run", "path")
        if level == LEVELS - 1 or open_.isEmpty():
            return done
    return done


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Class and number of links of every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of ``threshold`` or more; words are runs of characters
    other than space and 0x09-0x0D, and a text of fewer words is one shingle.
    Returns doc_id, class_id (the smallest doc_id it is linked to, directly or
    through others) and n_links (documents it is linked to directly, copies
    included).  Texts that are null or have no word are linked to none.  Pairs
    at the threshold are found with a chance of at least ``recall``.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**LEVELS)) + 1
    printed = docs.select("doc_id", "text", F.unhex(F.md5(F.col("text").cast("binary"))).alias("print"))
    signed = materialize(printed.filter(F.col("text").isNotNull())
                         .mapInArrow(_signatures, "doc_id long, print binary, values array<int>"))
    texts = materialize(signed.groupBy("print").agg(
        F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("values").alias("values")))

    leaves = materialize(_leaves(texts, runs))
    own = leaves.groupBy("rep").agg(F.array(*[
        F.coalesce(F.max(F.when(F.col("run") == run, F.col("leaf"))), F.lit(0)) for run in range(runs)]).alias("leaves"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("rep", F.lit(3)), F.col("blocks")).cast("int")
    dealt = (leaves.withColumn("blocks", blocks).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("run", "rep", F.when(F.col("block") == F.col("other"), F.col("rep")).otherwise(F.col("block").cast("long")).alias("side"),
                     F.xxhash64("run", "leaf", F.least("block", "other"), F.greatest("block", "other")).alias("bucket")))
    rows = dealt.join(own, "rep").join(texts.select("rep", "copies", "values"), "rep")
    kept = materialize(rows.select("bucket", F.col("run").cast("long").alias("run"), "side", "rep", "copies", "leaves", "values")
                       .repartition("bucket").sortWithinPartitions("bucket")
                       .mapInArrow(_promising(threshold - SLACK),
                                   "bucket long, run long, side long, rep long, copies long, leaves array<long>"))

    wanted = kept.select("rep").distinct()
    sets = (likely_members(docs.select(F.col("doc_id").alias("rep"), "text"), wanted, "rep")
            .mapInArrow(_shingle_sets, "rep long, set binary"))
    linked = materialize(kept.join(sets, "rep").repartition("bucket").sortWithinPartitions("bucket")
                         .select(*kept.columns, "set")
                         .mapInArrow(_linked(threshold), "rep long, links long, root long"))

    roots = smallest_members(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (texts.select("print", "rep", "copies").join(links, "rep", "left")
               .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
               .select("print", F.coalesce("root", "rep").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = signed.select("doc_id", "print").join(classes, "print").select("doc_id", "class_id", "n_links")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that come first in their class, with all their columns."""
    firsts = similar_documents(docs).filter(F.col("doc_id") == F.col("class_id")).select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")
