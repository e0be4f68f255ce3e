"""Exact top-k search by inner product: exhaustive, one term at a time.

A vector is a sparse list of (term, weight); a posting list holds the weights
of a term over a block of rows.  For every term of a block of queries, its
weighted posting list is added into dense score arrays, one for each query.
The best k of a block are found by partition selection and merged with the
best so far, so a task keeps k rows for each query and sends only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.sources.sinks import materialize

BLOCK_ROWS = 2048


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of every query against every row of a block, term by term."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for term in range(min(queries.shape[1], rows.shape[1])):
        asking = np.flatnonzero(queries[:, term])
        posting = np.flatnonzero(rows[:, term])
        weights = rows[posting, term]
        if len(posting) == len(rows):
            for q in asking:
                scores[q] += queries[q, term] * weights
        elif len(posting):
            for q in asking:
                scores[q, posting] += queries[q, term] * weights
    return scores


def select_best(scores: np.ndarray, ids: np.ndarray, valid: np.ndarray, k: int):
    """The k best valid columns of each row, ties to the smaller id; ``ids`` ascend along a row."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(valid, scores, lowest)
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
        above, level = scores > least, (scores == least) & valid
        room = k - above.sum(axis=1, keepdims=True)
        taken = above | (level & (np.cumsum(level, axis=1) <= room))
    else:
        taken = valid
    width = min(k, scores.shape[1])
    order = np.argsort(~taken, axis=1, kind="stable")[:, :width]
    at = np.arange(len(scores))[:, None]
    return scores[at, order], np.broadcast_to(ids, scores.shape)[at, order], taken[at, order]


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of integer lists as a matrix; shorter rows end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def top_k(vectors: DataFrame, key: str, weights: str, is_query, k: int = 10, queries_per_pass: int = 4096) -> DataFrame:
    """The k best other rows of every query row: query_id, rank (from 1), the key and score.

    ``weights`` is an array of longs without nulls; rows that are null there
    take no part, and missing positions count as 0.  Queries are sent to the
    tasks in groups of ``queries_per_pass``, which bounds what is broadcast;
    each group is compared with all rows.  Rows with the query's own key are
    left out.  Queries without any other row have no result.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.filter(F.col(weights).isNotNull()).select(F.col(key).alias("id"), F.col(weights).alias("w")))
    numbered = materialize(
        rows.filter(is_query(F.col("id"))).dropDuplicates(["id"])
        .withColumn("_pass", F.pmod(F.xxhash64("id"), F.lit(1 << 20))).select("_pass", "id", "w"))
    total = numbered.count()
    passes = max(1, -(-total * 5 // (queries_per_pass * 4)))
    found = None
    for number in range(passes):
        asked = numbered.filter((F.col("_pass") % passes) == number).select("id", "w").toArrow()
        if len(asked) == 0:
            continue
        query_ids, query_rows = asked["id"].to_numpy(), _matrix(asked["w"])
        shared = spark.sparkContext.broadcast((query_ids, query_rows))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, asking = shared.value
            best = None
            for batch in batches:
                for at in range(0, len(batch), BLOCK_ROWS):
                    block = batch.slice(at, BLOCK_ROWS)
                    block = block.take(pa.array(np.argsort(block["id"].to_numpy(), kind="stable")))
                    ids = block["id"].to_numpy()
                    for q in range(0, len(own), 512):
                        part = slice(q, q + 512)
                        new = select_best(accumulate(asking[part], _matrix(block["w"])), ids[None, :],
                                          ids[None, :] != own[part, None], k)
                        if best is None:
                            best = {}
                        if q in best:
                            both = [np.concatenate(x, axis=1) for x in zip(best[q], new, strict=True)]
                            order = np.argsort(both[1], axis=1, kind="stable")
                            both = [np.take_along_axis(x, order, axis=1) for x in both]
                            scores, kept, valid = select_best(both[0], both[1], both[2], k)
                            new = scores, kept, valid
                        best[q] = new
            for q, (scores, kept, valid) in (best or {}).items():
                who = np.broadcast_to(own[q:q + 512, None], scores.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(who[valid]), pa.array(kept[valid]), pa.array(scores[valid])], ["query_id", "id", "score"])

        part = materialize(rows.mapInArrow(search, "query_id long, id long, score long"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "query_id long, id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def integer_weights(vector, scale: int = 1024):
    """floor(scale * x) of each component as longs; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
