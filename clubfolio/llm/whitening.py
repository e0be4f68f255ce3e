"""Whitening of vectors: uncorrelated components of variance 1.

Equal vectors are grouped first.  A group counts as often as it has rows, or
once, in the covariance that the components are fitted to, and is whitened
once; its rows then get the result by a join.  The covariance is a product of
centred matrices that every task computes for its own groups.  Entries are
whole numbers, so sums and means are exact and centring loses no digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubfolio.llm.groups import join_groups
from clubfolio.sources.sinks import materialize

#: Scaled entries must stay below this size; sums of squares then fit 64 bits.
LARGEST = 1 << 26


def scaled_entries(vector: Column, dimensions: int, scale: int, shift: int) -> Column:
    """floor(scale * c) + shift of every entry c, as longs; missing last entries count as 0.

    Null if the vector or an entry is null, not finite or beyond ``LARGEST``.
    """
    limit = float(LARGEST / scale)
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    full = F.concat(vector, F.array_repeat(F.lit(0.0).cast("float"), F.lit(dimensions) - F.size(vector)))
    return F.when(vector.isNotNull() & good, F.transform(full, lambda c: F.floor(c.cast("double") * scale) + shift))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(groups: DataFrame, width: int) -> tuple[int, list[int]]:
    """Sum of the fit weights, and the exact weighted sum of every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = batch["fit"].to_numpy()
            sums = np.append(fit @ _matrix(batch["x"], width), fit.sum())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(sums)], ["i", "value"])

    rows = groups.select("x", "fit").mapInArrow(add, "i long, value long").groupBy("i").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    sums = {r.i: int(r.value) for r in rows.collect()}
    return sums[width], [sums[i] for i in range(width)]


def weighted_products(rows: DataFrame, values: str, width: int, centre: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Sum over rows of fit * v v', where v is ``values`` less its centre, followed by a 1.

    The centre comes in a whole and a fractional part, taken off one after the
    other.  Every task adds up its own product; what reaches the driver has a
    row for each entry of the matrix.
    """
    whole, part = centre or (np.zeros(width), np.zeros(width))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            v = np.column_stack([_matrix(batch[values], width) - whole - part, np.ones(len(batch))])
            total += (v * batch["fit"].to_numpy()[:, None]).T @ v
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    out = np.zeros((width + 1, width + 1))
    for r in rows.select(values, "fit").mapInArrow(multiply, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[r.i, r.j] = out[r.j, r.i] = r.value
    return out


def whiten(vectors: DataFrame, key: str, column: str, components: int = 32, scale: int = 64, shift: int = 1_000_000,
           count_copies: bool = True) -> DataFrame:
    """Whitened components of every vector: the key, component, n, deviation, whitened, explained, identity_error.

    Entries are first scaled to whole numbers x, see ``scaled_entries``; vectors
    that are null or hold null, infinite or NaN entries are left out, and shorter
    ones are filled up with zeros.  With ``count_copies`` the fit counts equal
    vectors as often as they occur, else once.  n is the sum of these weights
    and S the weighted sum of x.  Components are the unit eigenvectors of the
    covariance (divisor n), numbered from 1 by falling eigenvalue.

    deviation is the sum of (n x - S)**2 as a decimal, exact; explained the
    component's share of the total variance; identity_error the largest
    distance of an entry of the whitened vectors' covariance from the identity
    matrix.  Directions without variance are no components, so an empty table
    and equal vectors give no rows.
    """
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if width <= 0:
        return nothing
    x = scaled_entries(F.col(column), width, scale, shift)
    rows = materialize(vectors.select(F.col(key).alias("id"), x.alias("x")).filter(F.col("x").isNotNull()))
    groups = materialize(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
                         .withColumn("fit", F.col("copies") if count_copies else F.lit(1).cast("long")))
    if groups.isEmpty():
        return nothing
    n, sums = _sums(groups, width)
    whole, rest = np.array([s // n for s in sums], np.int64), [s % n for s in sums]
    centre = whole, np.array([r / n for r in rest])
    covariance = weighted_products(groups, "x", width, centre)[:width, :width] / n
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    used = min(components, int((variances > 1e-12 * max(variances[0], 0)).sum()))
    if used == 0:
        return nothing
    project = directions[:, :used] / np.sqrt(variances[:used])
    remainder = np.array(rest, np.int64)

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch["x"], width) - whole
            values = (near - centre[1]) @ project
            offsets = pa.array(np.arange(len(batch) + 1) * used, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["copies"], batch["fit"], pa.array((near * near).sum(axis=1)), pa.array(near @ remainder),
                 pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                ["x", "copies", "fit", "square", "cross", "whitened"])

    done = materialize(groups.mapInArrow(
        whiten_batches, "x array<long>, copies long, fit long, square long, cross long, whitened array<double>"))
    products = weighted_products(done, "whitened", used) / n
    means = products[:used, used]
    error = float(np.abs(products[:used, :used] - np.outer(means, means) - np.eye(used)).max())

    wide = lambda c: c.cast("decimal(38,0)")
    deviation = (wide(F.col("square")) * F.lit(Decimal(n * n)) - wide(F.col("cross")) * F.lit(Decimal(2 * n))
                 + F.lit(Decimal(sum(r * r for r in rest))))
    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in variances[:used]])
    joined = join_groups(rows, done.select("x", "copies", deviation.cast("decimal(38,0)").alias("deviation"), "whitened"), "x", "copies")
    return (joined.select("id", "deviation", F.posexplode(F.arrays_zip(F.col("whitened").alias("w"), explained.alias("e"))).alias("at", "c"))
            .select(F.col("id").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.col("c.w").alias("whitened"), F.col("c.e").alias("explained"), F.lit(error).alias("identity_error")))
