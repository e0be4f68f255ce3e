"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes are numbers below this.
PLACES = 1 << 40


def fold(key: str, folds: int) -> Column:
    """Fold of a row, from 0: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """(text, label) of up to ``rows_per_label`` documents of every label value that occurs.

    ``labels`` has doc_id and ``label``, with few values.  Rows are picked by
    a hash of doc_id, so a rerun picks the same.  Counts of the labels tell below
    which hash enough of their rows lie, and only these are ordered, so a label
    that most rows have sends no more of them to one task than a rare one.
    Only ids take part in the pick; texts are read for the picked rows alone.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    known = labels.filter(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"), place.alias("_place"))
    counts = known.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    # Twice the sample and 100 rows are expected below the limit, so the sample is as good as always there.
    enough = F.col("_place") * F.col("_n").cast("double") <= F.lit((2.0 * rows_per_label + 100) * PLACES)
    ordered = Window.partitionBy("label").orderBy("_place", "doc_id")
    picked = (known.join(F.broadcast(counts), "label").filter(enough)
              .withColumn("_row", F.row_number().over(ordered)).filter(F.col("_row") <= rows_per_label).select("doc_id", "label"))
    return docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int) -> list[tuple[str, object]]:
    """``labelled_rows`` as (text, label) on the driver, for labels with two or three values."""
    return [(r.text, r.label) for r in labelled_rows(docs, labels, label, rows_per_label).collect()]
