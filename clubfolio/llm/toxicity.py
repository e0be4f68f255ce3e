"""Toxicity scores from a linear classifier on character n-grams.

A feature says whether an n-gram (of lower-cased bytes, hashed) occurs in the
text.  Each is scaled by its naive Bayes log-count ratio, how much likelier it
is in toxic than in clean training texts, and logistic regression sets the
weights.  Only the n-grams that tell the classes apart most clearly carry a
weight, so scoring a text is one table look-up for each of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.llm.samples import fold, labelled_texts
from clubfolio.llm.textbytes import Texts, text_slices, whole_windows, window_hashes

SIZES = (4, 5, 6)
BUCKETS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Model(NamedTuple):
    """Number of each kept feature by bucket (0 for none), weights by number, and the bias."""

    number: np.ndarray
    weights: np.ndarray
    bias: float


def _grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket of every n-gram within a text, with where it starts, for each size."""
    letters = _LOWER[texts.data].astype(np.uint64) + np.uint64(1)
    for size in SIZES:
        hashes = window_hashes(letters, size)
        yield (hashes >> np.uint64(44)).astype(np.int32), whole_windows(texts.offsets, size)


def _present(texts: Texts, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs of the numbered features that occur, each pair once."""
    pairs = []
    for buckets, whole in _grams(texts):
        found = number[buckets]
        at = np.flatnonzero((found > 0) & whole)
        owner = np.searchsorted(texts.offsets, at, "right") - 1
        pairs.append(owner * (int(number.max()) + 1) + found[at])
    return np.divmod(np.unique(np.concatenate(pairs)), int(number.max()) + 1)


def train(texts: list[tuple[str, object]], features: int = 2048, steps: int = 300, decay: float = 1e-3) -> Model | None:
    """Fit the classifier to (text, 0 or 1) pairs; None unless both labels occur."""
    labels = np.array([int(bool(y)) for _, y in texts])
    if len(np.unique(labels)) < 2:
        return None
    column = pa.array([t for t, _ in texts], pa.string())
    everything = np.arange(1, BUCKETS + 1, dtype=np.int32)
    counts = np.zeros((2, BUCKETS))
    for piece in text_slices(column):
        owner, feature = _present(piece, everything)
        for label in (0, 1):
            counts[label] += np.bincount(feature[labels[piece.first + owner] == label] - 1, minlength=BUCKETS)
    sizes = np.bincount(labels).astype(float)
    share = (counts + 0.5) / (sizes[:, None] + 1)
    common = (counts.sum(axis=0) + 0.5) / (sizes.sum() + 1)
    clarity = np.abs(share[1] - share[0]) / np.sqrt(common * (1 - common).clip(1e-9) * (1 / sizes).sum())
    kept = np.argsort(-clarity, kind="stable")[:features]
    number = np.zeros(BUCKETS, np.int32)
    number[kept] = np.arange(1, len(kept) + 1)
    ratio = np.log(share[1, kept] / share[0, kept])

    rows, columns = [], []
    for piece in text_slices(column):
        owner, feature = _present(piece, number)
        rows.append(owner + piece.first)
        columns.append(feature - 1)
    rows, columns = np.concatenate(rows), np.concatenate(columns)
    scaled = ratio[columns]
    weights, bias = np.zeros(len(kept)), 0.0
    balance = (len(labels) / 2 / sizes)[labels] / len(labels)
    mean, spread, mean_b, spread_b = np.zeros_like(weights), np.zeros_like(weights), 0.0, 0.0
    for step in range(1, steps + 1):
        margin = np.bincount(rows, scaled * weights[columns], len(labels)) + bias
        error = (labels - 1 / (1 + np.exp(-margin.clip(-50, 50)))) * balance
        slope, slope_b = np.bincount(columns, scaled * error[rows], len(kept)) - decay * weights, error.sum()
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        mean_b, spread_b = 0.9 * mean_b + 0.1 * slope_b, 0.99 * spread_b + 0.01 * slope_b**2
        rate = 0.03 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights = weights + rate * mean / (np.sqrt(spread) + 1e-9)
        bias += rate * mean_b / (np.sqrt(spread_b) + 1e-9)
    return Model(number, np.concatenate([[0.0], weights * ratio]), float(bias))


def score_toxicity(docs: DataFrame, examples: DataFrame, rows_per_label: int = 1000) -> DataFrame:
    """Toxicity of every row of ``docs`` (doc_id, text): doc_id, score (0 to 1) and predicted (score >= 0.5).

    ``examples`` has doc_id and toxic (0 or 1) for rows of ``docs``; at most
    ``rows_per_label`` of each label are learnt from.  Null text counts as
    empty and is scored by the bias alone.  Without examples of both labels
    every score is 0.
    """
    model = train(labelled_texts(docs, examples, "toxic", rows_per_label))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model
        for batch in batches:
            for texts in text_slices(batch["text"]):
                chance = np.zeros(texts.n)
                if known is not None:
                    owner, feature = _present(texts, known.number)
                    margin = np.bincount(owner, known.weights[feature], texts.n) + known.bias
                    chance = 1 / (1 + np.exp(-margin.clip(-50, 50)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, texts.n), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def score_held_out(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Toxicity of all documents, learnt from labels outside one fold: adds ``held_out``."""
    scored = score_toxicity(docs, labels.filter(fold("doc_id", folds) != held_out))
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", "predicted")
