"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of length 0 to 2 holds how often
each byte followed.  A byte not seen after a context is coded by an escape and
the next shorter context.  With frozen counts the length of every code is
known beforehand, so each tree is flattened into a table of code lengths for
(two bytes before, byte), and a text's exact length in a language is the sum
over its bytes.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.llm.samples import fold, labelled_rows
from clubfolio.llm.textbytes import Texts, text_slices
from clubfolio.sources.sinks import materialize

SYMBOLS = 128
UNKNOWN = "und"


def _codes(texts: Texts, alphabet: np.ndarray) -> np.ndarray:
    """Number of (two symbols before, symbol) at every byte; before a text stand line breaks."""
    size = int(alphabet.max()) + 1
    symbol = alphabet[texts.data].astype(np.int32)
    pad = int(alphabet[10])
    before = np.empty_like(symbol)
    before[1:], before[:1] = symbol[:-1], pad
    first = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before[first] = pad
    earlier = np.empty_like(symbol)
    earlier[1:], earlier[:1] = before[:-1], pad
    earlier[first] = pad
    return (earlier * size + before) * size + symbol


def _extend(counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of every symbol after a context, and the factor of the shorter context's chance for unseen ones."""
    seen = counts > 0
    kinds, total = seen.sum(axis=-1, keepdims=True), counts.sum(axis=-1, keepdims=True)
    shorter = np.broadcast_to(shorter, counts.shape)
    unseen = np.where(seen, 0, shorter).sum(axis=-1, keepdims=True)
    escape = np.where(unseen > 0, kinds, 0)
    scale = np.maximum(total + escape, 1)
    factor = np.where(total > 0, escape / scale, 1.0) / np.where(unseen > 0, unseen, 1)
    return np.where(seen, counts / scale, factor * shorter), factor


class Tree(NamedTuple):
    """Code lengths in bits: of the codes that occurred, and of an escape and the shorter context for all others."""

    codes: np.ndarray
    bits: np.ndarray
    escape: np.ndarray
    shorter: np.ndarray

    @classmethod
    def from_counts(cls, codes: np.ndarray, times: np.ndarray, alphabet: np.ndarray) -> Tree:
        shared = np.log2(np.bincount(alphabet))
        size = len(shared)
        counts = np.zeros(size**3, np.int64)
        counts[codes] = times
        counts = counts.reshape(size, size, size)
        lowest, _ = _extend(counts.sum(axis=(0, 1)), np.full(size, 1 / size))
        shorter, _ = _extend(counts.sum(axis=0), lowest)
        chance, factor = _extend(counts, shorter)
        with np.errstate(divide="ignore"):  # no escape where every symbol occurred
            escape = -np.log2(factor)
        return cls(codes.astype(np.int32), (shared[codes % size] - np.log2(chance.ravel()[codes])).astype(np.float32),
                   escape.astype(np.float32), (shared - np.log2(shorter)).astype(np.float32))

    def table(self) -> np.ndarray:
        """Code length of every code."""
        out = (self.escape + self.shorter).ravel()
        out[self.codes] = self.bits
        return out


class Trees:
    """Context trees of all languages over a shared alphabet of bytes.

    A tree is kept by the codes that occurred, a few hundred KB.  Its full table
    of 8 MB is laid out for one language at a time.
    """

    def __init__(self, alphabet: np.ndarray, trees: dict[str, Tree]):
        self.alphabet, self.languages = alphabet, sorted(trees)
        self.trees = [trees[language] for language in self.languages]

    def lengths(self, texts: Texts) -> np.ndarray:
        """Bits that each language needs for each text."""
        out = np.zeros((texts.n, len(self.languages)))
        filled = np.flatnonzero(np.diff(texts.offsets) > 0)
        if len(filled):
            codes = _codes(texts, self.alphabet)
            for language, tree in enumerate(self.trees):
                out[filled, language] = np.add.reduceat(tree.table()[codes], texts.offsets[:-1][filled], dtype=np.float64)
        return out


def _bytes_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = sum((np.bincount(texts.data, minlength=256) for batch in batches for texts in text_slices(batch["text"])), np.zeros(256, np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256), pa.int32()), pa.array(seen, pa.int64())], ["byte", "times"])


def _codes_seen(alphabet: np.ndarray):
    """A task that counts the codes in its texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for texts in text_slices(batch["text"].filter(pc.equal(batch["label"], label))):
                    codes, times = np.unique(_codes(texts, alphabet), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.repeat(label, len(codes)), pa.array(codes, pa.int32()), pa.array(times, pa.int64())],
                                                     ["label", "code", "times"])

    return count


def learn_trees(sample: DataFrame) -> Trees:
    """Context trees of the languages in ``sample`` (text, label).

    Tasks count; only counts reach the driver, at most one for each different
    code of a language.
    """
    sample = materialize(sample)
    seen = np.zeros(256, np.int64)
    for r in sample.select("text").mapInArrow(_bytes_seen, "byte int, times long").groupBy("byte").agg(F.sum("times").alias("times")).collect():
        seen[r.byte] = r.times
    common = [int(b) for b in np.argsort(-seen, kind="stable")[:SYMBOLS - 1] if seen[b]]
    alphabet = np.full(256, len(common), np.uint8)
    alphabet[common] = np.arange(len(common))
    counts = (sample.mapInArrow(_codes_seen(alphabet), "label string, code int, times long")
              .groupBy("label", "code").agg(F.sum("times").alias("times")).orderBy("label", "code").toArrow())
    # A language whose texts are all empty has no counts and takes no part.
    labels = counts["label"].combine_chunks().dictionary_encode()
    places, codes, times = labels.indices.to_numpy(), counts["code"].to_numpy(), counts["times"].to_numpy()
    edges = np.searchsorted(places, np.arange(len(labels.dictionary) + 1))
    return Trees(alphabet, {language: Tree.from_counts(codes[start:end], times[start:end], alphabet)
                            for language, start, end in zip(labels.dictionary.to_pylist(), edges, edges[1:], strict=False)})


def identify_language(docs: DataFrame, examples: DataFrame, rows_per_language: int = 500) -> DataFrame:
    """Language of every row of ``docs`` (doc_id, text): doc_id, lang_pred and score.

    ``examples`` has doc_id, text and lang; the trees learn from at most
    ``rows_per_language`` texts of each language.  The score is the posterior
    probability of the winner with equal priors; ties go to the first language
    by name.  Texts that are null or have no letter get ``und`` and score 0, as
    do all texts if there are no examples.
    """
    trees = learn_trees(labelled_rows(examples, examples, "lang", rows_per_language))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = trees
        names = pa.array([*known.languages, UNKNOWN])
        for batch in batches:
            for texts in text_slices(batch["text"]):
                lettered = batch["lettered"].slice(texts.first, texts.n).to_numpy(zero_copy_only=False)
                best, chance = np.full(texts.n, len(names) - 1), np.zeros(texts.n)
                if known.languages:
                    bits = known.lengths(texts)
                    best = np.where(lettered, bits.argmin(axis=1), best)
                    excess = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
                    chance = np.where(lettered, 1 / np.exp2(-excess).sum(axis=1), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, texts.n), names.take(pa.array(best)), pa.array(chance)],
                    ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(score, "doc_id long, lang_pred string, score double")


def identify_held_out(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Languages of all documents, learnt from those outside one fold: adds ``held_out``."""
    examples = docs.filter((fold("doc_id", folds) != held_out) & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    return identify_language(docs, examples).select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "lang_pred", "score")
