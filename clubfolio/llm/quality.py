"""Quality rules: drop documents that are short, repetitive or mostly boilerplate.

Lines are labelled content or boilerplate by Viterbi decoding of a
linear-chain conditional random field over features of each line, so a line is
judged with its neighbours.  A document stays if enough of its words are in
content lines.  The field is trained on documents labelled good or bad, whose
lines inherit the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.llm import crf
from clubfolio.llm.samples import labelled_texts
from clubfolio.llm.textbytes import Texts, mix, span_hashes, text_slices, whole_windows, window_hashes, words_of

CONTENT, BOILERPLATE = 1, 0


def _flags(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


SYMBOLS, UPPER = _flags("#*$%&|<>"), _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKS, STOPS = _flags("!?=_~^{}[]\\"), _flags(".!?:;\"')")


def _counter(flags: np.ndarray):
    """Count of True in spans, from one running sum."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return lambda starts, ends: sums[ends] - sums[starts]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which occurred before (at a smaller index)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[:-1]] = same
    return twice | later, later


class Measures(NamedTuple):
    """Counts of each text, and its lines that have a word."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    line_words: np.ndarray
    line_offsets: np.ndarray


def measure(texts: Texts) -> Measures:
    """Word and repetition counts, and the features of every line, for a slice of texts."""
    data, offsets = texts.data, texts.offsets
    words = words_of(texts)
    n_words = np.diff(words.offsets)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    inside = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    chars, symbols = _counter(inside & ((data & 0xC0) != 0x80)), _counter(SYMBOLS[data])

    owner = np.repeat(np.arange(texts.n), n_words).astype(np.uint64)
    windows = window_hashes(words.hashes, 3)
    keys = mix(windows + owner[:len(windows)] * np.uint64(0x9E3779B97F4A7C15))
    whole = np.flatnonzero(whole_windows(words.offsets, 3))
    twice, _ = _repeated(keys[whole])
    covered = np.zeros(len(words.hashes) + 2, bool)
    for step in range(3):
        covered[whole[twice] + step] = True

    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]))
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (np.append(data, 0)[ends - 1] == 10))
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    has = last > first
    starts, ends, first, last = starts[has], ends[has], first[has], last[has]
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    line_offsets = np.searchsorted(line_owner, np.arange(texts.n + 1))
    keys = mix(span_hashes(data, starts, ends) + line_owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, seen = _repeated(keys)

    line_words = last - first
    letters = np.maximum(chars(starts, ends), 1)
    stutter = np.zeros(len(words.hashes), bool)
    stutter[1:] = words.hashes[1:] == words.hashes[:-1]
    features = np.stack([
        np.ones(len(starts)),
        np.minimum(symbols(starts, ends) / letters * 8, 1),
        np.minimum(_counter(MARKS[data])(starts, ends) / letters * 8, 1),
        _counter(UPPER[data])(starts, ends) / letters,
        _counter(stutter)(first, last) / line_words,
        _counter(covered[:-2])(first, last) / line_words,
        seen.astype(float),
        (line_words < 4).astype(float),
        np.minimum(line_words / 50, 1),
        STOPS[data[words.ends[last - 1] - 1]].astype(float) if len(last) else np.zeros(0),
        np.minimum(letters / line_words / 20, 1),
    ], axis=1)
    counts = {
        "n_words": n_words,
        "word_chars": chars(offsets[:-1], offsets[1:]),
        "n_symbols": symbols(offsets[:-1], offsets[1:]),
        "n_dup_lines": _counter(seen)(line_offsets[:-1], line_offsets[1:]),
        "n_repeat_words": _counter(covered[:-2])(words.offsets[:-1], words.offsets[1:]),
    }
    return Measures(counts, features, line_words, line_offsets)


def train_line_field(texts: list[tuple[str, object]]) -> crf.Field | None:
    """A field from (text, quality) pairs, 1 for good; None unless both kinds have lines."""
    parts, states, offsets = [], [], [0]
    for text, label in texts:
        for piece in text_slices(pa.array([text], pa.string())):
            found = measure(piece)
            parts.append(found.features)
            states.append(np.full(len(found.features), CONTENT if label else BOILERPLATE))
            offsets.append(offsets[-1] + len(found.features))
    states = np.concatenate(states) if states else np.zeros(0, int)
    if len(np.unique(states)) < 2:
        return None
    return crf.fit(np.concatenate(parts), np.array(offsets), states)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(docs: DataFrame, labels: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
                  least_content: float = 0.5, rows_per_label: int = 1000) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text).

    Words are runs of characters other than space and 0x09-0x0D; null text has
    none.  Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in three-word windows found twice or more), base_failed (too short,
    or too many repeated words), kept and content_share (of words, in content
    lines).  The field learns from at most ``rows_per_label`` documents of each
    quality in ``labels``; without both kinds every line counts as content.
    """
    field = train_line_field(labelled_texts(docs, labels, "quality", rows_per_label))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                found = measure(texts)
                content = (crf.decode(field, found.features, found.line_offsets) == CONTENT if field is not None
                           else np.ones(len(found.line_words), bool))
                good = np.concatenate([[0], np.cumsum(found.line_words * content)])[found.line_offsets]
                words = found.counts["n_words"]
                share = np.diff(good) / np.maximum(words, 1)
                failed = (words < least_words) | (found.counts["n_repeat_words"] > most_repeated * words)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, texts.n), *[pa.array(found.counts[c], pa.int64()) for c in COUNTS],
                     pa.array(failed), pa.array(~failed & (share >= least_content)), pa.array(share)],
                    ["doc_id", *COUNTS, "base_failed", "kept", "content_share"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, content_share double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns."""
    verdicts = judge_quality(docs, labels).filter("kept").select("doc_id")
    return docs.join(verdicts, "doc_id", "left_semi")
