"""Substring deduplication: cut passages that already stand elsewhere.

A window is 20 consecutive words.  Every word is removed that is covered by a
window whose words also start earlier, in a document with a smaller id or
earlier in the same document.

* Each window has an anchor: of its five-word phrases, the one with the
  smallest hash.  Equal windows have equal anchors, and neighbouring windows
  mostly share one, so counting anchors is far cheaper than counting windows.
  Only text around anchors that occur twice is looked at again.
* That text travels in segments, all windows in a row with one anchor, to the
  shard of its anchor.  There the windows that do recur are confirmed word by
  word and compiled into an Aho-Corasick automaton, and the shard's segments
  stream through it, which locates every occurrence.
* An anchor that stands in very many places has too many segments for one
  shard.  Its windows are counted across all tasks first, which also gives their
  earliest places; its segments then stay in the parts where they were read, and
  each part streams through an automaton of the recurring windows it holds.
* The earliest occurrence of a window stays; the others are cut out of their
  documents.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfolio.llm.prefilter import likely_members
from clubfolio.llm.textbytes import Texts, Words, mix, text_slices, whole_groups, whole_windows, window_hashes, words_of
from clubfolio.sources.sinks import materialize

WINDOW = 20
ANCHOR_WORDS = 5
SHARD_SEGMENTS = 2000
#: Anchors with more segments than this are dealt over many tasks.
CROWDED = 10_000
SEGMENT = "anchor long, segment binary, loops boolean, docs array<long>, starts array<int>, part long"


def _segments(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and of each segment: its anchor, text, first window and number of windows."""
    words = words_of(texts)
    least = window_hashes(words.hashes, ANCHOR_WORDS)
    width, wanted = 1, WINDOW - ANCHOR_WORDS + 1
    while width < wanted and len(least):
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    whole = whole_windows(words.offsets, WINDOW)
    least = least[:len(whole)]
    owner = np.repeat(np.arange(texts.n), np.diff(words.offsets))[:len(whole)]
    fresh = whole.copy()
    fresh[1:] &= (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]
    first = np.flatnonzero(fresh)
    ends = np.append(np.flatnonzero(fresh | ~whole), len(whole))
    last = ends[np.searchsorted(ends, first, "right")]
    return words, least[first].view(np.int64), owner[first], first, last - first


def _may_repeat_itself(words: Words, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Segments in which a window could stand twice: an anchor phrase returns within a window, or after it."""
    phrases = window_hashes(words.hashes, ANCHOR_WORDS)
    span = WINDOW - ANCHOR_WORDS
    returns = np.zeros(len(phrases) + 1, np.int64)
    for step in range(1, min(span, len(phrases) - 1) + 1):
        returns[1:-step] |= phrases[step:] == phrases[:-step]
    before = np.cumsum(returns)
    return (count > span + 1) | (before[first + count + span] > before[first])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchor of every segment, twice if the segment may repeat itself."""
    for batch in batches:
        for texts in text_slices(batch["text"]):
            words, anchor, owner, first, count = _segments(texts)
            twice = _may_repeat_itself(words, first, count)
            anchor, owner = np.append(anchor, anchor[twice]), np.append(owner, owner[twice])
            ids = batch["doc_id"].slice(texts.first, texts.n)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(anchor)], ["doc_id", "anchor"])


def _recurring_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments whose anchor is in their document's list; equal ones of a slice, which is one part, travel as one row."""
    salt = np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for texts in text_slices(batch["text"]):
            words, anchor, owner, first, count = _segments(texts)
            lists = batch["anchors"].slice(texts.first, texts.n)
            listed = np.repeat(np.arange(texts.n), np.diff(lists.offsets.to_numpy())).astype(np.uint64)
            known = mix(lists.flatten().to_numpy().view(np.uint64) + listed * salt)
            at = np.flatnonzero(np.isin(mix(anchor.view(np.uint64) + owner.astype(np.uint64) * salt), known))
            ids = batch["doc_id"].slice(texts.first, texts.n).to_numpy()
            loops = _may_repeat_itself(words, first[at], count[at])
            data, found = texts.data.tobytes(), {}
            begins, stops = words.starts[first[at]], words.ends[first[at] + count[at] + WINDOW - 2]
            for key, loop, a, b, doc, start in zip(anchor[at].tolist(), loops.tolist(), begins.tolist(), stops.tolist(), ids[owner[at]].tolist(),
                                             (first[at] - words.offsets[owner[at]]).tolist(), strict=True):
                found.setdefault((key, loop, b" ".join(data[a:b].split())), []).append((doc, start))
            if found:
                places = list(found.values())
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in places])]), pa.int32())
                docs, starts = np.array([x for p in places for x in p], np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _, _ in found], pa.int64()), pa.array([t for _, _, t in found], pa.binary()),
                     pa.array([loop for _, loop, _ in found]),
                     pa.ListArray.from_arrays(offsets, pa.array(docs)), pa.ListArray.from_arrays(offsets, pa.array(starts, pa.int32())),
                     pa.array(np.full(len(found), ids[0]))],
                    ["anchor", "segment", "loops", "docs", "starts", "part"])


def _gaps(text: str) -> list[int]:
    """Where the spaces of a text stand that begins and ends with one."""
    return list(accumulate((len(word) + 1 for word in text[1:-1].split(" ")), initial=0))


class Segment(NamedTuple):
    """Where a text stands, and whether its windows can only be found in it, each once."""

    places: list[tuple[int, int]]
    closed: bool


def repeated_spans(segments: dict[bytes, Segment]) -> Iterator[tuple[int, int, int]]:
    """(document, first word, word after the last) of every repeat among segments and the places where they stand.

    The phrases of the automaton are the windows that recur; where no other
    segment can share them, the whole segment is one phrase.
    """
    import ahocorasick

    counts: Counter[str] = Counter()
    shard = []
    for segment, (places, closed) in segments.items():
        if closed and len(places) == 1:
            continue
        text = f" {segment.decode('latin-1')} "
        if closed:
            counts[text] = len(places)
            shard.append((text, {len(text) - 1: text.count(" ") - 1}, sorted(places)))
            continue
        gaps = _gaps(text)
        for a, b in zip(gaps, gaps[WINDOW:], strict=False):
            counts[text[a:b + 1]] += len(places)
        shard.append((text, {at: i for i, at in enumerate(gaps)}, sorted(places)))
    automaton = ahocorasick.Automaton()
    for phrase, times in counts.items():
        if times > 1:
            automaton.add_word(phrase, (len(automaton), phrase.count(" ") - 1))
    if not len(automaton):
        return
    automaton.make_automaton()
    earliest: dict[int, tuple[int, int]] = {}
    located = []
    for text, words_before, places in shard:
        hits = [(words_before[at] - length, words_before[at], phrase) for at, (phrase, length) in automaton.iter(text)]
        doc, start = places[0]
        for begin, _, phrase in hits:
            here = (doc, start + begin)
            if phrase not in earliest or here < earliest[phrase]:
                earliest[phrase] = here
        located.append((places, hits))
    for places, hits in located:
        doc, start = places[0]
        for begin, end in _joined((begin, end) for begin, end, phrase in hits if earliest[phrase] != (doc, start + begin)):
            yield doc, start + begin, start + end
        if len(places) > 1:
            spans = list(_joined((begin, end) for begin, end, _ in hits))
            for doc, start in places[1:]:
                for begin, end in spans:
                    yield doc, start + begin, start + end


def _joined(spans: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Spans in ascending order, with those that touch made one."""
    last = None
    for begin, end in spans:
        if last and begin <= last[1]:
            last = last[0], max(end, last[1])
            continue
        if last:
            yield last
        last = begin, end
    if last:
        yield last


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "anchor"):
        anchors = table["anchor"].to_numpy()
        groups = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors))
        start = 0
        while start < len(anchors):
            end = int(groups[max(np.searchsorted(groups, start + SHARD_SEGMENTS, "right") - 1, np.searchsorted(groups, start, "right"))])
            part = table.slice(start, end - start)
            places: dict[bytes, list[tuple[int, int]]] = {}
            first_text: dict[int, bytes] = {}
            shared: set[int] = set()
            anchor_of = {}
            for anchor, text, loops, docs, starts in zip(*(part[c].to_pylist() for c in part.column_names), strict=True):
                places.setdefault(text, []).extend(zip(docs, starts, strict=True))
                anchor_of[text] = anchor
                if loops or first_text.setdefault(anchor, text) != text:
                    shared.add(anchor)
            spans = np.array(list(repeated_spans({t: Segment(p, anchor_of[t] not in shared) for t, p in places.items()})), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in spans.reshape(-1, 3).T], ["doc_id", "start", "stop"])
            start = end


def _prints(text: str) -> Iterator[tuple[int, str, bytes]]:
    """Number, text (with the spaces around it) and 128-bit hash of every window of a segment."""
    gaps = _gaps(text)
    for i, (a, b) in enumerate(zip(gaps, gaps[WINDOW:], strict=False)):
        window = text[a:b + 1]
        yield i, window, hashlib.blake2b(window.encode("latin-1"), digest_size=16).digest()


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of a part's segments, as its hash: how often it stands there, and where first."""
    for batch in batches:
        for at in range(0, len(batch), SHARD_SEGMENTS):
            found: dict[tuple[int, bytes], tuple[int, tuple[int, int]]] = {}
            rows = batch.slice(at, SHARD_SEGMENTS)
            for part, segment, docs, starts in zip(*(rows[c].to_pylist() for c in ("part", "segment", "docs", "starts")), strict=True):
                doc, start = min(zip(docs, starts, strict=True))
                for i, _, window in _prints(f" {segment.decode('latin-1')} "):
                    times, first = found.get((part, window), (0, (doc, start + i)))
                    found[part, window] = times + len(docs), min(first, (doc, start + i))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part for part, _ in found], pa.int64()), pa.array([window for _, window in found], pa.binary()),
                 pa.array([n for n, _ in found.values()], pa.int64()), pa.array([doc for _, (doc, _) in found.values()], pa.int64()),
                 pa.array([start for _, (_, start) in found.values()], pa.int32())],
                ["part", "window", "n", "doc_id", "start"])


def _locate_in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats in parts that hold segments and the hashes of their recurring windows, with the earliest places of these.

    The part has the windows' text, which goes into its automaton.
    """
    import ahocorasick

    for table in whole_groups(batches, "part"):
        first: dict[bytes, tuple[int, int]] = {}
        segments, spans = [], []
        for text, docs, starts, is_print in zip(*(table[c].to_pylist() for c in ("text", "docs", "starts", "is_print")), strict=True):
            if is_print:
                first[text] = docs[0], starts[0]
            else:
                segments.append((f" {text.decode('latin-1')} ", zip(docs, starts, strict=True)))
        if not first:
            continue
        automaton = ahocorasick.Automaton()
        for text, _ in segments:
            for _, window, digest in _prints(text):
                if digest in first:
                    automaton.add_word(window, first[digest])
        automaton.make_automaton()
        for text, places in segments:
            begins = {at: i - WINDOW for i, at in enumerate(_gaps(text))}
            hits = [(begins[at], first) for at, first in automaton.iter(text)]
            for doc, start in places:
                again = ((begin, begin + WINDOW) for begin, first in hits if first != (doc, start + begin))
                spans += [(doc, start + begin, start + end) for begin, end in _joined(again)]
        columns = np.array(spans, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "stop"])


def _crowded_passages(segments: DataFrame) -> DataFrame:
    """Spans to remove among segments whose anchors have too many for one task.

    Windows are counted and sent back to their parts by a hash alone, one row
    for each part that holds them.
    """
    windows = materialize(segments.mapInArrow(_windows, "part long, window binary, n long, doc_id long, start int"))
    recurring = windows.groupBy("window").agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).filter("n > 1")
    known = windows.select("part", "window").join(recurring, "window").select(
        "part", F.col("window").alias("text"), F.array("first.doc_id").alias("docs"), F.array("first.start").alias("starts"), F.lit(True).alias("is_print"))
    rows = segments.select("part", F.col("segment").alias("text"), "docs", "starts", F.lit(False).alias("is_print")).unionByName(known)
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(_locate_in_parts, "doc_id long, start long, stop long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word spans to remove from ``docs`` (doc_id, text), as (doc_id, start, stop); spans may overlap."""
    rows = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    anchors = rows.mapInArrow(_anchors, "doc_id long, anchor long")
    recurring = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    lists = materialize(anchors.join(recurring, "anchor").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("n") <= CROWDED, F.col("anchor"))).alias("anchors"),
        F.collect_set(F.when(F.col("n") > CROWDED, F.col("anchor"))).alias("crowded")))

    def listed(column: str) -> DataFrame:
        return lists.select("doc_id", F.col(column).alias("anchors")).filter(F.size("anchors") > 0)

    spans = (rows.join(listed("anchors"), "doc_id").mapInArrow(_recurring_segments, SEGMENT).drop("part").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_locate, "doc_id long, start long, stop long"))
    crowded = listed("crowded")
    if crowded.isEmpty():
        return spans
    segments = likely_members(rows, crowded, "doc_id").join(crowded, "doc_id").mapInArrow(_recurring_segments, SEGMENT)
    return spans.unionByName(_crowded_passages(materialize(segments.drop("anchor", "loops"))))


def _flags(n_words: int, spans: list[dict] | None) -> np.ndarray:
    keep = np.ones(n_words, bool)
    for span in spans or ():
        keep[span["start"]:span["stop"]] = False
    return keep


def cut_words(text: str, spans: list[dict] | None) -> str:
    """``text`` without the words in ``spans``; untouched lines stay as they are, emptied ones go."""
    if not spans:
        return text
    lines, first = [], 0
    keep = _flags(len(text.encode().split()), spans)
    for line in text.encode().split(b"\n"):
        words = line.split()
        kept = keep[first:first + len(words)]
        first += len(words)
        if kept.all():
            lines.append(line)
        elif kept.any():
            lines.append(b" ".join(words[i] for i in np.flatnonzero(kept)))
    return b"\n".join(lines).decode()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            texts = [text if text is None or not spans else cut_words(text, spans)
                     for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            totals, removed, hashes = [], [], []
            for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True):
                words = (text or "").encode().split()
                keep = _flags(len(words), spans)
                totals.append(len(words))
                removed.append(int((~keep).sum()))
                kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
                hashes.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(hashes)],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _with_spans(docs: DataFrame) -> DataFrame:
    spans = materialize(repeated_passages(docs))
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.select("doc_id", "text").join(lists, "doc_id", "left")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """doc_id and text of every document, without its repeated passages.

    Words are runs of characters other than space and 0x09-0x0D, compared
    unchanged.  Null stays null, and a text that stands elsewhere as a whole
    becomes empty.
    """
    return _with_spans(docs).mapInArrow(_cut, "doc_id long, text string")


def repeat_digest(docs: DataFrame) -> DataFrame:
    """What ``cut_repeats`` leaves of every document: doc_id, n_words, n_removed and kept_sha256.

    The hash is of the words that stay, joined by single spaces.
    """
    return _with_spans(docs).mapInArrow(_digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
