"""Ranked lexical search: the best documents for every query text, found by presence masks.

Documents are read once and reduced to postings of the words that queries ask
for.  A block of postings is then searched for one query after another.  Each
query word sets its bit in the masks of the documents that hold it, documents
with equal masks form a group, and a group's score is at most the sum of its
words' highest scores in the block.  Groups are scored from the highest such
sum down, until no later group can reach the best k found so far.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.llm.textbytes import runs, span_hashes, text_slices
from clubfolio.sources.sinks import materialize

#: A word is a run of ASCII letters, digits and any other non-ASCII characters; only A to Z are lower-cased.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
IN_WORD = np.array([bool(WORD.fullmatch(bytes([b]))) for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

BLOCK_ROWS = 16_384
#: Most mask bits held at once; a query of very many words is searched in smaller blocks.
MASK_BITS = 1 << 26


class Vocabulary:
    """Numbers of the words that queries ask for, looked up by hash and confirmed byte by byte."""

    def __init__(self, words: list[bytes]):
        data = np.frombuffer(b"".join(words), np.uint8)
        self.lengths = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(self.lengths)
        hashes = span_hashes(data, ends - self.lengths, ends)
        self.order = np.argsort(hashes)
        self.hashes, self.data, self.ends = hashes[self.order], data, ends

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each span's word, -1 for words that no query has."""
        if not len(self.hashes):
            return np.full(len(starts), -1)
        hashes = span_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.order[at]
        hit = np.flatnonzero((self.hashes[at] == hashes) & (self.lengths[found] == ends - starts))
        out = np.full(len(starts), -1)
        if len(hit):
            word, length = found[hit], self.lengths[found[hit]]
            begins = np.cumsum(length) - length
            step = np.arange(int(length.sum())) - np.repeat(begins, length)
            same = data[np.repeat(starts[hit], length) + step] == self.data[np.repeat(self.ends[word] - length, length) + step]
            same = np.logical_and.reduceat(same, begins)
            out[hit[same]] = word[same]
        return out


def postings(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """doc_id, size (all its words), terms and counts (numbers of the given words that it holds, and how often)."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(shared.value)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                data = LOWER[texts.data]
                starts, ends, firsts = runs(IN_WORD[data], texts.offsets)
                word = known.find(data, starts, ends)
                row = np.repeat(np.arange(texts.n), np.diff(firsts))[word >= 0]
                pairs, times = np.unique(row * len(shared.value) + word[word >= 0], return_counts=True)
                row, word = np.divmod(pairs, max(len(shared.value), 1))
                offsets = pa.array(np.searchsorted(row, np.arange(texts.n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, texts.n), pa.array(np.diff(firsts)),
                     pa.ListArray.from_arrays(offsets, pa.array(word, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], ["doc_id", "size", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<long>")


class Corpus(NamedTuple):
    """Number of documents with a word, number of all their words, and the weight of each query word."""

    documents: int
    words: int
    weights: np.ndarray


def corpus_of(rows: DataFrame, n_words: int) -> Corpus:
    """Counts over all postings; the list of weights is as long as the queries' vocabulary."""
    documents, words = rows.agg(F.count(F.when(F.col("size") > 0, 1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = {r.term: r["count"] for r in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(n_words)]
    return Corpus(documents, words, np.array(weights, np.int64))


class Block:
    """Postings of some documents by word, each with what one occurrence of the word in a query adds to the score."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus):
        self.ids = batch["doc_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        if int(sizes.max(initial=0)) * 75 * corpus.documents >= 2**63:
            sizes = sizes.astype(object)
        length = (25 + 75 * sizes * corpus.documents // max(corpus.words, 1)).astype(np.int64)
        rows = np.repeat(np.arange(len(batch)), np.diff(batch["terms"].offsets.to_numpy()))
        terms, times = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        terms, times, self.rows = terms[order], times[order], rows[order]
        self.parts = corpus.weights[terms] * (10**9 * times // (1000 * times + 8 * length[self.rows]))
        present, first = np.unique(terms, return_index=True)
        last = np.searchsorted(terms, present, "right")
        self.where = {int(t): (int(a), int(b)) for t, a, b in zip(present, first, last, strict=True)}
        self.most = dict(zip(self.where, np.maximum.reduceat(self.parts, first).tolist() if len(first) else [], strict=True))

    def best(self, query: dict[int, int], k: int, low: int, high: int, least: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of documents low to high (as row numbers) that may be among the query's best k.

        ``least`` is a score that others have reached k times already.  Also
        returns how many documents were scored.
        """
        lists = []
        for term, times in query.items():
            if term in self.where:
                start, stop = self.where[term]
                a, b = start + np.searchsorted(self.rows[start:stop], [low, high])
                if a < b:
                    lists.append((self.rows[a:b] - low, self.parts[a:b], times, self.most[term] * times))
        masks = np.zeros((-(-len(lists) // 64), high - low), np.uint64)
        for bit, (rows, *_) in enumerate(lists):
            masks[bit // 64, rows] |= np.uint64(1 << bit % 64)
        held = np.flatnonzero(masks.any(axis=0))
        held = held[np.lexsort(masks[:, held])] if len(held) else held
        fresh = np.ones(len(held), bool)
        fresh[1:] = (masks[:, held[1:]] != masks[:, held[:-1]]).any(axis=0)
        group = np.flatnonzero(fresh)
        bound = np.zeros(len(group), np.int64)
        for bit, (*_, most) in enumerate(lists):
            bound += most * (masks[bit // 64, held[group]] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64)

        order = np.argsort(-bound, kind="stable")
        bound, sizes = bound[order], np.diff(np.append(group, len(held)))[order]
        upto = np.cumsum(sizes)
        members = held[np.repeat(group[order] - (upto - sizes), sizes) + np.arange(len(held))]
        ids, scores, done, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, k
        while done < len(order) and bound[done] >= max(least, 1):
            stop = min(int(np.searchsorted(upto, (upto[done - 1] if done else 0) + step)) + 1, len(order))
            stop = min(stop, int(np.searchsorted(-bound, -max(least, 1), "right")))
            rows = np.sort(members[upto[done] - sizes[done]:upto[stop - 1]])
            score = np.zeros(len(rows), np.int64)
            for where, parts, times, _ in lists:
                at = np.minimum(np.searchsorted(where, rows), len(where) - 1)
                score += np.where(where[at] == rows, times * parts[at], 0)
            ids, scores = best_of(np.append(ids, self.ids[rows + low]), np.append(scores, score), k)
            if len(scores) == k:
                least = max(least, int(scores[-1]))
            done, step = stop, step * 2
        return ids, scores, int(upto[done - 1]) if done else 0


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above 0, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, bytes_per_pass: int = 8 << 20) -> DataFrame:
    """The k best documents for every item's text: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  With N documents that have a word, L words in them and df
    documents that hold a word, the word weighs w = floor(1000 ln((2N + 2) /
    (2df + 1))); a document of n words that holds it tf times gets
    w * (10**9 tf div (1000 tf + 8m)) for each time it stands in the item,
    where m = 25 + 75nN div L.  Only scores above 0 count; ties go to the
    smaller doc_id.

    Null and empty texts match nothing.  Equal items count once, and different
    texts of one item_id are one item.  Items are searched in passes of about
    ``bytes_per_pass`` of text, which bounds what is broadcast; every pass reads
    all documents.
    """
    spark = docs.sparkSession
    asked = materialize(items.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct())
    total = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-total // bytes_per_pass))
    found = None
    for number in range(passes):
        terms: dict[int | None, Counter] = {}
        for r in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toLocalIterator():
            terms.setdefault(r.item_id, Counter()).update(w.lower() for w in WORD.findall(r.text.encode()))
        words = sorted(set().union(*terms.values()))
        numbers = {w: i for i, w in enumerate(words)}
        queries = [(item, {numbers[w]: n for w, n in count.items()}) for item, count in terms.items()]
        rows = materialize(postings(docs, words))
        shared = spark.sparkContext.broadcast((queries, tuple(corpus_of(rows, len(words)))))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, corpus = shared.value[0], Corpus(*shared.value[1])
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
            for batch in batches:
                for first in range(0, len(batch), BLOCK_ROWS):
                    block = Block(batch.slice(first, BLOCK_ROWS), corpus)
                    for q, (_, query) in enumerate(queries):
                        step = max(64, MASK_BITS // max(len(query), 1))
                        for low in range(0, len(block.ids), step):
                            ids, scores = best[q]
                            least = int(scores[-1]) if len(scores) == k else 0
                            more, theirs, _ = block.best(query, k, low, min(low + step, len(block.ids)), least)
                            best[q] = best_of(np.append(ids, more), np.append(scores, theirs), k)
            for (item, _), (ids, scores) in zip(queries, best, strict=True):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                                 ["item_id", "doc_id", "score"])

        part = materialize(rows.mapInArrow(search, "item_id long, doc_id long, score long"))
        found = part if found is None else found.unionByName(part)
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
