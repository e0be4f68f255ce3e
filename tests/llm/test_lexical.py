"""Ranked lexical search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clubfolio.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs, items, k):
    counts = {i: Counter(words(t)) for i, t in docs}
    n_docs, total = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    asked = {}
    for item, text in set(items):
        asked.setdefault(item, Counter()).update(words(text))
    out = set()
    for item, query in asked.items():
        scores = []
        for i, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n_docs // max(total, 1)
            s = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                    for w, n in query.items() if c[w])
            scores += [(-s, i)] if s > 0 else []
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def invented_tables():
    """Made-up texts with skewed word counts, ties, repeated rows, odd characters and one very long text."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)] + ["École", "ÉCOLE", "a1", "naïve"]
    text = lambda n: " ".join(vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(n))
    docs = [text(rng.randrange(1, 40)) for _ in range(300)]
    docs += [None, "", " .,;", "W1 w1,W1", "W1 w1,W1", "x_y|z", "w59", text(20_000), "\x7fw3\x00w4"]
    items = [(i, text(rng.randrange(1, 30))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "nowhere"), (15, "w59 w59 W59"), (15, "w59 w59 W59"), (16, "w1"), (16, "w2 w3"), (None, "w4"),
              (17, " ".join(vocabulary * 3))]
    return list(enumerate(docs)), items


@pytest.mark.parametrize("options", [{}, {"bytes_per_pass": 600}, {"k": 3}])
def test_matches_scoring_every_document(spark, options, monkeypatch):
    docs, items = invented_tables()
    monkeypatch.setattr(lexical, "BLOCK_ROWS", 50)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in lexical.search_documents(frame, asked, **options).collect()]
    want = brute_force(docs, items, options.get("k", 10))
    assert len(got) == len(set(got)) and set(got) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search_documents(docs.limit(0), items).count() == 0
    assert lexical.search_documents(docs, items.limit(0)).count() == 0


def test_groups_that_cannot_win_are_not_scored():
    import pyarrow as pa

    rng = np.random.default_rng(2)
    held = [sorted({0, *rng.integers(1, 5, 2).tolist()}) for _ in range(2000)]
    for i in range(20):
        held[i * 100] = [0, 1, 2, 3, 4, 5]
    batch = pa.RecordBatch.from_pydict({
        "doc_id": np.arange(2000), "size": np.full(2000, 10), "terms": pa.array(held, pa.list_(pa.int32())),
        "counts": pa.array([[1] * len(h) for h in held], pa.list_(pa.int64()))})
    block = lexical.Block(batch, lexical.Corpus(2000, 20_000, np.array([1, 5, 5, 5, 5, 4000])))
    ids, _, scored = block.best(dict.fromkeys(range(6), 1), 10, 0, 2000, 0)
    assert ids.tolist() == [i * 100 for i in range(10)] and scored < 100
