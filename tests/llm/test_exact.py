"""Exact deduplication in batches against grouping all texts at once, and its filters."""

import hashlib
import random
import re

import numpy as np
import pytest

from clubfolio.llm import exact
from clubfolio.llm.fuse import build_filter


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 70_000])
def test_filter_knows_its_keys(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
    known = build_filter(keys)
    assert known.contains(keys).all()
    others = rng.integers(0, 2**64, 50_000, dtype=np.uint64)
    assert known.contains(others).mean() < 0.006
    assert n < 70_000 or len(known.table) < 1.3 * n


def texts():
    """Made-up texts: copies with other white space, null and blank ones, one common text and a long one."""
    rng = random.Random(9)
    base = [" ".join(rng.choice("abcd") for _ in range(rng.randrange(1, 6))) for _ in range(150)]
    spaced = [t.replace(" ", rng.choice(["\t", "  ", "\r\n", "\x0b \x0c"])) for t in base[:60]]
    return [*base, *spaced, None, "", "  \n", "a b", "ab", *["common text"] * 200, "common  text", "é" * 30_000, "é" * 30_000 + "\n"]


@pytest.mark.parametrize("batches,bits", [(1, 64), (2, 64), (3, 64), (3, 3)])
def test_matches_grouping_all_texts(spark, batches, bits, monkeypatch):
    monkeypatch.setattr(exact, "FILTER_KEYS", 40)
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts())]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {}
    for text, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            want[i] = keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, digest int").repartition(4).cache()
    got = exact.mark_copies([frame.filter(frame.doc_id % batches == b) for b in range(batches)], digest_bits=bits).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want


def test_empty_batches(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    assert exact.mark_copies([frame.limit(0), frame.limit(0)]).count() == 0
    assert {(r.doc_id, r.keep_id) for r in exact.mark_copies([frame.limit(0), frame]).collect()} == {(1, 1), (2, 1)}
    assert exact.mark_copies([frame, frame.limit(0)]).count() == 2
