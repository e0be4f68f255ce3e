"""The learnt models against plain statements of what they compute."""

import itertools
import math
import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clubfolio.llm import crf, language, mixing, quality
from clubfolio.llm.textbytes import text_slices


def plain_code_length(text: bytes, examples: list[bytes], symbols: list[int]) -> float:
    """Bits for ``text`` after ``examples``: contexts of two bytes, one and none; unseen bytes escape to the next shorter one."""
    follow = Counter()
    for example in examples:
        padded = b"\n\n" + example
        for i in range(2, len(padded)):
            for order in range(3):
                follow[padded[i - order:i], padded[i]] += 1

    def chance(context, byte):
        counts = {s: follow[context, s] for s in symbols if follow[context, s]}
        below = (lambda s: chance(context[1:], s)) if context else (lambda s: 1 / len(symbols))
        rest = [s for s in symbols if s not in counts]
        total = sum(counts.values()) + (len(counts) if rest else 0)
        if byte in counts:
            return counts[byte] / total
        return (len(counts) / total if counts else 1) * below(byte) / sum(map(below, rest))

    padded = b"\n\n" + text
    return -sum(math.log2(chance(padded[i - 2:i], padded[i])) for i in range(2, len(padded)))


def test_code_lengths_match_plain_contexts(spark):
    known = {"xx": ["abab abba", "", "baab\nab"], "yy": ["cacca bac", "aacc"]}
    sample = spark.createDataFrame([(t, lang) for lang, texts in known.items() for t in texts], "text string, label string").repartition(3)
    trees = language.learn_trees(sample)
    assert trees.languages == ["xx", "yy"]
    symbols = sorted({b for texts in known.values() for t in texts for b in t.encode()})
    asked = ["abba", "", "cab\n\nc a", "a"]
    got = np.concatenate([trees.lengths(texts) for texts in text_slices(pa.array(asked))])
    # Every byte that the examples lack is one more symbol, which stands for all of them.
    want = [[plain_code_length(t.encode(), [e.encode() for e in known[lang]], [*symbols, 255]) for lang in trees.languages] for t in asked]
    np.testing.assert_allclose(got, want, rtol=1e-5)


def test_many_languages_stay_small(spark):
    """200 languages, made up by writing numbers in different letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    def say(lang, numbers):
        pairs = [letters[(lang * 7 + d * (1 + lang % 11)) % 26] + letters[(lang // 26 + d * 3 + lang) % 26] for d in range(10)]
        return " ".join("".join(pairs[int(c)] for c in str(n)) for n in numbers)
    rows = [(lang * 10 + i, say(lang, range(i * 1000, i * 1000 + 200)), f"l{lang:03}") for lang in range(200) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learnt, asked = docs.filter("doc_id % 10 < 3"), docs.filter("doc_id % 10 = 3")
    trees = language.learn_trees(learnt.select("text", F.col("lang").alias("label")))
    assert len(pickle.dumps(trees)) < 200 * 200_000
    got = language.identify_language(asked, learnt).join(asked, "doc_id")
    assert got.filter("lang_pred = lang").count() >= 190


def test_most_likely_lines_match_all_labellings():
    rng = np.random.default_rng(2)
    field = crf.Field(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    offsets = np.array([0, 1, 1, 7, 9])
    features = rng.normal(size=(9, 3))
    got = crf.decode(field, features, offsets)
    for start, end in itertools.pairwise(offsets):
        def score(states, start=start):
            return sum(features[start + i] @ field.emission[:, s] for i, s in enumerate(states)) + sum(
                field.transition[a, b] for a, b in itertools.pairwise(states))
        assert tuple(got[start:end]) == max(itertools.product((0, 1), repeat=end - start), key=score)


def test_symbols_are_counted(spark):
    texts = ["#*$%&|<> a#b", "plain", None, "é<é>\n&&", "[]()"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = quality.judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.doc_id: r.n_symbols for r in got.collect()} == {0: 9, 1: 0, 2: 0, 3: 4, 4: 0}


def test_better_documents_are_drawn_more_often(spark):
    """Of two kinds of documents, one with nine times the quality, a tenth of all words is drawn."""
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(10).cast("long").alias("size"),
                                      F.when(F.col("id") % 2 == 0, 0.9).otherwise(0.1).alias("quality"))
    taken = Counter(r.doc_id % 2 for r in mixing.mix_sources(docs, budget=0.1).filter("taken > 0").collect())
    assert sum(taken.values()) == 2000
    # While few are drawn, the odds are nearly those of the qualities; they sink to 8.6 at a tenth.
    assert 7 < taken[0] / taken[1] < 10.5
