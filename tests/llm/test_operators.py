"""Operators for training data against brute force, on small invented rows and the given tables."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubfolio.llm import (components, language, mixing, packing, prefilter, quality, queries, repeats, sharding, similar, tokens, topk,
                           toxicity, url_filter)
from clubfolio.sources.sinks import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts():
    """Made-up texts: null, empty, blank, short, repeated, near copies, shared passages and one long text."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(200).split(), text(40)
    near = [" ".join(base[:i * 20] + ["changed"] + base[i * 20 + 1:]) for i in range(6)]
    return [None, "", " \n\t ", "one two", "one two", "a b c d e", "same " * 90, "same " * 90, *near, " ".join(base), " ".join(base),
            text(60) + "\n" + passage, passage + "\n\n" + text(50), text(30) + " " + passage + " " + text(5) + " " + passage,
            text(9000), *[text(80) for _ in range(12)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", ["b", "a", None][i % 3], len(t or "")) for i, t in enumerate(invented_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def rows_of(df, *columns):
    return {r[columns[0]]: tuple(r[c] for c in columns[1:]) for r in df.collect()}


def test_url_rules_match_plain_string_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/x?q", "http://example.org/es", "https://badexample.org/es/",
            "http://example.org/en/19#a/b", "http://org/", "http://x.org", "http://a.com/fr/1", "http://com.a/fr/", "http://a.com/de/",
            "http://b/?u=http://x.org/", "x://y.org/" + "z" * 5000, "http://my-casino.net/", "http://a.org/casino", "http://ü.org/é"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, extra string")
    named = [r for r in queries.URL_RULES if r.name]
    got = url_filter.judge_urls(pages, "url", queries.URL_RULES)
    assert got.columns == ["page_id", "url", "extra", "host", "path", "rule", "verdict"]
    for r in got.collect():
        rest = (r.url or "").partition("://")[2] if "://" in (r.url or "") else ""
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host = re.sub("[A-Z]", lambda m: m[0].lower(), rest[:end])
        path = re.split("[?#]", rest[end:])[0]
        fits = [n for n in named if (host == n.name.partition("/")[0] or host.endswith("." + n.name.partition("/")[0]))
                and path.startswith("/" + n.name.partition("/")[2])]
        best = max(fits, key=lambda n: len(n.name), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best.name)
        assert r.verdict == (best.verdict if best else "block" if "casino" in host else "allow")
    assert url_filter.judge_urls(pages.limit(0), "url", queries.URL_RULES).count() == 0


def test_automaton_with_many_rules():
    globs = [f"*.site{i}.net/p{i}*" for i in range(40)]
    automaton = url_filter.Automaton(globs)
    texts = [f".a.site{i}.net/p{i}/x".encode() for i in range(40)] + [b".site3.net/p4", b""]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = automaton.first_match(np.frombuffer(b"".join(texts), np.uint8), offsets)
    first = lambda i: min(j for j in range(40) if re.match(rf"\.a\.site{i}\.net/p{j}", f".a.site{i}.net/p{i}/x") and i == j)
    assert found.tolist() == [first(i) for i in range(40)] + [-1, -1]


def test_packing_restores_every_document(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in tokens.token_pieces(docs).orderBy("doc_id", "piece").collect():
        assert (r.piece, r.start) == (len(pieces[r.doc_id]), sum(map(len, pieces[r.doc_id]))) and 1 <= r.length <= 1024
        pieces[r.doc_id].append(np.frombuffer(r.ids, "<u4"))
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        assert np.concatenate(pieces[r.doc_id]).tolist() == ids
        assert all(len(p) == 1024 for p in pieces[r.doc_id][1:])
    packed = packing.pack_documents(docs).collect()
    assert len(packed) == sum(map(len, pieces.values()))
    for _, group in itertools.groupby(sorted(packed, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 1024
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_special_token_text_is_encoded_like_the_tokenizer(spark):
    row = spark.createDataFrame([(1, "a<|endoftext|> b")], "doc_id long, text string")
    assert 50256 in np.frombuffer(tokens.token_pieces(row).first().ids, "<u4")


def test_very_long_white_space_is_encoded_like_the_tokenizer(spark):
    from tokenizers import Tokenizer

    text = "a" + " " * 1_000_000 + "b\n" + "\t \n" * 100  # made up to go beyond the fast encoder's stack
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = tokens.token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("piece").collect()
    assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_is_dense_and_complete(seed):
    lengths = np.random.default_rng(seed).integers(1, 1025 if seed else 300, 5000)
    histogram = {int(x): int(n) for x, n in zip(*np.unique(lengths, return_counts=True), strict=True)}
    plan = packing.plan_packing(histogram, 1024)
    held = Counter()
    for filling, many in plan:
        assert sum(x * n for x, n in filling) <= 1024
        for x, n in filling:
            held[x] += n * many
    assert held == histogram
    assert sum(m for _, m in plan) <= 1.03 * max(lengths.sum() / 1024, (lengths > 512).sum()) + 1


def fewest_sequences(pieces, capacity):
    """The exact optimum for a few pieces: sets of pieces that fit together, by dynamic programming over subsets."""
    best = [(0, 0)] + [(len(pieces), capacity)] * (2 ** len(pieces) - 1)
    for chosen in range(1, len(best)):
        for i, size in enumerate(pieces):
            if chosen >> i & 1:
                full, used = best[chosen ^ 1 << i]
                best[chosen] = min(best[chosen], (full, used + size) if full and used + size <= capacity else (full + 1, size))
    return best[-1][0]


def test_packing_plan_against_the_exact_optimum():
    rng, extra = random.Random(8), 0
    for _ in range(40):
        pieces = [rng.randrange(1, 21) for _ in range(rng.randrange(1, 11))]
        plan = packing.plan_packing(Counter(pieces), 20)
        assert sum((Counter({x: n * many for x, n in filling}) for filling, many in plan), Counter()) == Counter(pieces)
        extra += sum(many for _, many in plan) - fewest_sequences(pieces, 20)
    assert extra <= 2


def test_fractional_fillings_cover_the_lengths_evenly():
    histogram = {600: 500, 400: 500, 300: 900, 100: 300}  # 600 + 400 and 300 * 3 + 100 fill 1000 without waste
    fillings = packing.solve_configurations(histogram, 1000)
    assert sum(fillings.values()) == pytest.approx(800, rel=0.02)
    for length, n in histogram.items():
        assert sum(amount * dict(filling).get(length, 0) for filling, amount in fillings.items()) == pytest.approx(n, rel=0.15)
    assert sum(many for _, many in packing.round_down(fillings, histogram)) > 0.85 * 800


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-2, 3, 5).astype(float).tolist()) for i in range(60)]
    vectors += [(60, None), (61, [1.0, None]), (62, [float("nan")] * 5), (63, [float("inf")] * 5), (64, []), (65, vectors[0][1])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    df = df.select("vec_id", topk.integer_weights(F.col("embedding"), 3).alias("w"))
    got = topk.top_k(df, "vec_id", "w", lambda key: key % 10 == 0, k=4, queries_per_pass=2)
    valid = {i: [int(3 * x) for x in v] for i, v in vectors if i < 60 or i >= 64}
    want = set()
    for q in (i for i in valid if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(valid[q], v, strict=False)), i) for i, v in valid.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:4], 1)}
    assert {tuple(r) for r in got.collect()} == want
    assert topk.top_k(df.limit(0), "vec_id", "w", lambda key: key % 10 == 0).count() == 0


def test_similar_documents_match_brute_force(docs):
    texts = rows_of(docs, "doc_id", "text")
    sets = {}
    for i, (text,) in texts.items():
        w = WORD.findall(text or "")
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    count = Counter(i for pair in links for i in pair)
    assert links
    got = rows_of(similar.similar_documents(docs), "doc_id", "class_id", "n_links")
    assert got == {i: (root[i], count[i]) for i in sets}
    assert similar.similar_documents(docs.limit(0)).count() == 0


def test_large_buckets_are_split_and_compared_in_blocks(spark, docs, monkeypatch):
    want = rows_of(similar.similar_documents(docs), "doc_id", "class_id", "n_links")
    monkeypatch.setattr(similar, "BLOCK", 2)
    monkeypatch.setattr(prefilter, "BITS", 8)  # too small for the members
    assert rows_of(similar.similar_documents(docs), "doc_id", "class_id", "n_links") == want


def test_split_buckets_keep_pairs_at_the_threshold(spark, monkeypatch):
    rng = random.Random(11)
    rows = []
    for i in range(0, 3000, 2):  # made-up pairs that share 50 of 62 shingles
        words = [f"w{rng.randrange(10**9)}" for _ in range(66)]
        rows += [(i, " ".join(words[:60])), (i + 1, " ".join(words[:54] + words[60:]))]
    monkeypatch.setattr(similar, "SPLIT_ABOVE", 1)
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).filter("n_links = 1").count()
    assert found >= 0.999 * len(rows)


def test_members_pass_whatever_their_number(spark, monkeypatch):
    rows = spark.range(3000).select("id", F.lit("x").alias("text"))
    members = rows.filter("id % 3 = 0").select("id")
    few = prefilter.likely_members(rows, members, "id")
    assert few.join(members, "id").count() == 1000 and few.count() < 1010
    monkeypatch.setattr(prefilter, "BITS", 1 << 10)
    assert sorted(prefilter.likely_members(rows, members, "id").collect()) == sorted(rows.filter("id % 3 = 0").collect())


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert rows_of(components.smallest_members(edges), "node", "root") == {
        **{i: (0,) for i in range(41)}, 100: (100,), 101: (100,)}


def test_mix_reaches_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", "c", "c", None]), rng.randrange(0, 60), 1.0) for i in range(3000)]
    df = spark.createDataFrame([*rows, (3000, "only", 0, None)], "doc_id long, source string, size long, quality double")
    got = mixing.mix_sources(df).collect()
    assert len(got) == 3001
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    total, want, open_ = 1.5 * sum(sizes.values()), {}, dict(zip([*sorted(s for s in sizes if s), None], itertools.cycle((3, 1, 2)), strict=False))
    while open_:
        level = (total - sum(want.values())) / sum(open_.values())
        full = [s for s, w in open_.items() if level * w >= 2 * sizes[s]]
        want |= {s: 2 * sizes[s] for s in full} if full else {s: level * w for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if s not in want}
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 30
    assert sorted(got, key=str) == sorted(mixing.mix_sources(df.repartition(3)).collect(), key=str)
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_sizes_are_word_counts(docs):
    got = rows_of(mixing.sized_documents(docs), "doc_id", "size")
    assert got == {i: (len(WORD.findall(t or "")),) for i, (t,) in rows_of(docs, "doc_id", "text").items()}


def test_shards_keep_equal_texts_together(docs):
    got = sharding.shard_documents(docs, 4).collect()
    texts = rows_of(docs, "doc_id", "text")
    assert len(got) == len(texts)
    where, slots = defaultdict(set), defaultdict(list)
    for r in got:
        assert r.size == len((texts[r.doc_id][0] or "").encode()) + 8
        where[texts[r.doc_id][0] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_schedule_is_balanced():
    sizes = {str(i): random.Random(i).randrange(1, 1000) for i in range(500)}
    loads = Counter()
    for unit, shard in sharding.schedule(sizes, 7).items():
        loads[shard] += sizes[unit]
    assert max(loads.values()) - min(loads.values()) <= 1000


@pytest.mark.parametrize("crowded", [10_000, 1, 3])
def test_repeats_match_brute_force(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    want, seen = {}, set()
    for i, (text,) in sorted(rows_of(docs, "doc_id", "text").items()):
        words = WORD.findall(text or "")
        gone = set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    assert sum(n for _, n, _ in want.values()) > 200
    assert rows_of(repeats.repeat_digest(docs), "doc_id", "n_words", "n_removed", "kept_sha256") == want
    for i, (text,) in rows_of(repeats.cut_repeats(docs), "doc_id", "text").items():
        assert hashlib.sha256(" ".join(WORD.findall(text or "")).encode()).hexdigest() == want[i][2]
    assert repeats.repeat_digest(docs.limit(0)).count() == 0


def test_common_passage_is_located_by_several_tasks(spark, monkeypatch):
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    passage = text(20)  # one window, made up for the test, with other words around it in every document
    docs = spark.createDataFrame([(i, f"{text(30)} {passage} {text(30)}") for i in range(80)], "doc_id long, text string").repartition(8)
    monkeypatch.setattr(repeats, "CROWDED", 20, raising=False)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spans = repeats.repeated_passages(docs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.doc_id, r.start, r.stop) for r in spans) == [(i, 30, 50) for i in range(1, 80)]
    assert len({r.task for r in spans}) > 1


def test_quality_counts_and_missing_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality.judge_quality(docs, none).collect():
        text = docs.filter(F.col("doc_id") == r.doc_id).first().text or ""
        words = WORD.findall(text)
        threes = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and r.kept == (not r.base_failed)
    assert quality.judge_quality(docs.limit(0), none).count() == 0


def test_models_without_examples(spark, docs):
    assert {r.score for r in toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()} == {0.0}
    assert {r.lang_pred for r in language.identify_language(docs, docs.limit(0)).collect()} == {"und"}


def test_held_out_accuracy(spark, data_dir_for):
    data = data_dir_for("sf0.01")
    known = spark.read.parquet(os.path.join(data, "documents.parquet")).select("doc_id", "lang")
    labels = spark.read.parquet(os.path.join(data, "labels.parquet"))
    tongues = queries.document_languages(spark, data).join(known, "doc_id").filter("held_out")
    assert tongues.filter("lang_pred = lang").count() >= 0.98 * tongues.count()
    toxic = queries.toxicity_scores(spark, data).join(labels, "doc_id").filter("held_out and toxic is not null")
    assert toxic.filter("predicted = toxic").count() >= 0.95 * toxic.count()
    judged = queries.quality_verdicts(spark, data).join(labels, "doc_id").filter("not base_failed and quality is not null")
    assert judged.filter("kept = (quality = 1)").count() >= 0.95 * judged.count()


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dir_for):
    import corpus_pipeline

    data = data_dir_for("odd")
    docs = spark.read.parquet(os.path.join(data, "documents.parquet")).withColumn("kept", F.lit("extra"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
        assert docs.count() > 500
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data).count() >= docs.count()


def test_pipeline_takes_any_column_names_and_empty_tables(spark, docs, data_dir_for):
    import corpus_pipeline

    names = ["times", "_cut", "a.b", "copy", "d", "c`"]  # made up to clash with names that stages use
    rows = docs.select("*", *[F.col("doc_id").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = materialize(stage(spark, rows, data_dir_for("odd")))
        assert out.columns == rows.columns and out.count() > 0
        assert all(len(set(r)) == 1 for r in out.select("doc_id", *[F.col(f"`{n.replace('`', '``')}`") for n in names]).collect())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows.limit(0), data_dir_for("odd")).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() >= rows.count()


def test_pipeline_ends_in_sequences_of_token_ids(spark, docs):
    import corpus_pipeline

    twice = docs.unionByName(docs.filter("doc_id % 2 = 0"))
    want = Counter(np.frombuffer(b"".join(r.ids for r in tokens.token_pieces(twice).collect()), "<u4").tolist())
    sequences = defaultdict(list)
    for r in sorted(corpus_pipeline.STAGES[-1][1](spark, twice, "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id])
        sequences[r.sequence_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert max(map(len, sequences.values())) <= 1024
    assert sum(map(Counter, sequences.values()), Counter()) == want


def test_pipeline_leaves_only_its_result(spark, data_dir_for):
    import corpus_pipeline

    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "clubfolio", "tables")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    packed = corpus_pipeline.run(spark, data_dir_for("odd"))
    assert packed.count() > 500
    assert len(set(os.listdir(folder)) - before) == 1
