"""Jobs of this package over a folder of Parquet tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfolio.llm import (exact, language, lexical, mixing, packing, quality, repeats, sharding, similar, topk, toxicity, url_filter,
                           whitening)

#: Sites that the crawl takes or leaves, and host names that are left wherever they appear.
URL_RULES = [
    url_filter.site_rule("org/", "allow"),
    url_filter.site_rule("example.org/es/", "block"),
    url_filter.site_rule("example.org/en/1", "block"),
    url_filter.site_rule("com/fr/", "allow"),
    url_filter.site_rule("com/de/", "block"),
    *[url_filter.Rule(glob, "block", None) for glob in ("*spam*", "*casino*", "*-pills*", "*.adult-*", "*.porn*")],
]
SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a crawl takes each page, judged by its URL: page_id, host, path, rule, verdict."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), "url", URL_RULES).drop("url")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' token pieces in sequences of 1024: see ``packing.packing_digest``."""
    return packing.packing_digest(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector: query_id, rank, vec_id, score."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.integer_weights(F.col("embedding")).alias("w"))
    return topk.top_k(vectors, "vec_id", "w", lambda key: key % 100 == 0, k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of each document: see ``mixing.mix_sources``."""
    return mixing.mix_sources(mixing.sized_documents(_table(spark, data_dir, "documents")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24, near equal in bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document: see ``quality.judge_quality``."""
    return quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: see ``language.identify_held_out``."""
    return language.identify_held_out(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: see ``toxicity.score_held_out``."""
    return toxicity.score_held_out(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document: see ``similar.similar_documents``."""
    return similar.similar_documents(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What substring deduplication leaves of every document: doc_id, n_words, n_removed, kept_sha256."""
    return repeats.repeat_digest(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item by its words: see ``lexical.search_documents``."""
    return lexical.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 first whitened components of every vector: see ``whitening.whiten``.

    deviation is a long here, and null where it exceeds one.
    """
    whitened = whitening.whiten(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts: see ``exact.mark_copies``.

    Half of the documents, by a hash of their id, count as the stored batch
    that the other half is compared with.
    """
    docs = _table(spark, data_dir, "documents")
    return exact.mark_copies([docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half) for half in (0, 1)])
