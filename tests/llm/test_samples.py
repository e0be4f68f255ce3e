"""Samples of labelled documents have their full size and don't change."""

from collections import Counter

from pyspark.sql import functions as F

from clubfolio.llm.samples import labelled_texts


def test_sample_of_common_and_rare_labels(spark):
    ids = spark.range(60_000).select(F.col("id").alias("doc_id"))
    docs = ids.withColumn("text", F.when(F.col("doc_id") != 7, F.concat(F.lit("text "), "doc_id")))
    label = F.when(F.col("doc_id") < 50, "rare").when(F.col("doc_id") < 400, "some").when(F.col("doc_id") < 59_000, "common")
    sample = labelled_texts(docs, ids.withColumn("kind", label), "kind", 300)
    count = Counter(kind for _, kind in sample)
    assert count == {"common": 300, "some": 300, "rare": 49} and len(set(sample)) == len(sample)
    assert sorted(sample) == sorted(labelled_texts(docs.repartition(5), ids.withColumn("kind", label).repartition(9), "kind", 300))
    assert labelled_texts(docs, ids.withColumn("kind", label).limit(0), "kind", 300) == []
