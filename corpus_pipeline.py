"""From raw documents to packed training sequences, in five stages.

Every stage takes a session, the documents that the stage before left, and the
folder with the other tables.  Its result is written as Parquet in the shared
folder and read again by the next one, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfolio.llm import mixing, packing, quality, repeats, similar
from clubfolio.sources.sinks import stored_result


def _column(name: str, table: str = "d") -> Column:
    """A column of an aliased table, whatever characters its name has."""
    return F.col(f"{table}.`{name.replace('`', '``')}`")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Null and empty texts have too few words and go.  Without labels only the
    counting rules decide; an empty table stays empty.
    """
    return quality.good_documents(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of copies and near copies.

    Null and empty texts are copies of none and stay; an empty table stays empty.
    """
    return similar.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of texts that stand in an earlier one, and count their characters anew.

    No document goes: a text that is all repeats becomes empty, and null stays
    null.  An empty table stays empty.
    """
    cut = repeats.cut_repeats(docs.select("doc_id", "text")).alias("c")
    new = {"text": F.col("c.text"), "n_chars": F.length("c.text").cast("long")}
    return docs.alias("d").join(cut, F.col("d.doc_id") == F.col("c.doc_id")).select(
        [new.get(name, _column(name)).alias(name) for name in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target weights; a document drawn twice is there twice.

    Documents without words, null texts among them, are never drawn.  A null
    source is a source of its own; an empty table stays empty.
    """
    drawn = mixing.mix_sources(mixing.sized_documents(docs.select("doc_id", "text", "source"))).filter("taken > 0")
    copies = drawn.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy")).alias("m")
    return docs.alias("d").join(copies, F.col("d.doc_id") == F.col("m.doc_id")).select([_column(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1024.

    A null or empty text is one piece with only the end id; an empty table gives
    no sequences.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


@stored_result
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces with their token ids.

    A stage's intermediate tables are removed when its result is written, and
    the results of all stages but the last at the end.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = stored_result(stage)(spark, docs, data_dir)
    return STAGES[-1][1](spark, docs, data_dir)
