"""A training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before it kept, as a table in the
cluster's shared folder, so a failed run can go on from the last table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import byte_bpe, decontaminate, near_text, quality, toxicity
from rivulet.llm.labelled import training_rows
from rivulet.llm.storage import saved
from rivulet.session import table_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose form is that of ordinary text."""
    model = quality.fit(training_rows(docs, _table(spark, sf_dir, "labels"), "quality", F.lit(True)))
    return quality.good(docs, model)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language, learnt from all documents so that stages before this one don't thin out the examples."""
    examples = training_rows(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), "toxic", F.lit(True))
    return toxicity.clean(docs, toxicity.fit(examples))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near-duplicates.

    Repeated rows count as one.  A document without an id gives way to any other
    of its class.  Texts without words (null, empty) stay; an empty table gives one.
    """
    stand_in = F.expr("(xxhash64(text) & 4611686018427387903) + 4611686018427387904")
    rows = docs.dropDuplicates(["doc_id", "text"]).withColumn("_id", F.coalesce("doc_id", stand_in))
    dropped = near_text.near_duplicates(rows, "_id").where(~F.col("kept")).select("_id").distinct()
    return rows.join(dropped, "_id", "left_anti").select(docs.columns)


def untested_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    found = decontaminate.contamination(docs, _table(spark, sf_dir, "benchmark"))
    dropped = found.where("n_hit > 0").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, with the text decoded from them as a check."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", untested_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the encoded corpus."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
