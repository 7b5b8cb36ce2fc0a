"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rivulet.llm import (byte_bpe, decontaminate, lattice_lm, near_text, near_vectors, page_archive, quality, slots,
                         top_products, toxicity, turn_repair, word_piece)
from rivulet.llm.labelled import remainder, training_rows
from rivulet.session import job_dir, table_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_text.near_duplicates(_table(spark, base, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and near-duplicate class of every embedding."""
    return near_vectors.near_duplicates(_table(spark, base, "embeddings"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out from the fit."""
    docs, fold = _table(spark, base, "documents"), remainder("doc_id", 5)
    model = toxicity.fit(training_rows(docs, _table(spark, base, "labels"), "toxic", fold != 0))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 is held out from the fit."""
    docs, fold = _table(spark, base, "documents"), remainder("doc_id", 4)
    model = quality.fit(training_rows(docs, _table(spark, base, "labels"), "quality", fold != 2))
    scored = quality.score(docs, model)
    return scored.select("doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """The shard of every document and its position there; all shards hold about the same number of bytes."""
    records = slots.with_slots(_table(spark, base, "documents"))
    stored = slots.store_map(slots.slot_map(records, shards), job_dir(spark, "slot_map"), version=1)
    placed = slots.assign(records, stored)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """What WARC archives of all pages hold, read back; stored payloads are measured anew."""
    held = page_archive.archived(_table(spark, base, "pages"), job_dir(spark, "warc"))
    stored = F.col("record_type") == "response"
    return held.select(
        page_archive.page_id("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page_archive.page_id("refers_to").alias("refers_to"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = _ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, base, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.col("tokens_sha256").alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """The number of words and word pieces of every document."""
    return word_piece.token_counts(_table(spark, base, "documents"), *word_piece.from_byte_pieces(_ranks()))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = decontaminate.contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _scored_pieces() -> list[tuple[str, float]]:
    """The ordinary pieces of the subword vocabulary with their scores."""
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in plain]


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document; fold 1 of 5 is held out from the model."""
    scored = lattice_lm.score(_table(spark, base, "documents"), _scored_pieces(), remainder("doc_id", 5) != 1, F.col("lang"))
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def best_embedding_products(spark: SparkSession, base: str) -> DataFrame:
    """The five embeddings with the largest inner product with every fiftieth one."""
    return top_products.top_products(_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def _line_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, joined by line ends, as they pass; rows come sorted."""
    now, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if conversation == now:
                digest.update(b"\n" + line.encode())
                continue
            if digest:
                done.append((now, digest.hexdigest()))
            now, digest = conversation, hashlib.sha256(line.encode())
        yield pa.record_batch([pa.array([d[i] for d in done], kind) for i, kind in enumerate((batch.schema.types[0], pa.string()))], ["conv_id", "digest"])
    if digest:
        yield pa.record_batch([pa.array([now]), pa.array([digest.hexdigest()])], ["conv_id", "digest"])


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns of every conversation in ``turns``."""
    report, repaired = turn_repair.repair(turns)
    kind = repaired.schema["conv_id"].dataType.simpleString()
    lines = repaired.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "place")
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    digests = lines.mapInArrow(_line_digests, f"conv_id {kind}, digest string")
    return report.join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
