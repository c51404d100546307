"""One query per operator, over a folder of Parquet tables.

Each query applies its operator to a whole table and returns digests of what the
operator made (counts, checksums, group ids), so that results can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm.decontamination import documents_with_passages
from ledgerline.llm.languages import fit_languages, identify_languages
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import KINDS, with_personal_data
from ledgerline.llm.repeats import without_repeats
from ledgerline.llm.sharding import shuffle_into_shards
from ledgerline.llm.simhash import group_near_duplicates
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.vectors import group_similar_vectors
from ledgerline.llm.warc import read_archives, write_archives
from ledgerline.session import new_run_folder

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 1024 tokens."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_path(), limit=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens; one row per piece."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_path(), capacity=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written to compressed files in id order and read back."""
    stored = new_run_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), stored, tokenizer_path(), end_id=2)
    read = read_token_files(spark, stored)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its digest and record type."""
    stored = new_run_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), stored)
    return read_archives(spark, stored).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot after a uniform shuffle of whole documents into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(_table(spark, folder, "documents"), shards=40, seed=0).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    )
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it begins."""
    return documents_with_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of their places, and all protected spans."""
    found = with_personal_data(_table(spark, folder, "documents"))
    spans = F.col("personal_data")

    def count_of(kind: str):
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(some):
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *map(count_of, KINDS[:4]),
        F.sha2(listed(F.filter(spans, lambda s: s.kind != "term")), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to others of its label with a cosine of 0.93 or more, and its group."""
    return group_similar_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that begin earlier in the corpus: what was removed, and a digest of the rest."""
    return without_repeats(_table(spark, folder, "documents"), length=100).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
