"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept, and its result is written as
Parquet before the next one reads it. Languages come first, because later stages need not
look at texts without one; near-duplicates go before the searches that cost more per text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm.decontamination import without_passages
from ledgerline.llm.languages import fit_languages, identify_languages
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import without_personal_data
from ledgerline.llm.queries import tokenizer_path
from ledgerline.llm.simhash import group_near_duplicates
from ledgerline.llm.tables import stored

SEQUENCE_TOKENS = 2048
DOCUMENTS_AT_ONCE = 1_000  # whole texts are large rows: more of them in a batch only take memory


def _small_batches(spark: SparkSession) -> None:
    """Sets how many documents the session hands to a Python worker at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_AT_ONCE))


def _whole(docs: DataFrame) -> DataFrame:
    """The text and, in one column, the whole row, so that no column's name clashes with what an operator adds."""
    _small_batches(docs.sparkSession)
    return docs.select("text", F.struct("*").alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language; only texts that are null or have no letter go.

    If no document is labelled, languages cannot be told apart, and all texts with a letter stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(_whole(docs), model).where(F.size("lang_spans") > 0).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or one of those if several have it.

    Ids may be null or repeat, so every row gets a number of its own; rows without an id come last.
    """
    doc_id = F.col("row.doc_id")
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id, F.monotonically_increasing_id().alias("number"))
    numbered = stored(_whole(docs).withColumn("place", place), "numbered-documents")
    groups = group_near_duplicates(numbered, id_column="place", shingle_words=3, max_distance=2)
    copies = groups.where(F.col("place") != F.col("component_id")).select(F.col("place.number").alias("copy"))
    copies = stored(copies, "near-duplicates")
    return numbered.join(copies, F.col("place.number") == F.col("copy"), "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that disclose it masked; n_chars follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return without_personal_data(_whole(docs)).select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as pieces of token sequences, with their ids."""
    _small_batches(spark)
    return pack_documents(docs, tokenizer_path(), capacity=SEQUENCE_TOKENS, remembered_words=50_000)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
