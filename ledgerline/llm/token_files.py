"""Token ids of a corpus in compressed files that give short documents quickly.

Each document's ids (little-endian unsigned 32-bit) are one zstandard frame, compressed
with a dictionary shared by all files, since short documents compress badly alone. A
folder holds `tokens/part-*.zst` (frames one after another), `dictionary-<hash>` and
`index`, a Parquet table with each document's file, place, id count and dictionary hash.
Files follow the order of the document ids, and so do the frames in each file.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ledgerline.llm import files
from ledgerline.llm.tokens import ID_BYTES, word_encoder

LEVEL = 3
ROWS_PER_BATCH = 500


def train_dictionary(
    docs: DataFrame, tokenizer_path: str, text_column: str, sample_docs: int, longest_chars: int, size: int
) -> bytes:
    """A dictionary fitted on the ids of at most `sample_docs` short documents; empty if they are too few."""
    import zstandard

    def run(batches):
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([encoder.encode(t.as_py()) for t in batch.column(0)], pa.binary())], names=["ids"]
            )

    short = docs.where(F.length(text_column).between(1, longest_chars)).select(F.col(text_column).alias("_text"))
    sample = [bytes(r.ids) for r in short.limit(sample_docs).mapInArrow(run, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, sample, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(content: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 2,
    sample_docs: int = 1_000,
    longest_sample_chars: int = 8_000,
    dictionary_bytes: int = 65_536,
) -> None:
    """Writes the ids of every document, each followed by `end_id`, to a new folder in shared storage.

    A null text counts as empty and gives `end_id` alone. Repeated rows are each written,
    an empty table gives an empty index, and other columns are left out. A task that is
    run again writes a file of its own; the index names only those of the tasks that ended.
    """
    import zstandard

    content = train_dictionary(docs, tokenizer_path, text_column, sample_docs, longest_sample_chars, dictionary_bytes)
    digest = hashlib.sha256(content).hexdigest()
    with files.create(f"{folder}/dictionary-{digest}") as out:
        out.write(content)

    def run(batches):
        encoder, end = word_encoder(tokenizer_path), end_id.to_bytes(ID_BYTES, "little")
        dictionary = _dictionary(content)
        if dictionary:
            dictionary.precompute_compress(level=LEVEL)  # else it is prepared anew for every frame
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
        part = TaskContext.get().partitionId()
        name, place, before = files.unique_name(part, ".zst"), 0, 0
        with files.create(f"{folder}/tokens/{name}") as out:
            for batch in batches:
                rows = []
                for text in batch.column(1):
                    ids = encoder.encode(text.as_py()) + end
                    frame = compressor.compress(ids)
                    out.write(frame)
                    n = len(ids) // ID_BYTES
                    rows.append((name, part, place, len(frame), before, n, digest))
                    place, before = place + len(frame), before + n
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), *map(pa.array, zip(*rows))], names=schema.names
                    )

    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("file", T.StringType()),
        *(T.StructField(c, T.LongType()) for c in ("part", "place", "size", "start_in_file", "n_tokens")),
        T.StructField("dictionary", T.StringType()),
    ])
    ordered = docs.select(id_column, F.col(text_column).alias("_text")).repartitionByRange(id_column)
    ordered = ordered.sortWithinPartitions(id_column, "_text")
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/index")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with `start`: the ids of all documents before each one."""
    index = spark.read.parquet(f"{folder}/index")
    # One row per file, so the running sum over all of them is small.
    files_in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        index.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
        .select("part", F.coalesce(F.sum("_n").over(files_in_order), F.lit(0)).alias("_before"))
    )
    return index.join(before, "part").withColumn("start", F.col("_before") + F.col("start_in_file")).drop("_before")


def read_token_files(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """Documents read back from the files: id, start, n_tokens and ids (binary).

    Pass some rows of `read_token_index` to read only those documents.
    """
    import zstandard

    index = read_token_index(spark, folder) if index is None else index
    id_column = next(c for c in spark.read.parquet(f"{folder}/index").columns)

    def run(batches):
        opened, name, decompressors = None, None, {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part, found = batch.slice(at, ROWS_PER_BATCH), []
                for file, place, size, digest in zip(*(part.column(i).to_pylist() for i in range(3, 7))):
                    if file != name:
                        if opened:
                            opened.close()
                        opened, name = files.open_file(f"{folder}/tokens/{file}"), file
                    if digest not in decompressors:
                        with files.open_stream(f"{folder}/dictionary-{digest}") as stored:
                            content = stored.read()
                        if hashlib.sha256(content).hexdigest() != digest:
                            raise OSError(f"{folder}: dictionary {digest} is damaged")
                        decompressors[digest] = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
                    opened.seek(place)
                    found.append(decompressors[digest].decompress(opened.read(size)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(3)), pa.array(found, pa.binary())], names=schema.names
                )
        if opened:
            opened.close()

    schema = T.StructType([
        T.StructField(id_column, index.schema[id_column].dataType),
        T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])
    return index.select(id_column, "start", "n_tokens", "file", "place", "size", "dictionary").mapInArrow(run, schema)
