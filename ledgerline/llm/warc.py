"""WARC archives: one gzip member per record, written and read back sequentially.

A record whose payload another record holds already is a revisit: it keeps the HTTP
header and refers to the other record. The reader inflates each member piece by piece,
frames the block by its Content-Length and verifies the block and payload digests.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerline.llm import files
from ledgerline.llm.tables import stored

END = b"\r\n\r\n"
READ = 1 << 16
ROWS_PER_BATCH = 200
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """What a record's WARC and HTTP headers say, and its payload (empty for a revisit)."""

    record_id: str
    record_type: str
    target_uri: str
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes


def sha1_base32(*parts: bytes) -> str:
    digest = hashlib.sha1()
    for part in parts:
        digest.update(part)
    return base64.b32encode(digest.digest()).decode()


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; a revisit of `refers_to` if that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = payload if refers_to is None else b""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        f"WARC-Block-Digest: sha1:{sha1_base32(http, body)}",
        f"Content-Length: {len(http) + len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    member = zlib.compressobj(level=6, wbits=31)
    return member.compress("\r\n".join(head).encode() + END) + member.compress(http + body + END) + member.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _members(source: BinaryIO) -> Iterator[bytearray]:
    """The content of each gzip member, inflated as it is read."""
    data = source.read(READ)
    while data:
        member, content = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            if not data and not (data := source.read(READ)):
                raise OSError("the archive ends within a record")
            content += member.decompress(data)
            data = member.unused_data
        yield content
        data = data or source.read(READ)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order; fails on a wrong length or digest."""
    for content in _members(source):
        head_end = content.find(END)
        fields = _fields(bytes(content[:head_end]))
        begin, length = head_end + len(END), int(fields["content-length"])
        block = bytes(content[begin:begin + length])
        if head_end < 0 or len(block) != length or content[begin + length:] != END:
            raise OSError(f"{fields.get('warc-record-id')}: the block is not as long as its header says")
        if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}":
            raise OSError(f"{fields['warc-record-id']}: the block digest is wrong")
        http, _, payload = block.partition(END)
        digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
        if kind == "response" and sha1_base32(payload) != digest:
            raise OSError(f"{fields['warc-record-id']}: the payload digest is wrong")
        refers_to = fields.get("warc-refers-to")
        yield Record(
            _bare(fields["warc-record-id"]), kind, fields["warc-target-uri"], refers_to and _bare(refers_to),
            digest, int(_fields(http)["content-length"]), payload,
        )


def _bare(record_uri: str) -> str:
    return record_uri.strip("<>").removeprefix("urn:record:")


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html"
) -> None:
    """Writes one record per row to archives in a new folder of shared storage, one per task.

    Of rows with equal payloads the one with the largest id is the response and the others
    revisit it; rows that share that id are all responses. A null payload counts as empty,
    and empty payloads are equal too. A null address becomes the record's own URN. An
    empty table gives no archives, and other columns are left out. `archives` in the
    folder names the files of the tasks that ended, with their record counts.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(uri_column).alias("uri"),
        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # Stored, so that Spark knows its size when it plans the join with the payloads.
    copies = stored(
        rows.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "warc-copies",
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        name, records, out = files.unique_name(TaskContext.get().partitionId(), ".warc.gz"), 0, None
        for batch in batches:
            out = out or files.create(f"{folder}/warc/{name}")
            for key, uri, payload, refers_to in zip(*batch.columns):
                key = str(key.as_py())
                uri = quote(uri.as_py(), safe="%/:=&?~#+!$,;'@()*[]") if uri.is_valid else f"urn:record:{key}"
                out.write(record_bytes(key, uri, payload.as_py(), refers_to.as_py(), date))
                records += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [records]})

    refers_to = F.when(F.col("first") != F.col("id"), F.col("first").cast("string"))
    joined = rows.join(copies, "digest", "left").select("id", "uri", "payload", refers_to.alias("refers_to"))
    joined.mapInArrow(run, "file string, records long").write.parquet(f"{folder}/archives")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder, with the columns of Record."""

    def run(batches):
        rows = []
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with files.open_stream(f"{folder}/warc/{file}") as source:
                    for record in read_records(source):
                        rows.append(record)
                        if len(rows) == ROWS_PER_BATCH:
                            yield batch_of(rows)
                            rows = []
        if rows:
            yield batch_of(rows)

    schema = T.StructType([
        T.StructField(name, {"payload_bytes": T.LongType(), "payload": T.BinaryType()}.get(name, T.StringType()))
        for name in Record._fields
    ])
    names, kinds = schema.names, [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in schema.names]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return spark.read.parquet(f"{folder}/archives").select("file").mapInArrow(run, schema)
