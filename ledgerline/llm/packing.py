"""Packing of documents into token sequences of one length, by multiway differencing.

Whole windows are cut from long documents first. The remainders are gathered into
groups worth `group_windows` windows and divided by the Karmarkar-Karp method: every
piece starts as a partition of its own, and the two partitions with the largest
imbalance are merged so that the fullest window of one meets the emptiest of the other.
A few of a group's documents are cut fine so that small pieces level the windows.
When a window exceeds the capacity all the same, the group gets one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from ledgerline.llm.tokens import ID_BYTES, word_encoder

ROWS_PER_BATCH = 2_000


class Piece(NamedTuple):
    """A run of one document's ids; cutting it copies nothing."""

    document: object
    document_ids: bytes
    start: int
    length: int

    @property
    def ids(self) -> bytes:
        return self.document_ids[self.start * ID_BYTES:(self.start + self.length) * ID_BYTES]

    @property
    def document_tokens(self) -> int:
        return len(self.document_ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            self._replace(length=length),
            self._replace(start=self.start + length, length=self.length - length),
        )


def differencing(lengths: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Divides the lengths (by position) among `windows` windows of nearly equal load, fullest first."""
    empty = [(0, ())] * (windows - 1)
    heap = [(-n, i, [(n, (i,)), *empty]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        merged = [(m + n, a + b) for (m, a), (n, b) in zip(one, reversed(other))]
        merged.sort(key=lambda window: -window[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], made, merged))
        made += 1
    return [(load, list(members)) for load, members in heap[0][2]] if heap else []


def _levelled(pieces: list[Piece], share: int, largest: int) -> list[Piece]:
    """Cuts the longest pieces fine until `share` tokens lie in pieces of at most `largest`."""
    pieces, fine = sorted(pieces, key=lambda p: p.length), []
    while share > 0 and pieces:
        rest, size = pieces.pop(), largest
        share -= rest.length
        while rest.length > size:
            part, rest = rest.cut(size)
            fine.append(part)
            size = size * 4 // 5 if size > 8 else largest
        fine.append(rest)
    return pieces + fine


def pack_group(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """The windows of one group, each a list of pieces of at most `capacity` ids together."""
    total = sum(p.length for p in pieces)
    windows = -(-total // capacity)
    if windows > 1:
        pieces = _levelled(pieces, share=total // 8, largest=max(1, capacity // 16))
    while True:
        packed = differencing([p.length for p in pieces], windows)
        if not packed or packed[0][0] <= capacity:
            break
        windows += 1
    for _, members in packed:
        if members:
            yield [pieces[i] for i in members]


def windows_of(
    documents: Iterator[tuple[object, bytes]], capacity: int, group_windows: int, slack: int
) -> Iterator[list[Piece]]:
    """Windows of a stream of documents; holds one group of at most group_windows * capacity ids."""
    goal, group, gathered = group_windows * (capacity - slack), [], 0
    for document, ids in documents:
        rest = Piece(document, ids, 0, len(ids) // ID_BYTES)
        while rest.length >= capacity:
            full, rest = rest.cut(capacity)
            yield [full]
        while rest.length:
            part, rest = rest.cut(min(rest.length, goal - gathered))
            group.append(part)
            gathered += part.length
            if gathered == goal:
                yield from pack_group(group, capacity)
                group, gathered = [], 0
    if group:
        yield from pack_group(group, capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    group_windows: int = 16,
    slack: int = 6,
    remembered_words: int = 1_000_000,
) -> DataFrame:
    """One row per piece of a document, with the sequence and the offset at which it lies.

    Columns: the document's id, start (its ids before the piece), length, doc_tokens,
    sequence_id, offset (gapless from 0 in each sequence) and ids (binary, little-endian
    unsigned 32-bit). Each document's ids end with `end_id`; a null or empty text is that
    id alone. Repeated rows are packed each on their own, an empty table gives no rows,
    and other columns are left out. Every task packs its own rows without a shuffle and
    pads less than one window for lack of more documents. Python workers that go on to
    other work should remember fewer words, which takes less memory and more time.
    """

    def run(batches):
        encoder, end = word_encoder(tokenizer_path, remembered_words), end_id.to_bytes(ID_BYTES, "little")
        documents = (
            (document.as_py(), encoder.encode(text.as_py()) + end)
            for batch in batches
            for document, text in zip(batch.column(0), batch.column(1))
        )
        first, rows = TaskContext.get().partitionId() << 40, []
        for number, window in enumerate(windows_of(documents, capacity, group_windows, slack)):
            offset = 0
            for p in window:
                rows.append((p.document, p.start, p.length, p.document_tokens, first + number, offset, p.ids))
                offset += p.length
            if len(rows) >= ROWS_PER_BATCH:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    kind = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField(id_column, kind),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")),
        T.StructField("ids", T.BinaryType()),
    ])
    names = schema.names

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)

    return docs.select(id_column, F.col(text_column).alias("_text")).mapInArrow(run, schema)
