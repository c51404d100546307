"""Removal of strings that repeat anywhere in a corpus, to the byte.

Every window of `length` bytes has an anchor: the smallest hash of the grams in it. Equal
windows have equal anchors, so neighbouring windows with one anchor travel together as a
piece of text, and only pieces whose anchor occurs again are looked at. Equal pieces are
counted, not compared. Of the different pieces with one anchor, the repeated windows come
from a Burrows-Wheeler transform (`intervals`). If an anchor has more pieces than a block
holds, they are cut again by anchors of longer grams, up to whole windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.filters import ShardedFilter, build_filters, mixed
from ledgerline.llm.intervals import groups_of_equal_strings
from ledgerline.llm.tables import stored

GRAM_SHARES = (0.4, 0.7, 0.9, 1.0)  # of the window's length; longer grams only for crowded anchors
SLICE = 1 << 19  # bytes hashed at once
LONGEST_PIECE = 1_024  # windows; longer pieces arise in text that repeats itself
BLOCK = 1 << 20  # bytes searched at once
APART = b"\xff"  # put between pieces; no UTF-8 text has this byte

_PLACE = ("id", "version", "base", "origin")  # a piece's text and first byte, and where the row it was cut from begins
_AT = np.uint64((1 << 20) - 1)  # the low bits of an anchor tell where its gram begins in the slice


class _Hashes:
    """Hashes of any part of a byte array, from sums of its bytes' values at their places."""

    FACTOR = 0x9E3779B97F4A7C15

    def __init__(self, most: int):
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = np.cumprod(np.full(most, self.FACTOR, np.uint64))
        self.inverses = np.cumprod(np.full(most + 1, pow(self.FACTOR, -1, 1 << 64), np.uint64))

    def sums(self, text: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[text] * self.powers[:len(text)])])

    def between(self, sums: np.ndarray, begins, ends) -> np.ndarray:
        at = self.inverses[begins] if isinstance(begins, slice) else self.inverses.take(begins)
        return mixed((sums[ends] - sums[begins]) * at)


def _slices(offsets: np.ndarray, length: int):
    """Stretches of whole texts of about SLICE bytes together; longer texts in overlapping parts."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        begin, end = int(offsets[row]), int(offsets[last])
        for at in range(begin, max(begin + 1, end - length + 1), SLICE):
            yield at, min(end, at + SLICE + length - 1)
        row = last


def _pieces(text: np.ndarray, ends: np.ndarray, length: int, gram: int, hashes: _Hashes):
    """Runs of windows with one anchor: first byte, number of windows, anchor, hash of the run's text, and
    whether the anchor's gram occurs again in the run, as it does wherever two of its windows are equal.

    `ends` are the ends of texts in the array; no window reaches across one.
    """
    windows = len(text) - length + 1
    if windows < 1:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2 + (np.empty(0, bool),)
    sums = hashes.sums(text)
    least = hashes.between(sums, slice(0, len(text) - gram + 1), slice(gram, None))
    least = (least & ~_AT) | np.arange(len(least), dtype=np.uint64)
    span, width = length - gram + 1, 1
    while width < span:  # the smallest hash of ever wider stretches, up to the window's
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.ones(windows + 2, bool)
    inside[[0, -1]] = False
    for end in ends[ends < len(text)].tolist():
        inside[max(0, end - length + 1) + 1:end + 1] = False
    changed = np.concatenate([[True], (least[1:] ^ least[:-1]) > _AT, [True]])
    firsts = np.flatnonzero(inside[1:-1] & (changed[:-1] | ~inside[:-2]))
    lasts = np.flatnonzero(inside[1:-1] & (changed[1:] | ~inside[2:]))
    counts = lasts - firsts + 1
    parts = -(-counts // LONGEST_PIECE)
    if len(parts) and parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        firsts = np.repeat(firsts, parts) + nth * LONGEST_PIECE
        counts = np.minimum(np.repeat(counts, parts) - nth * LONGEST_PIECE, LONGEST_PIECE)
    again = least[firsts] != least[firsts + counts - 1]
    return firsts, counts, mixed(least[firsts] & ~_AT), hashes.between(sums, firsts, firsts + counts + length - 1), again


def _anchored(texts: DataFrame, length: int, gram: int, known: ShardedFilter | None) -> DataFrame:
    """The pieces of all texts; with a filter, those whose anchor it may hold, else only their anchors.

    An anchor that a piece holds again is listed twice.
    """
    shared = known and texts.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        hashes = _Hashes(SLICE + length)
        for batch in batches:
            column = batch.column(batch.num_columns - 1).cast(pa.large_binary())
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            if offsets[-1] == offsets[0]:
                continue
            data = np.frombuffer(column.buffers()[2], np.uint8)
            for begin, end in _slices(offsets, length):
                low, high = np.searchsorted(offsets, [begin, end], "right")
                firsts, counts, anchors, digests, again = _pieces(data[begin:end], offsets[low:high] - begin, length, gram, hashes)
                if shared is None:
                    yield pa.record_batch({"key": np.concatenate([anchors, anchors[again]]).view(np.int64)})
                    continue
                some = shared.value.may_hold(0, anchors)
                firsts = firsts[some] + begin
                rows = np.searchsorted(offsets, firsts, "right") - 1
                places = [batch.column(i).take(pa.array(rows)) for i in range(2)]
                origin = batch.column(2).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*places, pa.array(origin.to_numpy() + firsts - offsets[rows]), origin,
                     pa.array(counts[some].astype(np.int32)), pa.array(again[some]),
                     pa.array(anchors[some].view(np.int64)), pa.array(digests[some].view(np.int64))],
                    names=[*_PLACE, "windows", "again", "key", "digest"],
                )

    if known is None:
        return texts.mapInArrow(run, "key long")
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, version long, base long, origin long, windows int, again boolean, key long, digest long")


def _repeated_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of the windows that begin earlier in another piece with the same key, or in the same one.

    Columns key, id, version, base and text (of at least `length` bytes); a key's pieces fit a block.
    """

    def search(table: pa.Table):
        texts = table["text"].combine_chunks().cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1])
        joined = np.frombuffer(b"".join(t + APART for t in texts.to_pylist()), np.uint8)
        begins = np.cumsum(sizes + 1) - sizes - 1
        whole = np.zeros(len(joined) + 1, np.int64)  # where windows that fit their piece begin
        whole[begins] = 1
        whole[begins + sizes - length + 1] = -1
        whole = np.cumsum(whole[:-1]) > 0
        rows, groups = groups_of_equal_strings(joined, length)
        first = np.minimum.reduceat(np.where(whole[rows], rows, len(joined)), groups)
        later = np.zeros(len(joined) + 2, np.int8)
        later[rows + 1] = whole[rows] & (rows != np.repeat(first, np.diff(np.append(groups, len(rows)))))
        edges = np.diff(later)  # pieces end in bytes where no window begins, so no run spans two
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + length - 1
        owner = np.searchsorted(begins, starts, "right") - 1
        taken = pa.array(owner)
        base = table["base"].take(taken).to_numpy() - begins[owner]
        return pa.RecordBatch.from_arrays(
            [table["id"].combine_chunks().take(taken), table["version"].combine_chunks().take(taken),
             pa.array(base + starts), pa.array(base + ends)], names=["id", "version", "start", "end"],
        )

    def run(batches):
        held, size = [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            volume = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(4)))])
            for a, b in zip(bounds, bounds[1:]):
                if size >= BLOCK and held[-1].column(0)[-1].as_py() != keys[a]:
                    yield search(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size += int(volume[b] - volume[a])
        if held:
            yield search(pa.Table.from_batches(held))

    kind = pieces.schema["id"].dataType.simpleString()
    ordered = pieces.select("key", "id", "version", "base", "text").repartition("key").sortWithinPartitions(
        "key", "id", "version", "base"
    )
    return ordered.mapInArrow(run, f"id {kind}, version long, start long, end long")


def _repeated_spans(texts: DataFrame, length: int, shares: tuple[float, ...]) -> DataFrame:
    """Spans (id, version, start, end) of every window of the texts that also begins earlier."""
    gram = max(1, round(length * shares[0]))
    keys = _anchored(texts, length, gram, None).groupBy("key").count().where("count > 1")
    known = build_filters(stored(keys.select(F.lit(0).alias("shard"), "key"), "repeated-anchors"))
    pieces = stored(_anchored(texts, length, gram, known), "repeated-pieces")

    place, extent = F.struct(*_PLACE), F.col("windows") + length - 1
    kinds = pieces.groupBy("key", "digest", "windows").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), F.bool_or("again").alias("again")
    )
    kinds = stored(kinds, "distinct-pieces")
    copied = kinds.where("copies > 1").select("key", "digest", "windows", "first")
    copies = pieces.join(copied, ["key", "digest", "windows"]).where(place != F.col("first")).select(
        "id", "version", F.col("base").alias("start"), (F.col("base") + extent).alias("end")
    )

    sizes = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.sum(extent).alias("bytes"), F.bool_or("again").alias("again"))
    unlike = kinds.drop("again").join(sizes.where("kinds > 1 or again"), "key").select("first.*", extent.alias("size"), "key", "bytes")
    wanted = unlike.groupBy("id", "version", "origin").agg(F.collect_list(F.struct("base", "size", "key", "bytes")).alias("parts"))
    wanted = wanted.select(F.col("id").alias("of"), F.col("version").alias("in"), "origin", "parts")
    parts = texts.join(wanted, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("in")) & (F.col("base") == F.col("origin")))
    parts = parts.select("id", "version", "origin", "text", F.explode("parts").alias("part"))
    cut = F.substring("text", (F.col("part.base") - F.col("origin") + 1).cast("int"), F.col("part.size").cast("int"))
    cut = parts.select("part.key", "part.bytes", "id", "version", "part.base", cut.alias("text"))
    cut = stored(cut.dropDuplicates(["key", "id", "version", "base"]), "pieces-to-compare")

    crowded = F.col("bytes") > BLOCK
    if len(shares) == 1 or cut.where(crowded).isEmpty():
        return copies.union(_repeated_windows(cut, length))
    further = _repeated_spans(cut.where(crowded).select("id", "version", "base", "text"), length, shares[1:])
    return copies.union(_repeated_windows(cut.where(~crowded), length)).union(further)


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100
) -> DataFrame:
    """Each document's UTF-8 text without the bytes of strings of `length` bytes that also begin earlier.

    Earlier means in a document with a smaller id, or before in the same one; strings that
    overlap count, and what is repeated is judged on the whole texts, not on what is left.
    Columns: the id, n_bytes, removed (spans start, end, joined where they touch) and kept
    (the remaining bytes, which may begin or end inside a character). Null texts count as
    empty, and a null id as the smallest. Of different texts with one id, that with the
    smaller hash comes first; repeated rows are one document, and each of them is returned.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.lit(0).cast("long").alias("base"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
    )
    spans = _repeated_spans(texts, length, GRAM_SHARES)
    removed = spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            ids, texts, spans = batch.columns
            gone, kept = [], []
            for text, some in zip(texts.to_pylist(), spans.to_pylist()):
                runs: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in some or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                cuts = [0, *(at for r in runs for at in r), len(text)]
                gone.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            sizes = pc.binary_length(texts).cast(pa.int64())
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [ids, sizes, pa.array(gone, spans_type), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "removed", "kept"],
            )

    removed = removed.select(F.col("id").alias("of"), F.col("version").alias("in"), "spans")
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("in"))
    joined = texts.join(removed, same, "left").select("id", "text", "spans")
    schema = f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return joined.mapInArrow(run, schema).withColumnRenamed("id", id_column)
