"""Near-duplicate documents by SimHash, with candidates pruned on a ring of segments.

A fingerprint is cut into a ring of segments. If two fingerprints differ in at most t of
their bits, then from some segment on, every chain of consecutive segments stays within
its proportional share of t. The first segments of such a chain have a share below one
bit and so are equal: they are the join key. The longer chains are checked segment by
segment, the last of them being the whole fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import stored

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles (repeats included), as an unsigned 64-bit number."""
    import xxhash

    words = text.encode().lower().split() if text else []  # both affect ASCII only
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], SEED) for a, b in zip(begins.tolist(), ends[width - 1:].tolist())], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        octets = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Each document's id and `print`, its fingerprint as a signed 64-bit number."""

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], names=[id_column, "print"])

    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("print", T.LongType())])
    return docs.select(id_column, F.col(text_column).alias("_text")).mapInArrow(run, schema)


def _mask(first: int, count: int, segments: int) -> int:
    """The bits of `count` segments of the ring from `first` on, as a signed number."""
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    mask = 0
    for s in (i % segments for i in range(first, first + count)):
        mask |= (1 << edges[s + 1]) - (1 << edges[s])
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _within_shares(difference: Column, first: int, lead: int, segments: int, distance: int) -> Column:
    """Whether every chain from segment `first` on differs by no more than its share."""
    checks = [
        F.bit_count(difference.bitwiseAND(F.lit(_mask(first, n, segments)))) <= n * distance // segments
        for n in range(lead + 1, segments + 1)
    ]
    held = checks[0]
    for check in checks[1:]:
        held = held & check
    return held


def links_within(prints: DataFrame, distance: int, segments: int = 5, full_bucket: int = 1_000) -> DataFrame:
    """Links `a`, `b` that join exactly the fingerprints connected by steps of at most `distance` bits.

    `prints` has distinct fingerprints in the column print; `distance` is even. Buckets of
    up to `full_bucket` fingerprints with one key are joined pair by pair. In larger ones,
    each fingerprint meets the others at midpoints: two differ by at most `distance` bits
    if and only if both lie within half of it from a common one.
    """
    if distance % 2 or not 0 <= distance < segments:
        raise ValueError("distance must be even and smaller than the number of segments")
    lead = -(-segments // distance) - 1 if distance else segments - 1
    keyed = prints.select("print", F.explode(F.array(*(
        F.struct(F.lit(i).alias("first"), F.col("print").bitwiseAND(F.lit(_mask(i, lead, segments))).alias("key"))
        for i in range(segments)
    ))).alias("k")).select("print", "k.*")
    sizes = keyed.groupBy("first", "key").count().where(F.col("count") > 1)
    shared = stored(keyed.join(sizes, ["first", "key"]), "simhash-buckets")

    small = shared.where(F.col("count") <= full_bucket)
    a = small.select("first", "key", F.col("print").alias("a"))
    b = small.select("first", "key", F.col("print").alias("b"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    in_shares = F.lit(False)
    for i in range(segments):
        in_shares = F.when(F.col("first") == i, _within_shares(difference, i, lead, segments, distance)).otherwise(in_shares)
    pairs = a.join(b, ["first", "key"]).where((F.col("a") < F.col("b")) & in_shares).select("a", "b")

    large = shared.where(F.col("count") > full_bucket).select("print").distinct().withColumn("middle", F.col("print"))
    for _ in range(distance // 2):
        flips = F.array(F.lit(0).cast("long"), *(F.lit(_mask(i, 1, BITS)).cast("long") for i in range(BITS)))
        large = large.withColumn("flip", F.explode(flips)).select("print", F.col("middle").bitwiseXOR(F.col("flip")).alias("middle")).distinct()
    met = large.select("print", F.min("print").over(Window.partitionBy("middle")).alias("least"))
    return pairs.union(met.where(F.col("print") != F.col("least")))


def group_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    The component is the smallest id reachable over fingerprints that differ in at most
    `max_distance` bits. Texts shorter than a shingle are one shingle; null and wordless
    texts have fingerprint zero and are linked like any other. Repeated rows share their
    component, a null id never names one unless all of its component's ids are null, an
    empty table gives an empty one, and other columns are left out.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle_words), "simhash")
    distinct = prints.groupBy("print").agg(F.min(id_column).alias("first_id"))
    links = links_within(distinct.select("print"), max_distance)
    groups = connected_components(links)
    members = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("print", "component_id")
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(named, "print").select(id_column, hexadecimal.alias("fingerprint"), "component_id")
