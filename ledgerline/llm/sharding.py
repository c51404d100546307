"""A uniform shuffle of rows into shards whose sizes differ by at most one.

How many rows each source group sends to each shard is drawn first, as a matrix of
hypergeometric counts whose row and column sums are exact. Each group permutes its own
rows and deals them out by those counts, the rows are exchanged, and each shard permutes
what it received. Permutations order rows by seeded hashes. A group's permutation is stored
with its rows, so a task that runs again deals them out as before, and whole rows are
written once and exchanged once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.tables import stored


def communication_matrix(sources: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each source sends to each shard: uniform draws with exact sums both ways."""
    total = sum(sources)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    # The samplers of numpy's newer generators refuse 10^9 rows and more; this one does not.
    random = np.random.RandomState(np.random.MT19937(seed))
    matrix = np.zeros((len(sources), shards), np.int64)
    for row, count in zip(matrix, sources):
        later = int(room.sum())
        for shard, free in enumerate(room.tolist()):
            later -= free
            if count:
                row[shard] = random.hypergeometric(free, later, count)
                count -= int(row[shard])
        room -= row
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """The rows with two more columns: shard (0 to shards - 1) and slot (gapless from 0 in it).

    Columns of these names are replaced. Rows may hold nulls and may repeat: equal rows
    are dealt out like any others. Only an empty table has shards of unequal use.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]

    def mixed(salt: int, *values):
        return F.xxhash64(F.lit(seed).cast("long"), F.lit(salt), *values)

    whole = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    permuted = rows.select(whole, F.spark_partition_id().alias("source")).sortWithinPartitions(
        mixed(1, *(F.col(f"row.`{c}`") for c in columns))
    )
    # The lower 33 bits number the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    grouped = stored(permuted.withColumn("place", place), "shard-sources")
    counts = sorted((r["source"], r["count"]) for r in grouped.groupBy("source").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    ends = [(source, row.tolist()) for (source, _), row in zip(counts, matrix.cumsum(axis=1))]
    plan = spark.createDataFrame(ends, "source int, ends array<long>")

    # A shard is permuted in parts, so that no task sorts a whole shard.
    parts = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    received = grouped.join(F.broadcast(plan), "source").select(
        "row",
        F.size(F.filter("ends", lambda e: e < F.col("place"))).alias("shard"),
        F.pmod(mixed(2, "source", "place"), F.lit(parts)).cast("int").alias("part"),
        mixed(3, "source", "place").alias("order"),
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = received.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    in_part = Window.partitionBy("shard", "part").orderBy("order")
    return (
        received.withColumn("number", F.row_number().over(in_part)).join(starts, ["shard", "part"])
        .select("row.*", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
    )
