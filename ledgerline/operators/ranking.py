"""Exact percent ranks without a single-partition window.

`F.percent_rank().over(Window.orderBy(c))` moves every row to one task. Here a
rank is computed from the distinct values instead: count rows per value, take an
exclusive running sum of those counts in value order, and join the result back.
The values are cut into buckets of a fixed relative width; the running sum runs
inside each bucket, and each bucket adds the total of the buckets before it. The
buckets depend on the value alone, so no pass over the data is needed to find them,
and Spark picks the joins by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets per doubling of a value: each spans 0.3% of its values.
BUCKETS_PER_DOUBLING = 256


def value_bucket(c: Column, dtype: T.DataType, per_doubling: int = BUCKETS_PER_DOUBLING) -> Column:
    """A number that never falls as a date or numeric value rises; NULL for NULL.

    Whatever the data, a decimal of 38 digits has at most 127 doublings either side of
    zero, and so some 65,000 buckets.
    """
    if isinstance(dtype, T.DateType):
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long")
    x = c.cast("double")
    return (F.signum(x) * F.floor(F.log2(F.greatest(F.abs(x), F.lit(1.0))) * per_doubling)).cast("long")


def rows_below(df: DataFrame, col: str, per_doubling: int = BUCKETS_PER_DOUBLING) -> DataFrame:
    """One row per distinct value of `col` (NULL included) with `_below`, the number of
    rows ordered strictly before it, NULLs last."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    # NULL sorts after every bucket.
    bucket = F.coalesce(value_bucket(F.col(col), df.schema[col].dataType, per_doubling), F.lit(2**62))
    bucketed = counts.withColumn("_b", bucket)
    before = Window.partitionBy("_b").orderBy(F.col(col).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    inside = bucketed.select(col, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_in"))
    # The number of buckets is bounded: safe to sum in one window and to broadcast.
    totals = bucketed.groupBy("_b").agg(F.sum("_n").alias("_total"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return inside.join(F.broadcast(offsets), "_b").select(col, (F.col("_offset") + F.col("_in")).alias("_below"))


def percent_ranks(df: DataFrame, ranks: dict[str, str], per_doubling: int = BUCKETS_PER_DOUBLING) -> DataFrame:
    """Add one percent-rank column per entry of `ranks` (output name -> ranked column).

    rank = rows strictly before / (n - 1) as a double, NULLs after every value and
    tied with each other; 0 when n = 1.
    """
    others = F.greatest(df.agg(F.count(F.lit(1))).scalar() - 1, F.lit(1)).cast("double")
    out = df
    for name, col in ranks.items():
        values = rows_below(df, col, per_doubling).select(F.col(col).alias("_v"), (F.col("_below") / others).alias(name))
        out = out.join(values, F.col(col).eqNullSafe(F.col("_v")), "left").drop("_v")
    return out
