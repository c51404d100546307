"""Keyed appends, upserts, watermarks and column synchronisation.

Plain Parquet has no MERGE, and overwriting a location that the same plan reads
destroys it. Upserts therefore return the merged rows (anti-join plus union),
and the caller stores them at a new location. Keys compare NULL-safely: a
NULL key is one key, as in grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def keys_of(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys).distinct()


def without_keys(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `target` whose key is not in `keys_df` (NULL-safe)."""
    k = keys_df.select(*[F.col(c).alias(f"_key_{c}") for c in keys])
    cond = reduce(lambda a, b: a & b, [target[c].eqNullSafe(k[f"_key_{c}"]) for c in keys])
    return target.join(k, cond, "left_anti")


def with_keys(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `target` whose key is in `keys_df` (NULL-safe)."""
    k = keys_df.select(*[F.col(c).alias(f"_key_{c}") for c in keys])
    cond = reduce(lambda a, b: a & b, [target[c].eqNullSafe(k[f"_key_{c}"]) for c in keys])
    return target.join(k, cond, "left_semi")


def reject_repeated_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """`batch` unchanged, but the job fails if a key occurs twice.

    The check is a window over the key inside the same plan (no separate job); a
    batch that is already partitioned by the key, such as a grouped result, adds
    no shuffle for it.
    """
    repeated = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    first = keys[0]
    guarded = F.when(repeated, F.raise_error(F.lit(f"upsert batch repeats a key of {keys}"))).otherwise(F.col(first))
    return batch.withColumn(first, guarded.cast(batch.schema[first].dataType))


def upsert(
    target: DataFrame, batch: DataFrame, keys: list[str], check: bool = True, batch_keys: DataFrame | None = None
) -> DataFrame:
    """Replace target rows whose key is in `batch`, insert the rest; nothing is deleted.

    With `check`, a batch holding a key twice fails the job instead of merging. A caller
    that has the batch's keys at hand passes them as `batch_keys`, which saves working
    out the batch a second time for its keys.
    """
    if check:
        batch = reject_repeated_keys(batch, keys)
    kept = without_keys(target, keys_of(batch, keys) if batch_keys is None else batch_keys, keys)
    return kept.unionByName(batch.select(*target.columns))


def append_new_keys(batch: DataFrame, known_keys: DataFrame, key: str) -> DataFrame:
    """Rows of `batch` whose key is not among `known_keys`; copies within the batch all stay.

    The stored keys are first narrowed to the batch's keys with a semi-join; when the
    batch's key set is small adaptive execution broadcasts it, so the stored table is
    scanned (one column) but not shuffled.
    """
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    seen = known_keys.select(key).join(batch_keys, key, "left_semi").distinct()
    return batch.join(seen, key, "left_anti")


def watermark(target: DataFrame, col: str, agg: str = "max"):
    """One global MAX or MIN of a column, as a Python value (None when empty)."""
    fn = F.max if agg == "max" else F.min
    return target.agg(fn(col).alias("w")).first()["w"]


def rows_since_watermark(src: DataFrame, col: str, mark) -> DataFrame:
    """Dated rows with `col` on or after `mark`; every dated row when there is no mark.

    `mark` is a value, None, or a Column such as a scalar subquery
    (`target.agg(F.max(...)).scalar()`), which keeps the watermark inside the plan.
    """
    d = F.col(col)
    if mark is None:
        return src.where(d.isNotNull())
    return src.where(d.isNotNull() & F.coalesce(d >= mark, F.lit(True)))


def rows_after_watermark(src: DataFrame, col: str, mark) -> DataFrame:
    """Dated rows with `col` strictly after `mark`; every dated row when there is no mark."""
    d = F.col(col)
    if mark is None:
        return src.where(d.isNotNull())
    return src.where(d.isNotNull() & F.coalesce(d > mark, F.lit(True)))


def sync_columns(target: DataFrame, layout: T.StructType) -> DataFrame:
    """`target` in another column layout: new columns as typed NULLs, dropped ones removed,
    changed types cast, order as in `layout`."""
    have = set(target.columns)
    return target.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in layout.fields
        ]
    )


def multiset_difference(left: DataFrame, right: DataFrame) -> int:
    """Rows of `left` not matched by a row of `right`, counting repeats (NULLs equal)."""
    return left.exceptAll(right.select(*left.columns)).count()
