"""Reading the raw feeds and storing models.

Every reader takes a location; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schema import ARRIVAL_COLUMNS, RAW_ORDER_SCHEMA


class SchemaMismatch(ValueError):
    """A declared column is missing from a source or has another type."""


def table_path(source_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema=RAW_ORDER_SCHEMA, extra: list[str] | None = None) -> DataFrame:
    """Project `df` onto the declared columns, failing on a missing or mistyped one.

    Columns beyond the declared ones are dropped, except those named in `extra`
    (kept if present). Columns the declaration lists must exist with their type.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    keep = [f.name for f in schema.fields] + [c for c in (extra or []) if c in actual]
    return df.select(*keep)


def read_raw_orders(spark: SparkSession, location: str) -> DataFrame:
    """Scan the raw order table under its declared 21-column schema."""
    return conform(spark.read.parquet(location))


def read_arrivals(spark: SparkSession, location: str, drifted: bool = False) -> DataFrame:
    """Scan a delivery feed: the order columns it carries plus batch_no and arrived_at.

    A drifted feed may lack declared columns (they are not checked) and may carry
    new ones, which are kept.
    """
    df = spark.read.parquet(location)
    if not drifted:
        return conform(df, extra=ARRIVAL_COLUMNS)
    return df


def read_model(spark: SparkSession, location: str) -> DataFrame:
    """Scan a stored model."""
    return spark.read.parquet(location)


def write_model(df: DataFrame, location: str, sort_within: list[str] | None = None) -> None:
    """Store a whole model at a new `location`; an existing location is an error.

    `sort_within` orders rows inside each file (no global sort, which would add a
    range shuffle). Writing to a new location also keeps a plan from overwriting
    the table it reads.
    """
    if sort_within:
        df = df.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in sort_within])
    df.write.mode("errorifexists").parquet(location)


def append_model(df: DataFrame, location: str) -> None:
    """Append rows to a stored model."""
    df.write.mode("append").parquet(location)
