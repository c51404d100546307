"""Intermediate tables kept in shared storage, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import new_run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the session's shared folder as Parquet and read again."""
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
