"""Order updates as a stream, applied only once a delivery is complete.

A delivery announces its files and how many records each holds. Rows that arrive are kept
in the store until all files of their delivery are complete; then they correct the stored
orders. A partial delivery therefore changes nothing. A replayed micro-batch stores rows a
second time, which changes no count of distinct records, and corrections remember the
versions they applied, so how rows are split over the stream does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.corrections import VERSIONS, apply_corrections
from ledgerline.plans.warehouse import ModelStore
from ledgerline.streaming.deliveries import run_available

_RELEASED = "_released"


def delivery_status(announced: DataFrame, arrived: DataFrame) -> DataFrame:
    """Per announced delivery: its files, how many are complete, and announced and delivered records.

    `announced` has a row per file (file_id, batch_no, row_count). Records are told apart by index_id.
    """
    rows = announced.select("file_id", "batch_no").join(arrived.select("file_id", "index_id"), "file_id")
    per_file = rows.groupBy("file_id").agg(F.count_distinct("index_id").alias("records"))
    complete = F.coalesce("records", F.lit(0)) >= F.col("row_count")
    status = announced.join(per_file, "file_id", "left").groupBy("batch_no").agg(
        F.count("*").alias("files"), F.count_if(complete).alias("complete_files"), F.sum("row_count").alias("announced_rows")
    )
    delivered = rows.groupBy("batch_no").agg(F.count_distinct("index_id").alias("delivered_rows"))
    return status.join(delivered, "batch_no", "left").select(
        "batch_no", "files", "complete_files", "announced_rows", F.coalesce("delivered_rows", F.lit(0)).alias("delivered_rows"),
        (F.col("files") == F.col("complete_files")).alias("complete"),
    )


def stream_complete_deliveries(store: ModelStore, stream: DataFrame, announced: DataFrame, checkpoint: str) -> DataFrame:
    """Drain the stream of order updates into the stored clean orders; return the state of each delivery.

    The columns of `delivery_status`, and current_orders: the orders whose version in force
    came with the delivery, deletions included.
    """
    held, spark = f"{store.root}/held-updates", store.spark
    spark.createDataFrame([], stream.schema).write.mode("append").parquet(held)

    def arrived() -> DataFrame:
        return spark.read.schema(stream.schema).parquet(held)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("file_id").parquet(held)
        # The numbers of deliveries and of this batch's files are short lists.
        complete = [r["batch_no"] for r in delivery_status(announced, arrived()).where("complete").collect()]
        released = [b for b in complete if store.applied(_RELEASED, b)]
        new = [b for b in complete if b not in released]
        here = [r["file_id"] for r in batch.select("file_id").distinct().collect()]
        due = F.col("batch_no").isin(new) | (F.col("batch_no").isin(released) & F.col("file_id").isin(here))
        files = [r["file_id"] for r in announced.where(due).select("file_id").collect()]
        if files:
            apply_corrections(store, arrived().where(F.col("file_id").isin(files)), only=["clean_orders"])
        for b in new:
            store.save_batch(announced.where(F.col("batch_no") == b), b, _RELEASED)

    run_available(stream, handle, checkpoint)
    status = delivery_status(announced, arrived())
    if not store.has(VERSIONS):
        return status.withColumn("current_orders", F.lit(0).cast("long"))
    current = store.read(VERSIONS).groupBy("order_id").agg(F.max_by("file_id", F.struct("updated_at", "index_id")).alias("file_id"))
    orders = current.join(announced, "file_id").groupBy("batch_no").agg(F.count("*").alias("current_orders"))
    return status.join(orders, "batch_no", "left").withColumn("current_orders", F.coalesce("current_orders", F.lit(0)))
