"""What campaigns added, against the same customers' unpromoted orders in the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_promoted

PERIODS = ("campaign", "unpromoted", "baseline")


def campaign_incrementality(clean: DataFrame, weeks: int = 4) -> DataFrame:
    """Orders and revenue of each campaign's customers in their first `weeks` weeks under it, and before.

    A customer starts on the day of the first order under the campaign. Orders are summed
    per customer, campaign and day first, so the join of starts with unpromoted days is
    bounded by campaigns and days for every customer.
    """
    days = 7 * weeks
    known = clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    campaign = F.when(is_promoted("campaign_name"), F.col("campaign_name"))
    daily = known.groupBy("customer_id", campaign.alias("campaign_name"), "order_date").agg(
        F.count("*").alias("orders"), F.sum("order_total").alias("revenue")
    )
    own = Window.partitionBy("campaign_name", "customer_id")
    promoted = daily.where(F.col("campaign_name").isNotNull()).withColumn("start", F.min("order_date").over(own))
    under = promoted.where(F.col("order_date") < F.date_add("start", days)).withColumn("period", F.lit("campaign"))
    starts = promoted.where(F.col("order_date") == F.col("start")).select("campaign_name", "customer_id", "start")
    unpromoted = daily.where(F.col("campaign_name").isNull()).drop("campaign_name")
    near = (F.col("order_date") >= F.date_sub("start", days)) & (F.col("order_date") < F.date_add("start", days))
    others = starts.join(unpromoted, "customer_id").where(near).withColumn(
        "period", F.when(F.col("order_date") < F.col("start"), "baseline").otherwise("unpromoted")
    )
    columns = ["campaign_name", "customer_id", "period", "orders", "revenue"]
    sums = under.select(*columns).unionByName(others.select(*columns)).groupBy("campaign_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("period") == p, F.col("orders"))), F.lit(0)).alias(f"{p}_orders") for p in PERIODS],
        *[F.coalesce(F.sum(F.when(F.col("period") == p, F.col("revenue"))), F.lit(0)).cast("decimal(28,4)").alias(f"{p}_revenue") for p in PERIODS],
    )
    customers = starts.groupBy("campaign_name").agg(F.count("*").alias("customers"))

    def added(measure: str, kind: str):
        gain = F.col(f"campaign_{measure}") + F.col(f"unpromoted_{measure}") - F.col(f"baseline_{measure}")
        return gain.cast(kind).alias(f"incremental_{measure}")

    return sums.join(customers, "campaign_name").select(
        "campaign_name", "customers", *[f"{p}_{m}" for p in PERIODS for m in ("orders", "revenue")],
        added("orders", "long"), added("revenue", "decimal(30,4)"),
    )
