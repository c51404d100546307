"""When earned cashback expires, and how much of it customers spend in time."""

from __future__ import annotations

import datetime as dt
import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start

_NEVER = dt.date.max  # stands for cashback without an expiry date, which is spent last


def _spent_in_time(batches):
    """Cents spent per expiry date, from customers' days in order; redemptions come before the day's own cashback.

    A customer's balance is one amount per expiry date, whatever the number of orders.
    """
    customer, balance, expiries = None, {}, []
    for batch in batches:
        spent: dict[dt.date, int] = {}
        for name, day, earned, expiry, cents in zip(*(c.to_pylist() for c in batch.columns)):
            if name != customer:
                customer, balance, expiries = name, {}, []
            if earned:
                expiry = expiry or _NEVER
                if expiry not in balance:
                    balance[expiry] = 0
                    heapq.heappush(expiries, expiry)
                balance[expiry] += cents
                continue
            while cents and expiries:
                first = expiries[0]
                used = min(cents, balance[first]) if first >= day else 0
                if used:
                    spent[first] = spent.get(first, 0) + used
                cents -= used
                balance[first] -= used
                if first < day or not balance[first]:
                    del balance[heapq.heappop(expiries)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([None if e == _NEVER else e for e in spent], pa.date32()), pa.array(list(spent.values()), pa.int64())],
            names=["expiry", "cents"],
        )


def cashback_expiry_schedule(clean: DataFrame) -> DataFrame:
    """Cashback earned, spent and left per month in which it expires (NULL: never).

    What a customer redeems on a day uses up cashback earned on earlier days that has not
    expired, soonest expiry first. Orders are summed per customer and day before that, so
    even a customer with very many orders has a short history.
    """
    gained = clean.where("cashback_gained > 0")
    earned = gained.groupBy(month_start("cashback_expiration_date").alias("expiry_month")).agg(F.sum("cashback_gained").alias("earned"))

    known = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    lots = gained.where(known).groupBy("customer_id", "order_date", F.lit(True).alias("earned"), F.col("cashback_expiration_date").alias("expiry"))
    used = clean.where("cashback_redeemed > 0").where(known).groupBy(
        "customer_id", "order_date", F.lit(False).alias("earned"), F.lit(None).cast("date").alias("expiry")
    )

    def cents(amount: str):
        return (F.sum(amount) * 100).cast("long").alias("cents")

    days = lots.agg(cents("cashback_gained")).unionByName(used.agg(cents("cashback_redeemed")))
    ordered = days.repartition("customer_id").sortWithinPartitions("customer_id", "order_date", "earned")
    spent = ordered.mapInArrow(_spent_in_time, "expiry date, cents long").groupBy(month_start("expiry").alias("expiry_month")).agg(
        (F.sum("cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("spent")
    )
    both = earned.withColumn("spent", F.lit(0).cast("decimal(20,2)")).unionByName(
        spent.withColumn("earned", F.lit(0).cast("decimal(20,2)"))
    ).groupBy("expiry_month").agg(
        F.sum("earned").cast("decimal(20,2)").alias("cashback_earned"), F.sum("spent").cast("decimal(20,2)").alias("cashback_spent")
    )
    return both.withColumn("cashback_unspent", (F.col("cashback_earned") - F.col("cashback_spent")).cast("decimal(21,2)"))
