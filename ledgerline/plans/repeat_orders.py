"""Chance that a customer orders again soon, learned from the customers' own past.

The same customers are looked at on several earlier days, each far enough back that it is
known who ordered again by `as_of`. A logistic regression learns from those days, and scores
every customer on `as_of` itself. No later order reaches the model or its inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = (30, 90, 180, 365)
FEATURES = ["idle", "known_for", "orders", *[f"orders_{d}" for d in RECENT_DAYS], "idle_in_gaps"]


def customers_on(clean: DataFrame, days: list[dt.date], horizon: int = 90) -> DataFrame:
    """One row per customer and day in `days` with an order by then: the features, and ordered_again.

    `ordered_again` tells whether the customer has an order 1 to `horizon` days later. Orders
    are counted per customer and day first, so a customer with very many orders sends few rows.
    """
    known = clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    daily = known.groupBy("customer_id", "order_date").agg(F.count("*").alias("n"))
    each = daily.withColumn("day", F.explode(F.array(*[F.lit(d) for d in days])))
    age = F.datediff("day", "order_date")
    each = each.withColumn("age", age).where(F.col("age") >= -horizon)
    past = F.col("age") >= 0

    def orders(within: int | None = None):
        counted = past if within is None else past & (F.col("age") < within)
        return F.coalesce(F.sum(F.when(counted, F.col("n"))), F.lit(0))

    sums = each.groupBy("customer_id", "day").agg(
        F.min(F.when(past, F.col("age"))).alias("last"), F.max(F.when(past, F.col("age"))).alias("first"),
        F.count(F.when(past, 1)).alias("order_days"), orders().alias("all"),
        *[orders(d).alias(f"in_{d}") for d in RECENT_DAYS],
        F.max(~past).alias("ordered_again"),
    ).where(F.col("last").isNotNull())
    gap = (F.col("first") - F.col("last") + horizon) / F.col("order_days")  # a single order says little about the gap
    return sums.select(
        "customer_id", "day", F.log1p("last").alias("idle"), F.log1p("first").alias("known_for"), F.log1p("all").alias("orders"),
        *[F.log1p(f"in_{d}").alias(f"orders_{d}") for d in RECENT_DAYS],
        F.log1p(F.col("last") / gap).alias("idle_in_gaps"), "ordered_again",
    )


def repeat_order_scores(clean: DataFrame, as_of: dt.date, horizon: int = 90, periods: int = 4) -> DataFrame:
    """Per customer with an order by `as_of`, the learned chance of another within `horizon` days.

    Learns from the last `periods` stretches of `horizon` days up to `as_of`. `ordered_again`
    is what came true, as far as `clean` holds it. If no customer is older than one stretch,
    there is nothing to learn from and every chance is 0.5; if all or none of them ordered
    again, the share among them is everyone's chance.
    """
    past_days = [as_of - dt.timedelta(days=horizon * (i + 1)) for i in range(periods)]
    known = clean.where(F.col("order_date") <= F.lit(as_of))
    examples = customers_on(known, past_days, horizon).withColumn("label", F.col("ordered_again").cast("double")).checkpoint(eager=True)
    scored = customers_on(clean, [as_of], horizon)
    share = examples.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return scored.select("customer_id", F.lit(0.5 if share is None else share).alias("probability"), "ordered_again")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=0.001, tol=1e-8, maxIter=200).fit(vectors.transform(examples))
    chance = vector_to_array("probability")[1].alias("probability")
    return model.transform(vectors.transform(scored)).select("customer_id", chance, "ordered_again")
