"""History of customers' RFM tiers, month end by month end.

A tier depends on a customer's percent rank among all customers so far, and ranks rise with
their value. So two cut values per measure and month label everyone, and no table of
customers by months is ranked. A customer's values change only in months with an order;
such a state counts from that month to the next one. Cut values are found in two steps:
counts of states per value bucket and month give the bucket of each cut, and only the
states in those buckets are counted value by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import ACTIVITY_LABELS, FREQUENCY_LABELS, MONETARY_LABELS
from ledgerline.operators.ranking import value_bucket

LOW, HIGH = 0.30, 0.70
# Output column -> the state's value that it ranks, and its labels from top to bottom.
TIERS = {
    "activity_status": ("last_order_date", ACTIVITY_LABELS),
    "frequency_segment": ("order_count", FREQUENCY_LABELS),
    "monetary_segment": ("total_gross_revenue", MONETARY_LABELS),
}
_AFTER_ALL = 2**62  # the bucket of NULL, which ranks highest


def _month_number(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def customer_states(clean: DataFrame) -> DataFrame:
    """Each customer's lifetime values after every month with a dated order, with the months they hold for.

    Columns: customer_id, the three ranked values, first_month and until (month numbers; the
    month after the last one of all orders for a customer's latest state). Orders are summed
    per customer and month first, so a customer has at most one row per month.
    """
    dated = clean.where(F.col("order_date").isNotNull())
    monthly = dated.groupBy("customer_id", _month_number("order_date").alias("first_month")).agg(
        F.max("order_date").alias("last_order_date"), F.count("*").alias("_orders"), F.sum("order_total").alias("_revenue")
    )
    order = Window.partitionBy("customer_id").orderBy("first_month")
    end = dated.agg(_month_number(F.max("order_date")) + 1).scalar()
    return monthly.select(
        "customer_id", "last_order_date",
        F.sum("_orders").over(order).alias("order_count"), F.sum("_revenue").over(order).alias("total_gross_revenue"),
        "first_month", F.coalesce(F.lead("first_month").over(order), end).alias("until"),
    )


def _places(customers: Column, share: float) -> Column:
    """How many customers must rank before one whose percent rank reaches `share`."""
    others = F.greatest(customers - 1, F.lit(1)).cast("double")
    near = F.ceil(others * share).cast("long")
    return F.when((near - 1) / others >= share, near - 1).when(near / others >= share, near).otherwise(near + 1)


def _cuts(states: DataFrame, value: str) -> DataFrame:
    """Per month and share, the value that a customer must exceed to reach it.

    NULL is above every value; where the cut itself is NULL, no one reaches the share.
    """
    bucket = F.coalesce(value_bucket(F.col(value), states.schema[value].dataType), F.lit(_AFTER_ALL))
    placed = states.select(F.col(value).alias("value"), bucket.alias("bucket"), "first_month", "until")

    # Customers per bucket and month, from the states that begin and end: bounded by buckets times months.
    steps = placed.select("bucket", F.explode(F.array(
        F.struct(F.col("first_month").alias("month"), F.lit(1).alias("change")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("change"))
    )).alias("step")).groupBy("bucket", "step.month").agg(F.sum("step.change").alias("change"))
    after = F.lead("month").over(Window.partitionBy("bucket").orderBy("month"))
    end = states.agg(F.max("until")).scalar()
    held = steps.select(
        "bucket", "month", F.coalesce(after, end).alias("next"),
        F.sum("change").over(Window.partitionBy("bucket").orderBy("month")).alias("customers"),
    ).where("customers > 0 and next > month")
    counts = held.select("bucket", "customers", F.explode(F.sequence("month", F.col("next") - 1)).alias("month"))
    in_month = Window.partitionBy("month")
    ranked = counts.select(
        "month", "bucket", "customers", F.sum("customers").over(in_month).alias("everyone"),
        F.sum("customers").over(in_month.orderBy("bucket")).alias("up_to"),
    )
    shares = F.explode(F.array(*[F.struct(F.lit(s).alias("share"), _places(F.col("everyone"), s).alias("place")) for s in (LOW, HIGH)]))
    found = ranked.select("*", shares.alias("cut")).select("*", "cut.*")
    found = found.where((F.col("place") <= F.col("up_to")) & (F.col("place") > F.col("up_to") - F.col("customers")))
    found = found.select("month", "share", "bucket", (F.col("place") - F.col("up_to") + F.col("customers")).alias("place"))

    # Inside those buckets, customers per value.
    alive = (F.col("month") >= F.col("first_month")) & (F.col("month") < F.col("until"))
    inside = placed.join(found, "bucket").where(alive).groupBy("month", "share", "place", "value").agg(F.count("*").alias("customers"))
    up_to = F.sum("customers").over(Window.partitionBy("month", "share").orderBy(F.col("value").asc_nulls_last()))
    reached = inside.withColumn("up_to", up_to).where((F.col("place") <= F.col("up_to")) & (F.col("place") > F.col("up_to") - F.col("customers")))
    return reached.select("month", "share", "value")


def tier_cuts(states: DataFrame) -> DataFrame:
    """One row per month (its number) with a column per tier: the cut values `low` and `high`.

    Each is a struct with the field `value`, which is NULL if no customer is above the cut.
    """
    tables = []
    for tier, (value, _) in TIERS.items():
        cut = F.struct(F.col("value"))
        tables.append(_cuts(states, value).groupBy("month").agg(F.struct(
            F.max(F.when(F.col("share") == LOW, cut)).alias("low"), F.max(F.when(F.col("share") == HIGH, cut)).alias("high")
        ).alias(tier)))
    return reduce(lambda a, b: a.join(b, "month"), tables)


def _label(value: Column, cuts: Column, labels: tuple[str, str, str]) -> Column:
    """The label of a value under a month's cuts, as `band` gives it for the value's percent rank."""

    def above(cut: Column) -> Column:
        return cut.value.isNotNull() & (value.isNull() | (value > cut.value))

    top, middle, bottom = labels
    return F.when(above(cuts.high), top).when(above(cuts.low), middle).otherwise(bottom)


def customer_tier_history(states: DataFrame) -> DataFrame:
    """One row per customer and unbroken run of months with the same three tiers.

    `states` (see `customer_states`) should be stored, since every measure reads it. The
    cuts are one row per month, and every state looks up its own months in them, keeping
    only months whose labels differ from the month before. So idle customers send few rows.
    """
    months = tier_cuts(states).agg(F.sort_array(F.collect_list(F.struct("month", *TIERS)))).scalar()
    first = F.col("cuts")[0]["month"]
    own = F.slice("cuts", F.col("first_month") - first + 1, F.col("until") - F.col("first_month"))

    def labelled(cut: Column) -> Column:
        return F.struct(cut.month.alias("month"), F.struct(
            *[_label(F.col(value), cut[tier], labels).alias(tier) for tier, (value, labels) in TIERS.items()]
        ).alias("tiers"))

    each = states.withColumn("cuts", months).select("customer_id", "until", F.transform(own, labelled).alias("months"))
    changed = F.filter("months", lambda m, i: (i == 0) | (m.tiers != F.col("months")[F.greatest(i - 1, F.lit(0))].tiers))
    runs = each.select("customer_id", F.explode(changed).alias("run")).select("customer_id", "run.*")
    order = Window.partitionBy("customer_id").orderBy("month")
    before = F.lag("tiers").over(order)
    runs = runs.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("tiers")))
    end = states.agg(F.max("until")).scalar()

    def first_day(month: Column) -> Column:
        return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))

    return runs.select(
        "customer_id", first_day(F.col("month")).alias("from_month"),
        first_day(F.coalesce(F.lead("month").over(order), end) - 1).alias("to_month"), "tiers.*",
    )
