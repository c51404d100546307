"""Reporting queries over the clean orders and the models.

All are grouped aggregates with partial (map-side) aggregation, so a hot
customer, partner or campaign adds rows to a task's hash map, not to one
task's input. Sums skip NULLs and are NULL when nothing was summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import cashback_status, is_promoted, month_start, partner_key
from ledgerline.plans import models


def partner_totals(clean: DataFrame) -> DataFrame:
    """Lifetime merchant totals per partner (NULL partner included)."""
    return clean.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("gross_revenue"),
        F.sum(F.col("order_total") - F.col("platform_commission")).alias("partner_net_revenue"),
        F.sum("platform_commission").alias("platform_revenue"),
        F.sum("cashback_redeemed").alias("cashback_redeemed"),
        F.sum("discount").alias("total_discounts"),
        F.sum("platform_discount_share").alias("platform_discount_cost"),
        F.sum("merchant_discount_share").alias("partner_discount_cost"),
        F.sum("platform_cashback_share").alias("platform_cashback_cost"),
        F.sum("merchant_cashback_share").alias("partner_cashback_cost"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_state_as_of(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's snapshot as it stood at the end of `as_of` (later orders ignored)."""
    upto = clean.where(F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit(as_of)))
    snap = models.customer_snapshot(models.customer_ledger(upto))
    return snap.drop("created_at")


def top_customers_by_cltv(snapshot: DataFrame, n: int = 100) -> DataFrame:
    """The `n` customers with the highest commission earned, positions 1..n.

    The limit is applied as a distributed top-k; only `n` rows are then numbered.
    """
    order = [F.col("total_cltv").desc_nulls_last(), F.col("customer_id").asc()]
    top = (
        snapshot.where(F.col("customer_id").isNotNull())
        .select("customer_id", "total_cltv", "total_orders", "total_gross_revenue")
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "customer_id",
        "total_cltv",
        "total_orders",
        "total_gross_revenue",
    )


def inactive_customers(clean: DataFrame, days: int = 90) -> DataFrame:
    """Customers whose last order is more than `days` days before the latest order day."""
    latest = clean.agg(F.max("order_date").alias("d")).first()["d"]
    per = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("platform_commission").alias("total_cltv"),
    )
    if latest is None:
        return per.where(F.lit(False)).select(
            "customer_id", "last_order_date", F.lit(None).cast("int").alias("days_inactive"),
            "total_orders", "total_cltv",
        )
    gap = F.datediff(F.lit(latest), F.col("last_order_date"))
    return per.where(gap > days).select(
        "customer_id", "last_order_date", gap.alias("days_inactive"), "total_orders", "total_cltv"
    )


def rfm_segment_counts(tiers: DataFrame) -> DataFrame:
    """Customers, revenue and orders per combination of the three RFM tiers."""
    return tiers.groupBy("activity_status", "frequency_segment", "monetary_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_gross_revenue").cast("decimal(38,4)").alias("total_gross_revenue"),
        F.sum("order_count").alias("orders"),
    )


_TIER_DIMENSIONS = {
    "activity": "activity_status",
    "frequency": "frequency_segment",
    "monetary": "monetary_segment",
}


def rfm_tier_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many customers moved from each tier label to each other, per dimension."""
    b = before.select(
        F.col("customer_id").alias("_b_id"), *[F.col(c).alias(f"_b_{d}") for d, c in _TIER_DIMENSIONS.items()]
    )
    a = after.select(
        F.col("customer_id").alias("_a_id"), *[F.col(c).alias(f"_a_{d}") for d, c in _TIER_DIMENSIONS.items()]
    )
    matched = a.join(b, F.col("_a_id").eqNullSafe(F.col("_b_id")), "full_outer")
    moves = matched.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(d).alias("dimension"),
                        F.col(f"_b_{d}").alias("from_label"),
                        F.col(f"_a_{d}").alias("to_label"),
                    )
                    for d in _TIER_DIMENSIONS
                ]
            )
        ).alias("m")
    ).select("m.*")
    return moves.groupBy("dimension", "from_label", "to_label").agg(F.count(F.lit(1)).alias("customers"))


def acquisition_campaign_value(snapshot: DataFrame) -> DataFrame:
    """Lifetime value of customers grouped by the campaign of their first order."""
    return snapshot.groupBy("acquisition_campaign").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_cltv").cast("decimal(30,2)").alias("total_cltv"),
        F.sum("total_gross_revenue").cast("decimal(38,4)").alias("total_gross_revenue"),
        F.sum("total_orders").alias("orders"),
    ).withColumn("orders_per_customer", F.col("orders").cast("double") / F.col("customers"))


def cashback_status_by_campaign(clean: DataFrame) -> DataFrame:
    """Orders and customers per campaign and per-order cashback status."""
    return clean.groupBy(
        "campaign_name", cashback_status("cashback_gained", "cashback_remaining").alias("cashback_promo_status")
    ).agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"))


def order_gap_distribution(ledger: DataFrame) -> DataFrame:
    """Orders and customers per number of days since the customer's previous order."""
    return (
        ledger.where(F.col("days_since_last_order").isNotNull())
        .groupBy(F.col("days_since_last_order").alias("gap_days"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"))
    )


def discount_depth_by_campaign(clean: DataFrame) -> DataFrame:
    """Orders, discount and revenue per campaign and 10-point discount-percentage band."""
    promoted = clean.where(is_promoted("campaign_name") & F.col("discount_percentage").isNotNull())
    band = (F.floor(F.col("discount_percentage") / 10) * 10).cast("int")
    return promoted.groupBy("campaign_name", band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("discount").alias("discount"),
        F.sum("order_total").alias("revenue"),
    )


CUSTOMER_BALANCES = [
    "running_gross_revenue",
    "running_cashback_earned",
    "running_cashback_redeemed",
    "running_cltv",
    "running_total_orders",
]


def month_end(ledger: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Values of each key's last ledger row in every month it has rows.

    The last row has the highest running order count; `max_by` combines partially,
    so a hot key sends one row per task and month.
    """
    last = ledger.groupBy(key, month_start("order_date").alias("month")).agg(
        F.max_by(F.struct(*values), F.col("running_total_orders")).alias("_last")
    )
    return last.select(key, "month", *[F.col(f"_last.{v}").alias(v) for v in values])


def customer_month_end_balances(ledger: DataFrame) -> DataFrame:
    """Each customer's lifetime-to-date balances at the end of every month it ordered."""
    return month_end(ledger, "customer_id", CUSTOMER_BALANCES)


PARTNER_BALANCES = [
    "running_gross_revenue",
    "running_partner_net_revenue",
    "running_platform_revenue",
    "running_total_discounts",
    "running_total_orders",
    "running_platform_discount_cost",
    "running_partner_discount_cost",
    "running_platform_cashback_cost",
    "running_partner_cashback_cost",
]


def partner_month_end_balances(partner_ledger: DataFrame) -> DataFrame:
    """Each partner's running balances at the end of every month with orders."""
    return month_end(partner_ledger, "partner_id", PARTNER_BALANCES)


def zone_cuisine_monthly(clean: DataFrame) -> DataFrame:
    """Orders, customers, revenue and commission per month, zone and cuisine."""
    return clean.groupBy(month_start("order_date").alias("month"), "zone", "cuisine").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_total").alias("revenue"),
        F.sum("platform_commission").alias("commission"),
    )


def partner_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Monthly merchant statement per partner."""
    return clean.groupBy("partner_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("gross_revenue"),
        F.sum(F.col("order_total") - F.col("platform_commission")).alias("partner_net_revenue"),
        F.sum("platform_commission").alias("commission"),
        F.sum("platform_discount_share").alias("platform_discount_cost"),
        F.sum("merchant_discount_share").alias("partner_discount_cost"),
        F.sum("platform_cashback_share").alias("platform_cashback_cost"),
        F.sum("merchant_cashback_share").alias("partner_cashback_cost"),
    )


def campaign_totals(clean: DataFrame) -> DataFrame:
    """Lifetime result per campaign, with its first and last active day."""
    promoted = clean.where(is_promoted("campaign_name"))
    return promoted.groupBy("campaign_name").agg(
        F.count("order_id").alias("conversions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_total").alias("revenue"),
        F.sum("platform_commission").alias("ad_profit"),
        F.sum("discount").alias("ad_spend"),
        F.sum("cashback_gained").alias("incentives"),
        F.sum(F.col("discount") + F.col("cashback_gained")).alias("campaign_cost"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
    )


def daily_order_totals(clean: DataFrame) -> DataFrame:
    """Daily platform totals (NULL date as one row)."""
    return clean.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_total").alias("revenue"),
        F.sum("platform_commission").alias("commission"),
        F.sum("discount").alias("discount"),
        F.sum("cashback_gained").alias("cashback_earned"),
        F.sum("cashback_redeemed").alias("cashback_redeemed"),
    )


def partner_key_map(clean: DataFrame) -> DataFrame:
    """Each distinct (store, branch) pair with its partner key, orders and date span."""
    pairs = clean.groupBy("store_name", "branch_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return pairs.select(
        "store_name",
        "branch_name",
        partner_key("store_name", "branch_name").alias("partner_id"),
        "orders",
        "first_order_date",
        "last_order_date",
    )


def cashback_liability(clean: DataFrame) -> DataFrame:
    """The platform's outstanding cashback at every month end.

    A customer's balance at a month end is the unspent cashback reported on its
    latest dated order up to then that reports one. Each
    customer's balance is taken per month it ordered; its change against the
    customer's previous such month is summed per month and accumulated over a
    calendar from the first to the last month. No customer-by-month grid is built:
    a customer contributes one row per month in which it ordered.
    """
    dated = clean.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    order = F.struct("order_date", "order_id", "index_id")
    reported = dated.where(F.col("cashback_remaining").isNotNull())
    per = reported.groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.max_by("cashback_remaining", order).alias("bal")
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    prev = F.lag("bal").over(w)
    moves = per.select(
        "month",
        (F.col("bal") - F.coalesce(prev, F.lit(0))).alias("change"),
        ((F.col("bal") > 0).cast("int") - F.coalesce((prev > 0).cast("int"), F.lit(0))).alias("holders"),
    )
    by_month = moves.groupBy("month").agg(F.sum("change").alias("change"), F.sum("holders").alias("holders"))
    bounds = dated.agg(F.min(month_start("order_date")).alias("lo"), F.max(month_start("order_date")).alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # One row per calendar month: a running sum over months is a small window.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(by_month, "month", "left").select(
        "month",
        F.coalesce(F.col("change"), F.lit(0)).alias("change"),
        F.coalesce(F.col("holders"), F.lit(0)).alias("holders"),
    )
    return filled.select(
        "month",
        F.sum("change").over(running).cast("decimal(20,2)").alias("outstanding_cashback"),
        F.sum("holders").over(running).cast("long").alias("customers_with_balance"),
        F.col("change").cast("decimal(20,2)").alias("balance_change"),
    )
