"""Monthly acquisition, activity and profit figures.

Per-customer work first reduces orders to one row per (customer, month) with
partial aggregation. A customer then has at most one row per month, so
windows over a customer stay small however many orders it places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start, round_to_int

GROWTH_COLUMNS = [
    "month",
    "active_customers",
    "new_customers",
    "total_orders",
    "total_revenue",
    "total_platform_spend",
    "total_merchant_spend",
    "platform_gross_revenue",
    "average_order_value",
    "platform_net_revenue",
    "average_sale_profit",
]


def first_order_month(orders: DataFrame) -> DataFrame:
    """Each customer's first month with a dated order, over all of history (NULL customer included)."""
    return orders.groupBy("customer_id").agg(F.min(month_start("order_date")).alias("first_order_month"))


def new_customers_per_month(first_months: DataFrame) -> DataFrame:
    """Customers acquired per first month; the NULL customer is never counted."""
    return first_months.groupBy(F.col("first_order_month").alias("month")).agg(
        F.count("customer_id").alias("new_customers")
    )


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Exact distinct customers per order month (NULL month is one row)."""
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("active_customers")
    )


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Per month: active customers, orders, revenue, spend, commission and means."""
    platform_spend = F.col("platform_discount_share") + F.col("platform_cashback_share")
    merchant_spend = F.col("merchant_discount_share") + F.col("merchant_cashback_share")
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count("order_id").alias("total_orders"),
        F.sum("order_total").alias("total_revenue"),
        F.sum(platform_spend).alias("total_platform_spend"),
        F.sum(merchant_spend).alias("total_merchant_spend"),
        F.sum("platform_commission").alias("platform_gross_revenue"),
        F.avg("order_total").alias("_mean_order"),
        (F.sum("platform_commission").cast("double") / F.count("platform_commission")).alias(
            "average_sale_profit"
        ),
    )


def assemble_growth(totals: DataFrame, new_per_month: DataFrame) -> DataFrame:
    """Attach new customers (0 where none) and derive order value and net revenue.

    Both inputs hold one row per month, so the join is between two small tables;
    adaptive execution broadcasts whichever side it measures as small.
    """
    joined = totals.join(new_per_month, "month", "left")
    return joined.select(
        "month",
        "active_customers",
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers"),
        "total_orders",
        "total_revenue",
        "total_platform_spend",
        "total_merchant_spend",
        "platform_gross_revenue",
        round_to_int("_mean_order").alias("average_order_value"),
        (F.col("platform_gross_revenue") - F.col("total_platform_spend")).alias("platform_net_revenue"),
        "average_sale_profit",
    )


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Monthly acquisition, activity and platform profit from the order facts.

    A month with no orders has no row; undated orders form one NULL month, which
    never has new customers.
    """
    return assemble_growth(monthly_totals(facts), new_customers_per_month(first_order_month(facts)))


def customer_months(orders: DataFrame, measures: dict | None = None) -> DataFrame:
    """One row per (customer, month) with dated orders of known customers.

    `measures` maps output names to aggregate expressions over that month's rows.
    """
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    aggs = [F.expr(e).alias(n) if isinstance(e, str) else e.alias(n) for n, e in (measures or {}).items()]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    return dated.groupBy("customer_id", month_start("order_date").alias("month")).agg(*aggs)


def growth_accounting_states(orders: DataFrame) -> DataFrame:
    """New, retained, resurrected and churned customers for every calendar month.

    Months run from the first to the last active month, empty months included.
    """
    active = customer_months(orders).select("customer_id", "month")
    w = Window.partitionBy("customer_id").orderBy("month")
    flagged = active.select(
        "customer_id",
        "month",
        F.min("month").over(Window.partitionBy("customer_id")).alias("_first"),
        F.lag("month").over(w).alias("_prev"),
        F.lead("month").over(w).alias("_next"),
    )
    prev_month = F.add_months(F.col("month"), -1)
    states = flagged.select(
        "month",
        (F.col("month") == F.col("_first")).alias("_new"),
        (F.col("_prev") == prev_month).alias("_retained"),
        ((F.col("month") != F.col("_first")) & ~F.coalesce(F.col("_prev") == prev_month, F.lit(False))).alias(
            "_resurrected"
        ),
    )
    per_month = states.groupBy("month").agg(
        F.count_if("_new").alias("new_customers"),
        F.count_if(F.coalesce(F.col("_retained"), F.lit(False))).alias("retained"),
        F.count_if("_resurrected").alias("resurrected"),
    )
    # A customer active in m and not in m + 1 churns in m + 1.
    churn = (
        flagged.where(F.col("_next").isNull() | (F.col("_next") != F.add_months(F.col("month"), 1)))
        .groupBy(F.add_months(F.col("month"), 1).alias("month"))
        .agg(F.count(F.lit(1)).alias("churned"))
    )
    bounds = active.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    out = calendar.join(per_month, "month", "left").join(churn, "month", "left")
    zero = F.lit(0).cast("long")
    new = F.coalesce(F.col("new_customers"), zero)
    retained = F.coalesce(F.col("retained"), zero)
    resurrected = F.coalesce(F.col("resurrected"), zero)
    return out.select(
        "month",
        (new + retained + resurrected).alias("active_customers"),
        new.alias("new_customers"),
        retained.alias("retained"),
        resurrected.alias("resurrected"),
        F.coalesce(F.col("churned"), zero).alias("churned"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each acquisition cohort active N months after its first month."""
    active = customer_months(orders).select("customer_id", "month")
    with_cohort = active.select(
        F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month"),
        "month",
    )
    counts = with_cohort.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = Window.partitionBy("cohort_month")
    return counts.select(
        "cohort_month",
        "month_offset",
        F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(size).alias("cohort_size"),
        "active_customers",
    ).withColumn("retention", F.col("active_customers").cast("double") / F.col("cohort_size"))


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    """Each month's orders and revenue split into acquisition-month and returning customers."""
    per = customer_months(
        orders, {"_orders": F.count(F.lit(1)), "_revenue": F.sum("order_total")}
    )
    tagged = per.withColumn(
        "_new", F.col("month") == F.min("month").over(Window.partitionBy("customer_id"))
    )
    return tagged.groupBy("month").agg(
        F.sum(F.when(F.col("_new"), F.col("_orders")).otherwise(0)).alias("new_orders"),
        F.sum(F.when(~F.col("_new"), F.col("_orders")).otherwise(0)).alias("returning_orders"),
        F.sum(F.when(F.col("_new"), F.col("_revenue"))).cast("decimal(28,4)").alias("new_revenue"),
        F.sum(F.when(~F.col("_new"), F.col("_revenue"))).cast("decimal(28,4)").alias("returning_revenue"),
    )


def partner_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each partner's new customers who order, at any partner, N months after their first order.

    A customer belongs to the partner of the first order. Only customers whose month at an
    offset has already come count for it, so young cohorts do not look like lost ones.
    """
    first = F.min(F.struct("order_date", "order_id", "index_id", "partner_id"))
    active = customer_months(orders, {"_first": first})
    own = Window.partitionBy("customer_id")
    joined = active.select("month", F.min("_first").over(own).alias("_f"), (F.row_number().over(own.orderBy("month")) == 1).alias("_new"))
    offset = F.months_between("month", month_start("_f.order_date")).cast("int")
    counts = joined.groupBy("_f.partner_id", offset.alias("month_offset")).agg(F.count("*").alias("active_customers"))
    last = active.agg(F.max("month")).scalar()
    sizes = joined.where("_new").groupBy("_f.partner_id", "month").agg(F.count("*").alias("eligible_customers"))
    offsets = F.sequence(F.lit(0), F.months_between(last, "month").cast("int"))
    eligible = sizes.select("partner_id", "eligible_customers", F.explode(offsets).alias("month_offset"))
    both = eligible.unionByName(counts, allowMissingColumns=True).groupBy("partner_id", "month_offset").agg(
        F.sum("eligible_customers").alias("eligible_customers"), F.coalesce(F.sum("active_customers"), F.lit(0)).alias("active_customers")
    )
    return both.withColumn("retention", F.col("active_customers").cast("double") / F.col("eligible_customers"))
