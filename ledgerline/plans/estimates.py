"""Fast approximate counts and quantiles for dashboards.

Distinct counts use Apache DataSketches HLL sketches (`hll_sketch_agg`). While a
set is small the sketch keeps exact 26-bit hash coupons, so small groups come out
exact; large groups switch to an HLL array with about 0.8% relative error at
lg_k = 14. Sketches merge partially before the shuffle, so a partner holding a
third of all orders costs one fixed-size sketch per task, and stored sketches can
be unioned later (`hll_union_agg`) for other rollups. Quantiles use Spark's
Greenwald-Khanna summaries (`percentile_approx`), rank error at most 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start

# log2 of the HLL sketch size: 2^14 registers, about 0.8% relative standard error.
SKETCH_LG_K = 14
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The RFM cut points and the deciles around them.
REVENUE_QUANTILES = [0.1, 0.3, 0.5, 0.7, 0.9]


def distinct_estimate(c: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of `c` in a group (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def approx_monthly_active_customers(clean: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per month (NULL month included)."""
    return clean.groupBy(month_start("order_date").alias("month")).agg(
        distinct_estimate("customer_id", lg_k).alias("active_customers_estimate")
    )


def approx_partner_reach(clean: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers and exact orders per partner (NULL partner included)."""
    return clean.groupBy("partner_id").agg(
        distinct_estimate("customer_id", lg_k).alias("customers_estimate"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_revenue_percentiles(
    snapshot: DataFrame, quantiles: list[float] = REVENUE_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate lifetime revenue at each quantile; no rows when no revenue is known."""
    values = snapshot.where(F.col("total_gross_revenue").isNotNull()).agg(
        F.percentile_approx("total_gross_revenue", quantiles, accuracy).alias("v")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.where(F.col("v").isNotNull()).select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("quantile"),
        F.col("value").cast("decimal(28,4)").alias("value"),
    )


def approx_order_value_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile order value per month, with exact counts."""
    dated = clean.where(F.col("order_date").isNotNull() & F.col("order_total").isNotNull())
    q = dated.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_total", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "month",
        "orders",
        F.col("_q")[0].cast("decimal(18,4)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,4)").alias("p90"),
    )
