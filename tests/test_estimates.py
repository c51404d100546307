"""Approximate queries stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import estimates

from conftest import data_dir


def test_distinct_estimates_within_five_percent(spark):
    folder = data_dir("odd")
    exact = {r.month: r.active_customers for r in jobs.monthly_active_customers(spark, folder).collect()}
    est = {r.month: r.active_customers_estimate for r in jobs.approx_monthly_active_customers(spark, folder).collect()}
    assert set(exact) == set(est)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n
    clean = jobs.clean(spark, folder)
    reach = {r.partner_id: r for r in jobs.approx_partner_reach(spark, folder).collect()}
    truth = clean.groupBy("partner_id").agg(F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("o"))
    for r in truth.collect():
        assert reach[r.partner_id].orders == r.o
        assert abs(reach[r.partner_id].customers_estimate - r.c) <= 0.05 * r.c


def _within_rank(values_sorted, value, q):
    n = len(values_sorted)
    lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
    first = values_sorted.index(value) + 1
    last = n - values_sorted[::-1].index(value)
    return first <= hi and last >= lo


def test_revenue_percentiles_within_rank_error(spark):
    snap = jobs.snapshot(spark, data_dir("odd"))
    values = sorted(r[0] for r in snap.where("total_gross_revenue is not null").select("total_gross_revenue").collect())
    got = estimates.approx_revenue_percentiles(snap).collect()
    assert [r.quantile for r in got] == estimates.REVENUE_QUANTILES
    for r in got:
        assert _within_rank(values, r.value, r.quantile)


def test_order_value_quantiles_within_rank_error(spark):
    clean = jobs.clean(spark, data_dir("sf0.001"))
    dated = clean.where("order_date is not null and order_total is not null")
    by_month = {}
    for r in dated.select(F.trunc("order_date", "month").alias("m"), "order_total").collect():
        by_month.setdefault(r.m, []).append(r.order_total)
    for r in estimates.approx_order_value_quantiles(clean).collect():
        vals = sorted(by_month[r.month])
        assert r.orders == len(vals)
        assert _within_rank(vals, r.p50, 0.5) and _within_rank(vals, r.p90, 0.9)
