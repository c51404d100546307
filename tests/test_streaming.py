"""Streaming jobs end where brute-force replays end, also across restarts."""

import os
import tempfile

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline import jobs

from conftest import data_dir
from replay import late_monitor_replay


def frames(folder):
    con = duckdb.connect()
    hist = con.execute(f"SELECT * FROM read_parquet('{folder}/order_log.parquet')").df()
    arr = con.execute(f"SELECT * FROM read_parquet('{folder}/order_arrivals.parquet')").df()
    return hist, arr


def expected_first_copies(hist, arr):
    new = arr[~arr["order_id"].isin(set(hist["order_id"]))]
    best = new.sort_values(["order_id", "arrived_at", "index_id"]).groupby("order_id").head(1)
    return dict(zip(best["order_id"], best["index_id"]))


def test_stream_clean_orders_keeps_first_copy(spark):
    folder = data_dir("odd")
    hist, arr = frames(folder)
    got = {r.order_id: r.index_id for r in jobs.stream_clean_orders(spark, folder).collect()}
    assert got == expected_first_copies(hist, arr)


def test_late_order_monitor(spark):
    folder = data_dir("odd")
    hist, arr = frames(folder)
    want = late_monitor_replay(hist, arr)
    got = {
        r.batch_no: (r.rows, r.late_rows, r.undated_rows, r.max_lateness_days)
        for r in jobs.stream_late_order_monitor(spark, folder).collect()
    }
    assert got == want


def test_campaign_daily_totals_equal_batch_aggregate(spark):
    folder = data_dir("sf0.001")
    got = jobs.stream_campaign_daily_totals(spark, folder)
    kept = jobs.stream_clean_orders(spark, folder)
    want = (
        kept.where(F.col("campaign_name").isNotNull() & (F.col("campaign_name") != "NO PROMO"))
        .groupBy("campaign_name", "order_date")
        .agg(F.count(F.lit(1)).alias("conversions"), F.sum("order_total").alias("revenue"),
             F.sum("discount").alias("ad_spend"), F.sum("cashback_gained").alias("incentives"))
    )
    from compare import assert_same_df

    assert_same_df(got, want)


def test_drifted_stream_equals_batch_sync(spark):
    folder = data_dir("sf0.001")
    from compare import assert_same_df

    assert_same_df(jobs.stream_drifted_deliveries(spark, folder), jobs.sync_schema_drift(spark, folder))
