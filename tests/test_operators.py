"""The skew-safe operators give exactly the results of their plain single-window forms."""

import time

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions.columns import FREQUENCY_LABELS, band
from ledgerline.operators.merge import upsert, sync_columns
from ledgerline.operators.ranking import percent_ranks
from ledgerline.operators.running import HotKeySplit, LedgerSpec, hot_keys, running_ledger
from ledgerline.plans import models
from ledgerline.plans.refresh import last_rows
from ledgerline.plans.warehouse import ModelStore

from compare import assert_same_df
from conftest import data_dir


@pytest.fixture(scope="module")
def clean(spark):
    return jobs.clean(spark, data_dir("odd")).cache()


# Every key with more than 20 rows is split, into blocks of 7 order ids.
TINY = HotKeySplit(max_rows=20, ids_per_bucket=7)


def test_hot_keys_are_those_above_the_threshold(clean):
    counts = clean.groupBy("customer_id").count().where("count > 20").select("customer_id")
    assert counts.count() > 0
    assert_same_df(hot_keys(clean, ["customer_id"], TINY), counts)


def test_split_customer_ledger_equals_single_window(clean):
    assert_same_df(models.customer_ledger(clean, split=TINY), models.customer_ledger(clean, split=None))


def test_split_partner_ledger_equals_single_window(clean):
    assert_same_df(models.partner_ledger(clean, split=TINY), models.partner_ledger(clean, split=None))


def test_a_larger_ledger_has_more_tasks(spark):
    rows = spark.range(10_000).selectExpr("id % 2000 AS k", "DATE'2024-01-01' AS order_date", "id AS order_id", "id AS index_id")
    ledger = running_ledger(rows, LedgerSpec(keys=["k"], count="n"), HotKeySplit(rows_per_task=500))
    sizes = [r["count"] for r in ledger.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 1_500


def test_last_ledger_rows_of_partners_need_no_sort(spark, clean):
    ledger = models.partner_ledger(clean, split=None)
    stored = spark.createDataFrame(ledger.collect(), ledger.schema)
    last = last_rows(stored, "partner_id")
    assert "SortAggregate" not in last._jdf.queryExecution().executedPlan().toString()
    place = Window.partitionBy("partner_id").orderBy(F.desc("running_total_orders"))
    expected = stored.withColumn("_place", F.row_number().over(place)).where("_place = 1").drop("_place")
    assert_same_df(last.select("partner_id", "_o.*"), expected)


def test_snapshot_takes_an_undated_order_as_the_last(spark):
    row = "1L AS customer_id, {} AS order_date, DATE'2024-03-01' AS last_order_date, {}L AS running_total_orders, {}L AS last_order_id"
    days = ["DATE'2024-01-01'", "DATE'2024-03-01'", "CAST(NULL AS DATE)"]
    others = [c for c in models._SNAPSHOT_FROM_LEDGER.values() if c not in row]
    ledger = spark.sql(" UNION ALL ".join(
        f"SELECT {row.format(day, n, 10 * n)}, {', '.join(f'0 AS {c}' for c in others)}" for n, day in enumerate(days, 1)
    ))
    for orders, last in ((3, 30), (2, 20)):
        found = models.customer_snapshot(ledger.where(F.col("running_total_orders") <= orders)).collect()
        assert [r.last_order_id for r in found] == [last]


def test_percent_ranks_match_pandas_for_any_width_of_buckets(spark, clean):
    snap = models.customer_snapshot(models.customer_ledger(clean)).cache()
    cols = {"r": "last_order_date", "f": "total_orders", "m": "total_gross_revenue"}
    small = percent_ranks(snap, cols).select("customer_id", *cols)
    bucketed = percent_ranks(snap, cols, per_doubling=1).select("customer_id", *cols)
    assert_same_df(small, bucketed)
    pdf = snap.select("customer_id", *cols.values()).toPandas()
    n = len(pdf)
    got = {r["customer_id"]: r for r in small.collect()}
    for out, c in cols.items():
        values = pdf[c].astype(object)
        for _, row in pdf.sample(200, random_state=1).iterrows():
            v = row[c]
            if pd.isna(v):
                before = values.notna().sum()
            else:
                before = sum(1 for x in values if not pd.isna(x) and x < v)
            assert got[row["customer_id"]][out] == pytest.approx(before / (n - 1))


def test_band_edges(spark):
    df = spark.range(11).select((F.col("id") / 10).alias("r"))
    labels = [r[0] for r in df.orderBy("r").select(band("r", FREQUENCY_LABELS)).collect()]
    assert labels == ["One-Time Buyers"] * 3 + ["Regular Buyers"] * 4 + ["Power Buyers"] * 4


def test_upsert_replaces_and_rejects_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a"), (None, "n"), (2, "b")], "k long, v string")
    batch = spark.createDataFrame([(None, "N"), (3, "c")], "k long, v string")
    got = sorted(upsert(target, batch, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [(r.k, r.v) for r in got] == [(1, "a"), (2, "b"), (3, "c"), (None, "N")]
    twice = spark.createDataFrame([(3, "c"), (3, "d")], "k long, v string")
    with pytest.raises(Exception):
        upsert(target, twice, ["k"]).collect()


def test_sync_columns_adds_and_drops(spark):
    target = spark.createDataFrame([(1, "z")], "a long, zone string")
    layout = spark.createDataFrame([], "a long, channel string").schema
    out = sync_columns(target, layout)
    assert out.columns == ["a", "channel"] and out.collect()[0]["channel"] is None


def test_top_customers_is_distributed_top_k(spark):
    snap = jobs.snapshot(spark, data_dir("sf0.001"))
    from ledgerline.plans.reports import top_customers_by_cltv

    top = top_customers_by_cltv(snap, 5).collect()
    assert [r.position for r in top] == [1, 2, 3, 4, 5]
    w = Window.orderBy(F.col("total_cltv").desc_nulls_last(), "customer_id")
    brute = snap.where("customer_id is not null").withColumn("p", F.row_number().over(w)).where("p <= 5")
    assert [r.customer_id for r in top] == [r.customer_id for r in brute.orderBy("p").collect()]


def test_a_key_of_a_million_rows_is_split(spark):
    rows = spark.range(1_000_000).select(F.lit("a").alias("partner_id"))
    assert [r.partner_id for r in hot_keys(rows, ["partner_id"], HotKeySplit()).collect()] == ["a"]


def test_stored_models_leave_no_shuffle_files(spark, tmp_path):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    store = ModelStore(spark, str(tmp_path))
    before = blocks.getAllFiles().size()
    kept = spark.range(1000).repartition(3, "id")
    store.replace("clean_orders", kept, 0)
    for _ in range(50):
        if blocks.getAllFiles().size() <= before:
            break
        time.sleep(0.1)
    assert blocks.getAllFiles().size() <= before
    assert store.read("clean_orders").count() == 1000 and len(kept.collect()) == len(kept.collect()) == 1000
