"""Incremental refresh: every batch keeps each stored model equal to a rebuild."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import refresh, warehouse
from ledgerline.plans.warehouse import ModelStore
from ledgerline.session import new_run_folder

from conftest import data_dir
from replay import accept_replay
from test_golden import ORDERS, d


def frames(folder):
    con = duckdb.connect()
    hist = con.execute(f"SELECT * FROM read_parquet('{folder}/order_log.parquet')").df()
    arr = con.execute(f"SELECT * FROM read_parquet('{folder}/order_arrivals.parquet')").df()
    return hist, arr


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_acceptance_report_matches_replay(spark, scale):
    folder = data_dir(scale)
    hist, arr = frames(folder)
    outcomes, _ = accept_replay(hist, arr)
    expected = Counter((b, o) for b, _, o in outcomes)
    got = {(r.batch_no, r.outcome): r.rows for r in jobs.arrival_acceptance_report(spark, folder).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == len(arr)


def test_refresh_clean_orders_appends_accepted_rows(spark):
    folder = data_dir("odd")
    hist, arr = frames(folder)
    _, accepted = accept_replay(hist, arr)
    got = Counter((r.order_id, r.index_id) for r in jobs.refresh_clean_orders(spark, folder).collect())
    want = Counter(zip(hist["order_id"], hist["index_id"])) + Counter(zip(accepted["order_id"], accepted["index_id"]))
    assert got == want


def test_refresh_equals_rebuild(spark):
    rows = jobs.refresh_equals_rebuild_check(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 8
    assert all(r.missing_rows == 0 and r.extra_rows == 0 for r in rows), rows


def test_idle_rerun_and_resume(spark):
    folder = data_dir("sf0.001")
    store = jobs.refreshed_store(spark, folder)
    before = {r.model: r.rows for r in store.counts().collect()}
    # A rerun over the same deliveries finds every step recorded and adds nothing.
    refresh.refresh_from_deliveries(ModelStore(spark, store.root), jobs.arrivals(spark, folder))
    # Acceptance itself is keyed: a delivery already stored yields no rows.
    again = refresh.accept_rows(
        store.read_batch(1).drop("created_at").withColumn("created_at", F.current_timestamp()),
        store.read("clean_orders"),
    )
    assert again.count() == 0
    assert {r.model: r.rows for r in ModelStore(spark, store.root).counts().collect()} == before
    resumed = {r.model: r.rows for r in jobs.resume_interrupted_refresh(spark, folder).collect()}
    assert resumed == before


def golden_raw(spark, ids, batch_no=None):
    rows = []
    for o in ORDERS:
        if o[0] not in ids:
            continue
        (oid, day, cust, store, branch, promo, gmv, comm, disc, gained, remaining, redeemed, pd_, md, pc, mc, exp) = o
        row = (oid, oid, day, cust, "Z", "C", store, branch, None, promo, exp,
               d(gmv), d(comm), d(gained), d(remaining), d(disc), d(pd_), d(md), d(redeemed), d(pc), d(mc))
        rows.append(row + ((batch_no,) if batch_no is not None else ()))
    from pyspark.sql import types as T

    from ledgerline.sources.schema import RAW_ORDER_SCHEMA

    extra = [T.StructField("batch_no", T.LongType())] if batch_no is not None else []
    schema = T.StructType(RAW_ORDER_SCHEMA.fields + extra)
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("lookback,kept", [(0, False), (61, True)])
def test_late_order_needs_lookback(spark, lookback, kept):
    store = ModelStore(spark, new_run_folder(spark, "test-late"))
    warehouse.build_all_models(store, golden_raw(spark, {1, 2, 3, 5, 6, 7, 8}))
    refresh.refresh_from_deliveries(store, golden_raw(spark, {4}, batch_no=1), lookback_days=lookback)
    ids = {r.order_id for r in store.read("clean_orders").collect()}
    assert (4 in ids) == kept
    if kept:
        months = {r.month.month: r for r in store.read("monthly_growth").collect()}
        assert months[1].total_orders == 4


def test_split_day_and_empty_target(spark):
    # From empty models, orders 1-5 then 6-8: February is restated and order 6 reaches every model.
    store = ModelStore(spark, new_run_folder(spark, "test-split"))
    empty = golden_raw(spark, set()).where(F.lit(False))
    warehouse.build_all_models(store, empty)
    first = golden_raw(spark, {1, 2, 3, 4, 5}, batch_no=1)
    second = golden_raw(spark, {6, 7, 8}, batch_no=2)
    refresh.refresh_from_deliveries(store, first.unionByName(second))
    full = ModelStore(spark, new_run_folder(spark, "test-full"))
    warehouse.build_all_models(full, golden_raw(spark, set(range(1, 9))))
    from compare import assert_same_df

    for m in warehouse.MODEL_ORDER:
        assert_same_df(store.read(m), full.read(m))


def test_schema_drift_sync(spark):
    out = jobs.sync_schema_drift(spark, data_dir("sf0.001"))
    assert "zone" not in out.columns and out.columns[-2:] == ["channel", "created_at"]
    hist_rows = out.where(F.col("order_id") < 100800000000)
    assert hist_rows.where(F.col("channel").isNotNull()).count() == 0
    assert out.where(F.col("channel").isNotNull()).count() > 0


def test_late_orders_within_lookback_equal_rebuild(spark):
    # A long lookback accepts orders dated before customers' and partners' stored rows,
    # so restatements start in the middle of stored histories.
    folder = data_dir("sf0.001")
    store = ModelStore(spark, new_run_folder(spark, "test-lookback"))
    warehouse.build_all_models(store, jobs.raw_orders(spark, folder))
    refresh.refresh_from_deliveries(store, jobs.arrivals(spark, folder).where("batch_no <= 4"), lookback_days=400)
    late = store.read("clean_orders").where(F.col("order_date") < F.lit("2025-06-30").cast("date"))
    assert late.count() > jobs.raw_orders(spark, folder).where(F.col("date") < "2025-06-30").count()
    rows = jobs.compare_with_rebuild(store, jobs.raw_orders(spark, folder)).collect()
    assert all(r.missing_rows == 0 and r.extra_rows == 0 for r in rows), rows


def test_a_delivery_writes_its_own_days_only(spark):
    folder = data_dir("sf0.001")
    store = ModelStore(spark, new_run_folder(spark, "test-days"))
    warehouse.build_all_models(store, jobs.raw_orders(spark, folder))
    refresh.refresh_from_deliveries(store, jobs.arrivals(spark, folder).where("batch_no <= 2"))
    for ledger in ("customer_ledger", "partner_ledger"):
        paths = [c.path for c in store.commits() if c.model == ledger]
        written = [spark.read.parquet(p).count() for p in paths]
        assert len(written) == 3 and max(written[1:]) < written[0] / 10
    rows = jobs.compare_with_rebuild(ModelStore(spark, store.root), jobs.raw_orders(spark, folder)).collect()
    assert all(r.missing_rows == 0 and r.extra_rows == 0 for r in rows), rows
