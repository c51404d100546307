"""Corrected and deleted orders: the stored models equal a rebuild over the current orders."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import corrections, refresh, warehouse
from ledgerline.plans.corrections import apply_corrections
from ledgerline.plans.warehouse import MODEL_ORDER, ModelStore
from ledgerline.sources.schema import RAW_COLUMNS, RAW_ORDER_SCHEMA

from compare import assert_same_df
from conftest import data_dir


def current_orders(spark, folder):
    """The orders as they stand after all updates, worked out row by row in plain Python."""
    con = duckdb.connect()
    names = ", ".join(RAW_COLUMNS)

    def read(table, more=""):
        return con.execute(f"SELECT {names}{more} FROM read_parquet('{folder}/{table}.parquet')").fetchall()

    key = RAW_COLUMNS.index("order_id"), RAW_COLUMNS.index("index_id")
    latest = {}
    for *row, at, deleted in read("order_updates", ", updated_at, is_deleted"):
        held = latest.get(row[key[0]])
        if held is None or (at, row[key[1]]) > held[0]:
            latest[row[key[0]]] = (at, row[key[1]]), row, deleted
    rows = [row for row in read("order_log") if row[key[0]] not in latest]
    rows += [tuple(row) for _, row, deleted in latest.values() if not deleted]
    return spark.createDataFrame(rows, RAW_ORDER_SCHEMA)


def built(spark, raw, purpose):
    store = jobs.new_store(spark, purpose)
    warehouse.build_all_models(store, raw)
    return store


@pytest.fixture(scope="module")
def rebuilt(spark):
    """Models built from scratch over the current orders of the smallest tables."""
    return built(spark, current_orders(spark, data_dir("sf0.001")), "test-current")


def assert_equal_models(store, expected):
    for model in MODEL_ORDER:
        assert_same_df(store.read(model), expected.read(model))


def test_updates_at_once_and_again(spark, rebuilt):
    folder = data_dir("sf0.001")
    store = built(spark, jobs.raw_orders(spark, folder), "test-at-once")
    apply_corrections(store, jobs.order_updates(spark, folder))
    assert_equal_models(store, rebuilt)
    steps = len(store.commits())
    apply_corrections(ModelStore(spark, store.root), jobs.order_updates(spark, folder))
    assert len(ModelStore(spark, store.root).commits()) == steps


def test_updates_in_any_order_with_stops(spark, rebuilt):
    """Groups of files in a shuffled order; the run stops once inside a change and goes on from its store."""
    folder = data_dir("sf0.001")
    updates = jobs.order_updates(spark, folder)
    files = [r[0] for r in updates.select("file_id").distinct().collect()]
    random.Random(2).shuffle(files)
    store = built(spark, jobs.raw_orders(spark, folder), "test-any-order")
    pending = ["partner_ledger"]

    def stop(model, number):
        if model in pending:
            pending.remove(model)
            raise refresh.RunStopped(model)

    parts = [files[i::3] for i in range(3)]
    for part in parts:
        try:
            apply_corrections(store, updates.where(F.col("file_id").isin(part)), stop=stop)
        except refresh.RunStopped:
            store = ModelStore(spark, store.root)
            apply_corrections(store, updates.where(F.col("file_id").isin(part)))
    assert not pending
    assert_equal_models(store, rebuilt)


def test_odd_rows(spark):
    """Missing values, repeated rows and repeated keys."""
    folder = data_dir("odd")
    store = built(spark, jobs.raw_orders(spark, folder), "test-odd")
    apply_corrections(store, jobs.order_updates(spark, folder))
    assert_equal_models(store, built(spark, current_orders(spark, folder), "test-odd-current"))


def test_a_delivery_does_not_revive_deleted_orders(spark):
    folder = data_dir("sf0.001")
    store = built(spark, jobs.raw_orders(spark, folder), "test-deleted")
    updates = jobs.order_updates(spark, folder)
    apply_corrections(store, updates, only=["clean_orders"])
    deleted = corrections.latest_versions(updates).where("is_deleted").select(*RAW_COLUMNS)
    assert deleted.count() > 0
    again = deleted.withColumns({"batch_no": F.lit(1).cast("long"), "date": F.lit("2025-12-31")})
    refresh.refresh_from_deliveries(store, again, only=["clean_orders"])
    assert store.read("clean_orders").join(deleted, "order_id", "left_semi").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_settlement_adjustments_lead_to_the_restated_statements(spark, scale):
    """Both statements worked out in full, and subtracted."""
    folder = data_dir(scale)
    old = jobs.partner_monthly_revenue(spark, folder)
    new = jobs.reports.partner_monthly_revenue(jobs.models.clean_orders(current_orders(spark, folder)))
    before, after = ({tuple(r[:2]): [v or 0 for v in r[2:]] for r in df.collect()} for df in (old, new))
    none = [0] * (len(old.columns) - 2)
    expected = {
        key: [b - a for a, b in zip(before.get(key, none), after.get(key, none))] for key in {*before, *after}
    }
    found = {tuple(r[:2]): list(r[2:]) for r in jobs.partner_settlement_adjustments(spark, folder).collect()}
    assert found == {key: changes for key, changes in expected.items() if any(changes)}


def test_no_updates_change_no_statement(spark):
    folder = data_dir("sf0.001")
    versions = corrections.latest_versions(jobs.order_updates(spark, folder).limit(0))
    assert corrections.settlement_adjustments(corrections.changed_rows(jobs.clean(spark, folder), versions)).count() == 0
