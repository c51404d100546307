"""Deliveries lose no rows however their files are laid out, split or changed in layout."""

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.merge import multiset_difference
from ledgerline.plans import refresh, reports, warehouse
from ledgerline.session import new_run_folder

from conftest import data_dir


def test_streams_read_a_folder_of_part_files(spark):
    folder = data_dir("sf0.001")
    parted = new_run_folder(spark, "parted")
    for table in ("order_log", "order_arrivals"):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(f"{parted}/{table}.parquet")
    columns = ["order_id", "index_id", "order_total"]
    one, other = (jobs.stream_clean_orders(spark, f).select(*columns) for f in (folder, parted))
    assert one.count() > 0
    assert multiset_difference(one, other) == multiset_difference(other, one) == 0


def test_models_catch_up_with_clean_orders_loaded_alone(spark):
    folder = data_dir("sf0.001")
    store = jobs.new_store(spark, "catch-up")
    only = {"clean_orders", "order_facts"}
    warehouse.build_all_models(store, jobs.raw_orders(spark, folder), only=only)
    arrived = jobs.arrivals(spark, folder).where("batch_no <= 2")
    refresh.load_deliveries(store, arrived)
    refresh.refresh_from_deliveries(store, arrived, only=only)
    assert store.read("order_facts").count() == store.read("clean_orders").count()


def test_a_changed_layout_passes_through_all_models(spark):
    folder = data_dir("sf0.001")
    store = jobs.new_store(spark, "layout")
    warehouse.build_all_models(store, jobs.raw_orders(spark, folder))
    arrived = jobs.drifted_arrivals(spark, folder).where("batch_no <= 16")
    refresh.refresh_from_deliveries(store, arrived)
    assert "channel" in store.read("clean_orders").columns and "zone" not in store.read("order_facts").columns
    rows = jobs.compare_with_rebuild(store, jobs.raw_orders(spark, folder)).collect()
    assert all(r.missing_rows == r.extra_rows == 0 for r in rows), rows


def test_damage_to_a_stored_model_is_noticed(spark):
    store = jobs.new_store(spark, "damage")
    warehouse.build_all_models(store, jobs.raw_orders(spark, data_dir("sf0.001")))
    before = {tuple(r) for r in jobs.reconcile_store(store).collect()}
    store.replace("partner_ledger", store.read("partner_ledger").limit(5), 99)
    assert {tuple(r) for r in jobs.reconcile_store(store).collect()} != before


def test_an_order_without_a_balance_keeps_the_last_one(spark):
    # Made up for this test: a balance of 10, then an order that reports none a month later.
    rows = [(1, 1, 1, "2024-01-05", "10.00"), (1, 2, 2, "2024-02-07", None)]
    orders = spark.createDataFrame(rows, "customer_id long, order_id long, index_id long, d string, b string").select(
        "customer_id", "order_id", "index_id", F.to_date("d").alias("order_date"),
        F.col("b").cast("decimal(10,2)").alias("cashback_remaining"),
    )
    found = [(str(r.month), float(r.outstanding_cashback), r.customers_with_balance) for r in
             reports.cashback_liability(orders).orderBy("month").collect()]
    assert found == [("2024-01-01", 10.0, 1), ("2024-02-01", 10.0, 1)]
