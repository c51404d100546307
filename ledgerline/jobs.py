"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

The folder holds `order_log.parquet` (the order history) and, for the
incremental and streaming jobs, `order_arrivals.parquet` and
`order_arrivals_v2.parquet` (later deliveries). Each job returns a DataFrame;
jobs that store models write them under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.merge import sync_columns
from ledgerline.plans import (
    campaign_effect, cashback, checks, corrections, estimates, growth, models, parity, refresh, repeat_orders, reports,
    tier_history, warehouse
)
from ledgerline.plans.warehouse import ModelStore
from ledgerline.session import checkpoint_root, new_run_folder
from ledgerline.sources.tables import read_arrivals, read_raw_orders, table_path
from ledgerline.streaming import complete, deliveries


def raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw_orders(spark, table_path(source_dir, "order_log"))


def clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.clean_orders(raw_orders(spark, source_dir))


def load_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw order history under its declared 21-column schema."""
    return raw_orders(spark, source_dir)


def stored(spark: SparkSession, model: str, df: DataFrame) -> DataFrame:
    """Write a model to its layer in a fresh model store and return the stored rows."""
    store = new_store(spark, model)
    store.replace(model, df, warehouse.BUILD_BATCH)
    return store.read(model)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order typed, renamed and enriched; stored in the staging layer."""
    return stored(spark, "clean_orders", clean(spark, source_dir))


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The narrow order fact table; stored in the staging layer."""
    return stored(spark, "order_facts", models.order_facts(clean(spark, source_dir)))


def customer_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-customer history, one row per order; stored sorted by customer and date within files."""
    return stored(spark, "customer_ledger", models.customer_ledger(clean(spark, source_dir)))


def partner_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-partner revenue and costs, one row per order; stored sorted by partner and date within files."""
    return stored(spark, "partner_ledger", models.partner_ledger(clean(spark, source_dir)))


def campaign_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running campaign results per campaign and day; stored sorted by date within files."""
    return stored(spark, "campaign_ledger", models.campaign_ledger(clean(spark, source_dir)))


def snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_snapshot(models.customer_ledger(clean(spark, source_dir)))


def customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer lifetime snapshot from each customer's latest ledger row; stored in the intermediate layer."""
    return stored(spark, "customer_snapshot", snapshot(spark, source_dir))


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly acquisition, activity and platform profit; stored in the intermediate layer."""
    return stored(spark, "monthly_growth", growth.monthly_growth(models.order_facts(clean(spark, source_dir))))


def stored_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot written to the shared checkpoint folder (lineage cut).

    Ranking reads the snapshot several times (a size probe, then one value count
    per ranked column); reading it back from storage avoids recomputing the
    ledger each time.
    """
    checkpoint_root(spark)
    return snapshot(spark, source_dir).checkpoint(eager=True)


def rfm_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary tiers for every customer; stored in the modeling layer."""
    return stored(spark, "rfm_tiers", models.rfm_tiers(stored_snapshot(spark, source_dir)))


def customer_percent_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact percent ranks behind the RFM tiers."""
    return models.customer_percent_ranks(stored_snapshot(spark, source_dir))


def first_order_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's acquisition month."""
    return growth.first_order_month(clean(spark, source_dir))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct customers ordering in each month."""
    return growth.monthly_active_customers(clean(spark, source_dir))


def new_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers acquired per month."""
    return growth.new_customers_per_month(growth.first_order_month(clean(spark, source_dir)))


def growth_accounting_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly new, retained, resurrected and churned customers."""
    return growth.growth_accounting_states(clean(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention by acquisition cohort and month offset."""
    return growth.cohort_retention(clean(spark, source_dir))


def new_vs_returning_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's orders and revenue, new versus returning customers."""
    return growth.new_vs_returning_revenue(clean(spark, source_dir))


# Reports -------------------------------------------------------------------

def partner_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime merchant totals per partner."""
    return reports.partner_totals(clean(spark, source_dir))


def customer_state_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Customer snapshot as it stood at the end of `as_of`."""
    return reports.customer_state_as_of(clean(spark, source_dir), as_of)


def top_customers_by_cltv(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The customers with the highest lifetime commission."""
    return reports.top_customers_by_cltv(snapshot(spark, source_dir), n)


def inactive_customers(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Customers idle for more than `days` days before the latest order day."""
    return reports.inactive_customers(clean(spark, source_dir), days)


def rfm_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and revenue of each RFM tier combination."""
    return reports.rfm_segment_counts(models.rfm_tiers(stored_snapshot(spark, source_dir)))


def acquisition_campaign_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer value by acquisition campaign."""
    return reports.acquisition_campaign_value(snapshot(spark, source_dir))


def cashback_status_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cashback usage per campaign."""
    return reports.cashback_status_by_campaign(clean(spark, source_dir))


def order_gap_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days between consecutive orders."""
    return reports.order_gap_distribution(models.customer_ledger(clean(spark, source_dir)))


def discount_depth_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and discount per campaign and discount band."""
    return reports.discount_depth_by_campaign(clean(spark, source_dir))


def customer_month_end_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer balances at each month end."""
    return reports.customer_month_end_balances(models.customer_ledger(clean(spark, source_dir)))


def partner_month_end_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner balances at each month end."""
    return reports.partner_month_end_balances(models.partner_ledger(clean(spark, source_dir)))


def zone_cuisine_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly market figures by zone and cuisine."""
    return reports.zone_cuisine_monthly(clean(spark, source_dir))


def partner_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly merchant statement per partner."""
    return reports.partner_monthly_revenue(clean(spark, source_dir))


def campaign_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime result per campaign."""
    return reports.campaign_totals(clean(spark, source_dir))


def daily_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily platform totals."""
    return reports.daily_order_totals(clean(spark, source_dir))


def partner_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner dimension derived from orders."""
    return reports.partner_key_map(clean(spark, source_dir))


def partner_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of customers by the partner of their first order."""
    return growth.partner_cohort_retention(clean(spark, source_dir))


def campaign_incrementality(spark: SparkSession, source_dir: str, weeks: int = 4) -> DataFrame:
    """What each campaign added, against its customers' unpromoted orders in the weeks before."""
    return campaign_effect.campaign_incrementality(clean(spark, source_dir), weeks)


def repeat_order_scores(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """Each customer's chance to order again within 90 days of `as_of`, for win-back and loyalty campaigns."""
    checkpoint_root(spark)
    return repeat_orders.repeat_order_scores(clean(spark, source_dir), as_of)


def cashback_expiry_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cashback earned per expiry month, and how much of it was spent in time."""
    return cashback.cashback_expiry_schedule(clean(spark, source_dir))


def customer_tier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of months in which a customer kept the same RFM tiers."""
    checkpoint_root(spark)
    states = tier_history.customer_states(clean(spark, source_dir)).checkpoint(eager=True)
    return tier_history.customer_tier_history(states)


# Estimates -----------------------------------------------------------------

def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return estimates.approx_monthly_active_customers(clean(spark, source_dir))


def approx_partner_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per partner."""
    return estimates.approx_partner_reach(clean(spark, source_dir))


def approx_revenue_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate lifetime-revenue quantiles."""
    return estimates.approx_revenue_percentiles(snapshot(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate monthly median and 90th-percentile order value."""
    return estimates.approx_order_value_quantiles(clean(spark, source_dir))


# Checks --------------------------------------------------------------------

def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys in the snapshot and the clean orders."""
    c = clean(spark, source_dir)
    return checks.check_unique_keys(models.customer_snapshot(models.customer_ledger(c)), c)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts in declared not-NULL columns."""
    c = clean(spark, source_dir)
    return checks.check_not_null(models.customer_snapshot(models.customer_ledger(c)), c)


def run_snapshot_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot's ten declared data tests."""
    return checks.run_snapshot_tests(snapshot(spark, source_dir))


def duplicate_orders_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders delivered more than once."""
    return checks.duplicate_orders_report(raw_orders(spark, source_dir))


def partner_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partner keys shared by different store and branch pairs."""
    return checks.partner_key_collisions(clean(spark, source_dir))


def campaign_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign names differing only by case or white space."""
    return checks.campaign_name_variants(raw_orders(spark, source_dir))


def share_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose cost shares do not add up."""
    return checks.share_consistency_check(raw_orders(spark, source_dir))


def null_partner_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders falling into the NULL partner."""
    return checks.null_partner_orders(raw_orders(spark, source_dir))


def reconcile_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-checks of totals between the stored models after a build over the history."""
    store = new_store(spark, "reconcile")
    warehouse.build_all_models(store, raw_orders(spark, source_dir))
    return reconcile_store(store)


def reconcile_store(store: ModelStore) -> DataFrame:
    """Cross-checks of totals between the models as they are stored."""
    return checks.reconcile_models(*map(store.read, (
        "clean_orders", "customer_snapshot", "monthly_growth", "partner_ledger", "campaign_ledger", "rfm_tiers"
    )))


DELIVERIES = ("order_log", "order_arrivals", "order_arrivals_v2")


def validate_raw_orders(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rule counts per delivery; rows failing a conversion rule go to a quarantine table.

    The quarantine tables are written to new folders `<quarantine>/<table>` (an
    existing folder is an error), by default under a new folder in the session's
    checkpoint folder.
    """
    tables = {t: spark.read.parquet(table_path(source_dir, t)) for t in DELIVERIES}
    location = quarantine or new_run_folder(spark, "quarantine")
    for t, df in tables.items():
        checks.quarantine_rows(df, t).write.mode("errorifexists").parquet(f"{location}/{t}")
    counts = [checks.validation_counts(df, t) for t, df in tables.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def detect_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns added, dropped or retyped in each later delivery."""
    history = spark.read.parquet(table_path(source_dir, "order_log")).schema
    found = []
    for t in DELIVERIES[1:]:
        found += checks.schema_drift(history, spark.read.parquet(table_path(source_dir, t)).schema, t)
    return spark.createDataFrame(found, checks.DRIFT_SCHEMA)


# Stored models and incremental refresh ---------------------------------------------

def arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_arrivals(spark, table_path(source_dir, "order_arrivals"))


def drifted_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_arrivals(spark, table_path(source_dir, "order_arrivals_v2"), drifted=True)


def new_store(spark: SparkSession, purpose: str) -> ModelStore:
    return ModelStore(spark, new_run_folder(spark, purpose))


def build_all_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store all eight models from the order history; row count per model."""
    return warehouse.build_all_models(new_store(spark, "build"), raw_orders(spark, source_dir))


def refreshed_store(spark: SparkSession, source_dir: str, only: list[str] | None = None, stop=None) -> ModelStore:
    """A store built from the history and refreshed with every delivered batch."""
    needed = refresh.needed_for(only or warehouse.MODEL_ORDER)
    store = new_store(spark, "refresh")
    warehouse.build_all_models(store, raw_orders(spark, source_dir), only=needed)
    refresh.refresh_from_deliveries(store, arrivals(spark, source_dir), only=needed, stop=stop)
    return store


def refresh_all_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every delivery to all eight stored models; row count per model afterwards."""
    return refreshed_store(spark, source_dir).counts()


def refresh_clean_orders(spark: SparkSession, source_dir: str, lookback_days: int = 0) -> DataFrame:
    """The clean order table after keyed, watermarked appends of every delivery."""
    store = new_store(spark, "refresh")
    warehouse.build_all_models(store, raw_orders(spark, source_dir), only={"clean_orders"})
    refresh.load_deliveries(store, arrivals(spark, source_dir), lookback_days)
    return store.read("clean_orders")


def _refreshed_model(spark: SparkSession, source_dir: str, model: str) -> DataFrame:
    return refreshed_store(spark, source_dir, only=[model]).read(model)


def refresh_order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact table after every delivery."""
    return _refreshed_model(spark, source_dir, "order_facts")


def refresh_customer_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer ledger after every delivery."""
    return _refreshed_model(spark, source_dir, "customer_ledger")


def refresh_partner_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The partner ledger after every delivery."""
    return _refreshed_model(spark, source_dir, "partner_ledger")


def refresh_campaign_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign ledger after every delivery."""
    return _refreshed_model(spark, source_dir, "campaign_ledger")


def refresh_customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer snapshot after every delivery."""
    return _refreshed_model(spark, source_dir, "customer_snapshot")


def refresh_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly growth table after every delivery."""
    return _refreshed_model(spark, source_dir, "monthly_growth")


def refresh_rfm_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The RFM tiers after every delivery."""
    return _refreshed_model(spark, source_dir, "rfm_tiers")


def arrival_acceptance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered row accounted for: accepted, known, undated or late, per batch."""
    store = new_store(spark, "acceptance")
    warehouse.build_all_models(store, raw_orders(spark, source_dir), only={"clean_orders"})
    tagged = refresh.load_deliveries(store, arrivals(spark, source_dir), tag_outcomes=True)
    return tagged.groupBy("batch_no", "outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")
    )


def rebuild_from_store(store: ModelStore, history: DataFrame) -> dict[str, DataFrame]:
    """All eight models rebuilt from scratch over the history plus every accepted batch.

    Only those that other models are built on are stored; the rest are worked out as they are read.
    """
    accepted = [store.read_batch(c.batch) for c in store.commits() if c.model == refresh.ACCEPT]
    layout = store.read("clean_orders").schema
    clean_rows = sync_columns(models.clean_orders(history), layout)
    for b in accepted:
        clean_rows = clean_rows.unionByName(sync_columns(b, layout))
    rebuilt = ModelStore(store.spark, store.scratch("rebuild"))
    warehouse.build_from_clean(rebuilt, clean_rows, only={"clean_orders", "customer_ledger", "customer_snapshot"})
    orders, customers = rebuilt.read("clean_orders"), rebuilt.read("customer_snapshot")
    facts = models.order_facts(orders)
    return {
        "clean_orders": orders,
        "order_facts": facts,
        "customer_ledger": rebuilt.read("customer_ledger"),
        "partner_ledger": models.partner_ledger(orders),
        "campaign_ledger": models.campaign_ledger(orders),
        "customer_snapshot": customers,
        "monthly_growth": growth.monthly_growth(facts),
        "rfm_tiers": models.rfm_tiers(customers),
    }


def compare_with_rebuild(store: ModelStore, history: DataFrame) -> DataFrame:
    rebuilt = rebuild_from_store(store, history)
    rows = []
    for m in warehouse.MODEL_ORDER:
        stored = store.read(m)
        cols = [c for c in stored.columns if c != "created_at"]
        rows.append((m, *checks.multiset_differences(rebuilt[m].select(*cols), stored.select(*cols))))
    return store.spark.createDataFrame(rows, "model string, missing_rows bigint, extra_rows bigint")


def refresh_equals_rebuild_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each refreshed model compared with a rebuild over the same accepted orders."""
    store = refreshed_store(spark, source_dir)
    return compare_with_rebuild(store, raw_orders(spark, source_dir))


def rfm_tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer moves between RFM tiers from the history build to the refreshed state."""
    needed = refresh.needed_for(["rfm_tiers"])
    store = new_store(spark, "refresh")
    warehouse.build_all_models(store, raw_orders(spark, source_dir), only=needed)
    before = store.read("rfm_tiers")
    refresh.refresh_from_deliveries(store, arrivals(spark, source_dir), only=needed)
    return reports.rfm_tier_transitions(before, store.read("rfm_tiers"))


def resume_interrupted_refresh(spark: SparkSession, source_dir: str, stops: int = 5) -> DataFrame:
    """A refresh stopped part-way `stops` times (after a step of a batch), then resumed to the end.

    The stops fall after the accepted rows are stored, after the clean orders are
    appended, and after later models, of different batches. Each restart opens
    the store afresh from its commit log, as a new process would.
    """
    root = new_run_folder(spark, "resume")
    warehouse.build_all_models(ModelStore(spark, root), raw_orders(spark, source_dir))
    points = [(refresh.ACCEPT, 1), ("clean_orders", 2), ("customer_ledger", 3), ("campaign_ledger", 5),
              ("monthly_growth", 8)][:stops]
    pending = list(points)

    def stop(model: str, batch: int) -> None:
        if pending and (model, batch) == pending[0]:
            pending.pop(0)
            raise refresh.RunStopped(f"stopped after {model} of batch {batch}")

    deliveries = arrivals(spark, source_dir)
    while True:
        store = ModelStore(spark, root)
        try:
            refresh.refresh_from_deliveries(store, deliveries, stop=stop)
            break
        except refresh.RunStopped:
            continue
    return ModelStore(spark, root).counts()


def replay_batches_to_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history loaded month by month through the incremental path from empty models."""
    raw = raw_orders(spark, source_dir)
    month = F.trunc(F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd"), "month")
    batches = raw.withColumn("batch_no", (F.year(month) * 100 + F.month(month)).cast("long")).where(
        F.col("batch_no").isNotNull()
    )
    store = new_store(spark, "replay")
    # Stored by month once, so that a batch reads its own rows instead of the whole history.
    path = store.scratch("months")
    batches.write.mode("errorifexists").partitionBy("batch_no").parquet(path)
    batches = spark.read.schema(batches.schema).parquet(path)
    warehouse.build_all_models(store, raw.where(F.lit(False)))
    refresh.refresh_from_deliveries(store, batches)
    rows = []
    stored = 0
    for c in [c for c in store.commits() if c.model == "clean_orders" and c.kind == "append"]:
        accepted = store.read_batch(c.batch).count()
        stored += accepted
        rows.append((dt.date(c.batch // 100, c.batch % 100, 1), accepted, stored))
    return spark.createDataFrame(rows, "batch_month date, accepted_rows bigint, stored_rows bigint")


def sync_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean order table after deliveries in a changed layout (zone dropped, channel added)."""
    store = new_store(spark, "drift")
    warehouse.build_all_models(store, raw_orders(spark, source_dir), only={"clean_orders"})
    refresh.load_deliveries(store, drifted_arrivals(spark, source_dir))
    return store.read("clean_orders")


def refresh_models_across_schema_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """All deliveries applied to all eight models, the later ones in a changed layout; the order facts."""
    store = refreshed_store(spark, source_dir)
    refresh.refresh_from_deliveries(store, drifted_arrivals(spark, source_dir))
    return store.read("order_facts")


# Corrections -----------------------------------------------------------------------

def order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "order_updates"))


def apply_order_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight models built over the history, then corrected by every order update; the customer snapshot."""
    store = new_store(spark, "corrections")
    warehouse.build_all_models(store, raw_orders(spark, source_dir))
    corrections.apply_corrections(store, order_updates(spark, source_dir))
    return store.read("customer_snapshot").drop("created_at")


def partner_settlement_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """What order updates change in the merchant statements already issued, for credit and debit notes."""
    versions = corrections.latest_versions(order_updates(spark, source_dir))
    return corrections.settlement_adjustments(corrections.changed_rows(clean(spark, source_dir), versions))


# Streaming ------------------------------------------------------------------------

def _stream_of(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The table's files as a stream, whether the table is one file or a folder of part files."""
    path = table_path(source_dir, table)
    stored = spark.read.parquet(path)
    name = path.rpartition("/")[2]
    if any(f.rpartition("/")[2] == name for f in stored.inputFiles()):
        return deliveries.delivery_stream(spark, source_dir, stored.schema, file_glob=name)
    return deliveries.delivery_stream(spark, path, stored.schema, file_glob="*")


def stream_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders streamed into clean form, each new order id once."""
    run = new_run_folder(spark, "stream-clean")
    return deliveries.stream_clean_orders(
        spark, clean(spark, source_dir), _stream_of(spark, source_dir, "order_arrivals"),
        f"{run}/clean_orders", f"{run}/_checkpoint",
    )


def stream_campaign_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-campaign daily totals over the streamed clean orders."""
    run = new_run_folder(spark, "stream-campaigns")
    sink = f"{run}/clean_orders"
    loaded = deliveries.stream_clean_orders(
        spark, clean(spark, source_dir), _stream_of(spark, source_dir, "order_arrivals"),
        sink, f"{run}/_checkpoint_clean",
    )
    return deliveries.stream_campaign_daily_totals(
        spark, sink, loaded.schema, f"{run}/campaign_daily", f"{run}/_checkpoint_totals"
    )


def stream_late_order_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery, rows dated before the order-date watermark already reached."""
    run = new_run_folder(spark, "stream-late")
    return deliveries.stream_late_order_monitor(
        spark, clean(spark, source_dir), _stream_of(spark, source_dir, "order_arrivals"),
        f"{run}/monitor", f"{run}/_checkpoint",
    )


def stream_drifted_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries in a changed layout streamed into the clean order table."""
    store = new_store(spark, "stream-drift")
    warehouse.build_all_models(store, raw_orders(spark, source_dir), only={"clean_orders"})
    return deliveries.stream_drifted_deliveries(
        store, _stream_of(spark, source_dir, "order_arrivals_v2"), f"{store.root}/_checkpoint"
    )


def stream_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries streamed into all stored models; the monthly growth table afterwards."""
    store = new_store(spark, "stream-models")
    warehouse.build_all_models(store, raw_orders(spark, source_dir))
    deliveries.stream_into_models(store, _stream_of(spark, source_dir, "order_arrivals"), f"{store.root}/_checkpoint")
    return store.read("monthly_growth")


def stream_complete_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order updates streamed into the stored orders, each delivery once all its files are complete."""
    store = new_store(spark, "stream-complete")
    warehouse.build_all_models(store, raw_orders(spark, source_dir), only={"clean_orders"})
    return complete.stream_complete_deliveries(
        store, _stream_of(spark, source_dir, "order_updates"),
        spark.read.parquet(table_path(source_dir, "delivery_files")), f"{store.root}/_checkpoint",
    )


def previous_warehouse_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The previous warehouse's literal incremental run next to the corrected one.

    Both start from the models built over the history and take every delivery in
    order. The literal run reads the raw source as it grows (history plus the
    deliveries so far); the corrected run is a rebuild over the accepted orders.
    One row per model: both row counts and the rows only the corrected run has
    (missing) or only the literal run has (extra).
    """
    history = raw_orders(spark, source_dir)
    delivered = arrivals(spark, source_dir)
    literal = new_store(spark, "parity-literal")
    warehouse.build_all_models(literal, history)
    raw_cols = [c for c in delivered.columns if c not in ("batch_no", "arrived_at")]
    # The watermark only rises, so no run reads older orders of the history.
    recent = parity.recent_rows(literal, history)
    for b in refresh.batch_numbers(delivered):
        source = recent.unionByName(delivered.where(F.col("batch_no") <= b).select(*raw_cols))
        parity.literal_refresh(literal, source, b)
    accepted = new_store(spark, "parity-accepted")
    warehouse.build_all_models(accepted, history, only={"clean_orders"})
    refresh.load_deliveries(accepted, delivered)
    corrected = new_store(spark, "parity-corrected")
    warehouse.build_from_clean(corrected, accepted.read("clean_orders"))
    return parity.compare_models(literal, corrected)


def cashback_liability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outstanding customer cashback at every month end."""
    return reports.cashback_liability(clean(spark, source_dir))
