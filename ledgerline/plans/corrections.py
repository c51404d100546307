"""Corrected, deleted and late orders, applied as edits to the stored models.

An update is a full record of an order. The one with the latest `updated_at` counts, then
that with the highest `index_id`, in whatever order the updates arrive: the store
remembers the version applied to each order, deletions included, so an older one changes
nothing. The rows that leave the clean orders and those that replace them are stored first.
Each model is then restated only where one of these rows belongs: the history of their
customers, partners and campaigns from the first changed day on, and the months from the
first changed one on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start
from ledgerline.operators.merge import keys_of, sync_columns, with_keys, without_keys
from ledgerline.plans import models, refresh
from ledgerline.plans.warehouse import MODEL_ORDER, ModelStore
from ledgerline.sources.schema import RAW_COLUMNS

VERSIONS = refresh.VERSIONS
_VERSION = ("updated_at", "index_id")
_CHANGES, _CHANGED_VERSIONS = "_changes", "_versions"
# Changes are recorded in the commit log beside deliveries, under numbers that no delivery has.
_FIRST = 10**15


def latest_versions(updates: DataFrame) -> DataFrame:
    """The record that counts of each updated order; `max_by` combines before the shuffle."""
    others = [c for c in updates.columns if c != "order_id"]
    latest = updates.groupBy("order_id").agg(F.max_by(F.struct(*others), F.struct(*_VERSION)).alias("r"))
    return latest.select("order_id", *[F.col(f"r.{c}").alias(c) for c in others])


def changed_rows(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """What new versions of orders change in the clean orders: each row that leaves, and each that comes.

    The clean order columns, then `added` (true if the row comes). All copies of a changed
    order leave; a deleted order has no row that comes.
    """
    gone = clean.join(versions.select("order_id"), "order_id", "left_semi").select(*clean.columns)
    come = models.clean_orders(versions.where(~F.col("is_deleted")).select(*RAW_COLUMNS))
    come = sync_columns(come, clean.schema)
    return gone.withColumn("added", F.lit(False)).unionByName(come.withColumn("added", F.lit(True)))


def _newer_than_applied(store: ModelStore, versions: DataFrame) -> DataFrame:
    if not store.has(VERSIONS):
        return versions
    applied = store.read(VERSIONS).groupBy("order_id").agg(F.max(F.struct(*_VERSION)).alias("_applied"))
    newer = F.col("_applied").isNull() | (F.struct(*_VERSION) > F.col("_applied"))
    return versions.join(applied, "order_id", "left").where(newer).select(*versions.columns)


def _restate(store: ModelStore, number: int, wanted: set[str], stop: refresh.StopHook | None) -> None:
    """Bring the wanted models in line with a stored change; steps already recorded are skipped."""
    versions = store.read_batch(number, _CHANGED_VERSIONS)
    changes = store.read_batch(number, _CHANGES)
    come = changes.where("added").drop("added")

    def edited(name: str, rows: DataFrame) -> DataFrame:
        stored = store.read(name)
        kept = stored.join(versions.select("order_id"), "order_id", "left_anti").select(*stored.columns)
        return kept.unionByName(rows.select(*stored.columns))

    def customers() -> DataFrame:
        touched = keys_of(changes, ["customer_id"])
        fresh = models.customer_ledger(with_keys(store.read("clean_orders"), touched, ["customer_id"]))
        return without_keys(store.read("customer_ledger"), touched, ["customer_id"]).unionByName(fresh)

    makers = [
        {"clean_orders": lambda: edited("clean_orders", come)},
        {
            "order_facts": lambda: edited("order_facts", models.order_facts(come)),
            "customer_ledger": customers,
            "partner_ledger": lambda: refresh.refresh_partner_ledger(
                store.read("partner_ledger"), store.read("clean_orders"), changes),
            "campaign_ledger": lambda: refresh.refresh_campaign_ledger(
                store.read("campaign_ledger"), store.read("clean_orders"), changes),
        },
        {"customer_snapshot": lambda: refresh.refresh_customer_snapshot(
            store.read("customer_snapshot"), store.read("customer_ledger"), changes)},
        {
            "monthly_growth": lambda: refresh.refresh_monthly_growth(
                store.read("monthly_growth"), store.read("order_facts"), store.read("customer_snapshot"), changes),
            "rfm_tiers": lambda: refresh.refresh_rfm_tiers(store.read("customer_snapshot")),
        },
    ]
    levels = [
        [(name, lambda name=name, make=make: store.replace(name, make(), number)) for name, make in level.items()]
        for level in makers
    ]
    levels.append([(VERSIONS, lambda: store.append(VERSIONS, versions, number))])
    refresh.run_levels(store, number, levels, wanted | {VERSIONS}, stop)


def apply_corrections(
    store: ModelStore, updates: DataFrame, only: Iterable[str] | None = None, stop: refresh.StopHook | None = None
) -> None:
    """Apply order updates (raw order columns, updated_at, is_deleted) to the stored models.

    Afterwards every model equals a rebuild over the current orders. Updates may come in any
    order and more than once. A run that stopped part-way is finished first, from the change
    it had stored. `only` limits the work to some models, with those they read; use the same
    ones for every run on a store.
    """
    wanted = refresh.needed_for(only or MODEL_ORDER)
    changes = store.batches(_CHANGES)
    if changes:
        _restate(store, changes[-1], wanted, stop)
    versions = _newer_than_applied(store, latest_versions(updates))
    path = store.scratch("order-versions")
    versions.write.mode("errorifexists").parquet(path)
    versions = store.spark.read.schema(versions.schema).parquet(path)
    if versions.isEmpty():
        return
    # The change counts once its rows are stored; a run that stops before leaves an unused number.
    number = max([*changes, *store.batches(_CHANGED_VERSIONS), _FIRST]) + 1
    kept = [c for c in ("file_id",) if c in updates.columns]
    store.save_batch(versions.select("order_id", *_VERSION, "is_deleted", *kept), number, _CHANGED_VERSIONS)
    store.save_batch(changed_rows(store.read("clean_orders"), versions), number, _CHANGES)
    if stop:
        stop(_CHANGES, number)
    _restate(store, number, wanted, stop)


# -- merchant statements ------------------------------------------------------------------

STATEMENT_CHANGES = {
    "gross_revenue_change": ("order_total", "decimal(29,4)"),
    "partner_net_revenue_change": ("order_total - platform_commission", "decimal(30,4)"),
    "commission_change": ("platform_commission", "decimal(21,2)"),
    "platform_discount_cost_change": ("platform_discount_share", "decimal(21,2)"),
    "partner_discount_cost_change": ("merchant_discount_share", "decimal(21,2)"),
    "platform_cashback_cost_change": ("platform_cashback_share", "decimal(21,2)"),
    "partner_cashback_cost_change": ("merchant_cashback_share", "decimal(21,2)"),
}


def settlement_adjustments(changes: DataFrame) -> DataFrame:
    """What `changed_rows` change in the monthly merchant statements, per partner and month.

    Rows that come count for their statement and rows that leave against theirs, so an order
    moved to another month or partner shows in both. Only changed orders are read, never
    whole statements. Statements without a change have no row.
    """
    def signed(value: Column) -> Column:
        return F.when(F.col("added"), value).otherwise(-value)

    sums = changes.groupBy("partner_id", month_start("order_date").alias("month")).agg(
        F.sum(signed(F.lit(1))).alias("orders_change"),
        *[F.coalesce(F.sum(signed(F.expr(value))), F.lit(0)).cast(kind).alias(name) for name, (value, kind) in STATEMENT_CHANGES.items()],
    )
    return sums.where(" or ".join(f"{c} != 0" for c in ("orders_change", *STATEMENT_CHANGES)))
