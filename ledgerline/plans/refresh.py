"""Incremental refresh: apply delivered batches of orders to the stored models.

Invariant: after every batch, each stored model equals (created_at aside) the
same model built from scratch over all accepted orders. Per batch:

1. accept: delivery rows dated on or after the stored watermark (the latest
   order date, moved back by a lookback) whose order id is not stored yet.
   The accepted rows are stored before any model changes.
2. clean_orders and order_facts: keyed append of the accepted rows.
3. customer_ledger and partner_ledger: the rows from the last stored day on are
   restated, continuing from the stored balances before that day. The older rows stay
   as they are stored. If a lookback lets in orders of earlier days, each touched key is
   restated from its earliest new day instead, and the ledger stored as a new version.
4. campaign_ledger: each touched campaign is restated from its earliest new day,
   continuing from its stored balance before that day.
5. customer_snapshot: upsert of the touched customers' latest ledger rows.
6. monthly_growth: months from the batch's earliest month are recomputed and
   merged on month; new customers come from the snapshot's first order dates.
7. rfm_tiers: every customer is re-ranked (ranks are relative) and merged.

Each step is recorded in the store's commit log, so a stopped run restarts
with the first step not yet recorded. Only scalars (watermarks, batch numbers)
and the commit log reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import add_nullable, is_promoted, month_start
from ledgerline.operators.merge import (
    append_new_keys,
    rows_since_watermark,
    sync_columns,
    keys_of,
    upsert,
    watermark,
    with_keys,
    without_keys,
)
from ledgerline.operators.running import HotKeySplit
from ledgerline.plans import growth, models
from ledgerline.plans.warehouse import LATEST_OF_KEY, MODEL_ORDER, ModelStore, part_of_delivery, run_together

ACCEPT = "_accepted"

# The orders of the last stored day, those without a date and a batch's own: all that it restates.
RECENT = "_recent"

# The version last applied to each corrected order (see corrections.py).
VERSIONS = "order_versions"

# Rows without a date come after all others; they are restated whenever their key is.
_LAST_DAY = dt.date(9999, 12, 31)

# Outcome of a delivered row, first match wins.
KNOWN, NO_DATE, LATE, ACCEPTED = "known_order", "no_date", "late", "accepted"


class RunStopped(RuntimeError):
    """Raised by a refresh told to stop after a given step (to exercise restarts)."""


def lower_bound(mark: dt.date | None, lookback_days: int) -> dt.date | None:
    if mark is None:
        return None
    return mark - dt.timedelta(days=lookback_days)


def classify_rows(converted: DataFrame, known_ids: DataFrame, bound: dt.date | None) -> DataFrame:
    """Tag each converted delivery row with its outcome (known, no date, late, accepted)."""
    known = known_ids.select("order_id").join(
        converted.select("order_id").distinct(), "order_id", "left_semi"
    ).distinct().withColumn("_known", F.lit(True))
    tagged = converted.join(known, "order_id", "left")
    late = F.col("order_date") < F.lit(bound) if bound is not None else F.lit(False)
    outcome = (
        F.when(F.col("_known").isNotNull(), F.lit(KNOWN))
        .when(F.col("order_date").isNull(), F.lit(NO_DATE))
        .when(late, F.lit(LATE))
        .otherwise(F.lit(ACCEPTED))
    )
    return tagged.withColumn("outcome", outcome).drop("_known")


def accept_rows(
    converted: DataFrame, stored_clean: DataFrame, lookback_days: int = 0, versions: DataFrame | None = None
) -> DataFrame:
    """Rows of a converted batch that the clean order table accepts.

    The watermark is a scalar subquery of the same plan (an empty table accepts
    every dated row). Orders in `versions` were corrected since, or deleted, and stay as they are.
    """
    mark = stored_clean.agg(F.date_sub(F.max("order_date"), lookback_days).alias("w")).scalar()
    known = stored_clean.select("order_id")
    if versions is not None:
        known = known.unionByName(versions.select("order_id"))
    return append_new_keys(rows_since_watermark(converted, "order_date", mark), known, "order_id")


# -- per-model refresh steps ----------------------------------------------------


def refresh_customer_ledger(ledger: DataFrame, clean: DataFrame, batch: DataFrame,
                            split: HotKeySplit | None = HotKeySplit()) -> DataFrame:
    """Bring the ledger of customers with new orders up to date; other customers are untouched.

    New orders of a customer all fall on or after its earliest new day d0, so its
    stored rows before d0 keep their running values; they only take the new
    last_order_date. Rows from d0 on (and undated ones, which sort last) are
    recomputed from the clean orders and continue from the stored balance of the
    last row before d0: running sums and count, first campaign, first order date,
    and the date that the first recomputed row's gap is measured from. Only the
    recent rows are windowed, not each touched customer's whole history.
    """
    starts = batch.groupBy("customer_id").agg(F.min("order_date").alias("_d0"), F.max("order_date").alias("_d1"))
    s = starts.select(F.col("customer_id").alias("_sk"), "_d0", "_d1")
    joined = ledger.join(s, ledger["customer_id"].eqNullSafe(s["_sk"]), "left")
    touched = F.col("_d0").isNotNull()
    before = F.col("order_date").isNotNull() & (F.col("order_date") < F.col("_d0"))
    # Rows of other customers stay. Rows before d0 keep everything but the customer's last
    # order date, now the later of the stored one and the batch's latest order of that customer
    # (greatest skips the NULL of customers without new orders).
    kept = joined.where(~touched | before).select(
        *[
            F.greatest(F.col("last_order_date"), F.col("_d1")).alias(c) if c == "last_order_date" else F.col(c)
            for c in ledger.columns
        ]
    )
    opening = last_rows(joined.where(touched & before).select(*ledger.columns), "customer_id")
    rows = since_earliest(clean, batch).join(s, clean["customer_id"].eqNullSafe(s["_sk"]), "inner")
    rows = rows.where(F.col("order_date").isNull() | (F.col("order_date") >= F.col("_d0"))).drop("_sk", "_d0", "_d1")
    restated = continue_customers(models.customer_ledger(rows, split=split), opening, ledger.schema)
    return kept.unionByName(restated)


def last_rows(ledger: DataFrame, key: str) -> DataFrame:
    """Each key's last ledger row, as one struct column `_o`.

    Every column is aggregated by itself: Spark groups numbers and dates without a sort, but not structs.
    """
    others = [c for c in ledger.columns if c != key]
    last = ledger.groupBy(key).agg(*[F.max_by(c, "running_total_orders").alias(f"_last_{c}") for c in others])
    return last.select(key, F.struct(*[F.col(f"_last_{c}").alias(c) for c in others]).alias("_o"))


def continue_customers(within: DataFrame, opening: DataFrame, layout: T.StructType) -> DataFrame:
    """Customer ledger rows of some recent orders, continued from each customer's row before them."""
    sums = list(models.CUSTOMER_MEASURES)
    o = opening.select(F.col("customer_id").alias("_ok"), "_o")
    cont = within.join(o, within["customer_id"].eqNullSafe(o["_ok"]), "left")
    has_opening = F.col("_o").isNotNull()
    first_row = F.col("running_total_orders") == 1
    restated = cont.select(
        "customer_id",
        "order_date",
        *[add_nullable(F.col(f"_o.{c}"), F.col(c)).cast(layout[c].dataType).alias(c) for c in sums],
        (F.coalesce(F.col("_o.running_total_orders"), F.lit(0)) + F.col("running_total_orders")).alias(
            "running_total_orders"
        ),
        F.when(has_opening, F.col("_o.acquisition_campaign"))
        .otherwise(F.col("acquisition_campaign"))
        .alias("acquisition_campaign"),
        "last_campaign_engaged",
        "last_order_id",
        "last_partner_id",
        F.when(has_opening, F.col("_o.first_order_date")).otherwise(F.col("first_order_date")).alias(
            "first_order_date"
        ),
        F.greatest(F.col("last_order_date"), F.col("_o.order_date")).alias("last_order_date"),
        F.when(first_row & has_opening, F.datediff(F.col("order_date"), F.col("_o.order_date")))
        .otherwise(F.col("days_since_last_order"))
        .alias("days_since_last_order"),
        "cashback_promo_status",
        "created_at",
    )
    return restated.select(*layout.names)


def first_day() -> Column:
    """The earliest order date of some rows; the last day there is if none has a date."""
    return F.coalesce(F.min("order_date"), F.lit(_LAST_DAY))


def since_earliest(clean: DataFrame, batch: DataFrame) -> DataFrame:
    """Clean orders dated on or after the batch's earliest day (and undated ones).

    The day is a scalar subquery: Spark pushes its value into the Parquet scan, so row
    groups of older orders are skipped.
    """
    day = F.col("order_date")
    return clean.where(day.isNull() | (day >= batch.agg(first_day()).scalar()))


def refresh_partner_ledger(ledger: DataFrame, clean: DataFrame, batch: DataFrame,
                           split: HotKeySplit | None = HotKeySplit()) -> DataFrame:
    """Restate each touched partner from its earliest new day, adding its stored balance.

    The result has the columns of the model: one that the stored ledger lacks is NULL in
    its rows and accumulates from the restated ones, and one the model dropped is gone.
    """
    starts = batch.groupBy("partner_id").agg(first_day().alias("_d0"))
    s = starts.select(F.col("partner_id").alias("_sk"), "_d0")
    joined = ledger.join(s, ledger["partner_id"].eqNullSafe(s["_sk"]), "left")
    touched = F.col("_d0").isNotNull()
    before = F.col("order_date").isNotNull() & (F.col("order_date") < F.col("_d0"))
    kept = joined.where(~touched | before).drop("_sk", "_d0")
    opening = last_rows(joined.where(touched & before).select(*ledger.columns), "partner_id")
    # Orders of the touched partners on or after their restart day (NULL dates sort last).
    rows = since_earliest(clean, batch).join(s, clean["partner_id"].eqNullSafe(s["_sk"]), "inner")
    rows = rows.where(F.col("order_date").isNull() | (F.col("order_date") >= F.col("_d0"))).drop("_sk", "_d0")
    restated = continue_partners(models.partner_ledger(rows, split=split), opening)
    return sync_columns(kept, restated.schema).unionByName(restated)


def continue_partners(within: DataFrame, opening: DataFrame, layout: T.StructType | None = None) -> DataFrame:
    """Partner ledger rows of some recent orders, continued from each partner's row before them."""
    balances = [c for c in opening.schema["_o"].dataType.names if c != "order_date"]
    o = opening.select(F.col("partner_id").alias("_ok"), "_o")
    cont = within.join(o, within["partner_id"].eqNullSafe(o["_ok"]), "left")

    def continued(c: str) -> F.Column:
        if c not in balances:
            return F.col(c)
        if c == "running_total_orders":
            return (F.coalesce(F.col("_o.running_total_orders"), F.lit(0)) + F.col(c)).alias(c)
        return add_nullable(F.col(f"_o.{c}"), F.col(c)).cast(within.schema[c].dataType).alias(c)

    return cont.select(*map(continued, within.columns))


def refresh_campaign_ledger(ledger: DataFrame, clean: DataFrame, batch: DataFrame) -> DataFrame:
    """Restate each touched campaign from its earliest new day, continuing its stored totals."""
    starts = batch.where(is_promoted("campaign_name")).groupBy("campaign_name").agg(first_day().alias("_d0"))
    s = starts.select(F.col("campaign_name").alias("_sk"), "_d0")
    joined = ledger.join(s, ledger["campaign_name"] == s["_sk"], "left")
    touched = F.col("_d0").isNotNull()
    before = F.col("order_date").isNotNull() & (F.col("order_date") < F.col("_d0"))
    kept = joined.where(~touched | before).drop("_sk", "_d0")
    value_cols = [c for c in models.CAMPAIGN_LEDGER_COLUMNS if c not in ("campaign_name", "order_date")]
    opening = (
        joined.where(touched & before)
        .groupBy("campaign_name")
        .agg(F.max_by(F.struct(*value_cols), F.col("order_date")).alias("_o"))
    )
    rows = since_earliest(clean, batch).join(s, clean["campaign_name"] == s["_sk"], "inner")
    rows = rows.where(F.col("order_date").isNull() | (F.col("order_date") >= F.col("_d0"))).drop("_sk", "_d0")
    within = models.campaign_ledger(rows)
    cont = within.join(opening, "campaign_name", "left")
    restated = cont.select(
        "campaign_name",
        "order_date",
        *[
            (F.coalesce(F.col("_o.running_total_conversions"), F.lit(0)) + F.col(c)).alias(c)
            if c == "running_total_conversions"
            else add_nullable(F.col(f"_o.{c}"), F.col(c)).cast(within.schema[c].dataType).alias(c)
            for c in value_cols
        ],
    )
    return kept.unionByName(restated.select(*ledger.columns))


def refresh_customer_snapshot(snapshot: DataFrame, ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert the snapshot rows of customers with new orders (NULL-safe on customer_id)."""
    touched = keys_of(batch, ["customer_id"])
    fresh = models.customer_snapshot(with_keys(ledger, touched, ["customer_id"]))
    return upsert(snapshot, fresh, ["customer_id"], batch_keys=touched)


def refresh_monthly_growth(table: DataFrame, facts: DataFrame, snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Recompute months from the batch's earliest month and merge them on month.

    New customers per month come from the snapshot's first order dates, which
    cover the whole history, so the fact table is only read from that month on (and
    for undated orders, which form a month of their own).
    """
    m0 = batch.agg(month_start(first_day()).alias("m")).scalar()
    recent = facts.where(F.col("order_date").isNull() | (F.col("order_date") >= m0))
    recent_customers = snapshot.where(F.col("first_order_date") >= m0)
    firsts = recent_customers.select("customer_id", month_start("first_order_date").alias("first_order_month"))
    new = growth.new_customers_per_month(firsts)
    restated = growth.assemble_growth(growth.monthly_totals(recent), new)
    earlier = table.where(F.col("month") < m0)
    return earlier.unionByName(restated.select(*table.columns))


def refresh_rfm_tiers(snapshot: DataFrame) -> DataFrame:
    """Re-rank every customer: ranks are relative, so one new order can move anyone's tier.

    The snapshot never loses a customer, so this replaces every stored row and adds new ones.
    """
    return models.rfm_tiers(snapshot)


# -- restating the latest days only ---------------------------------------------------


def save_recent(store: ModelStore, batch: DataFrame, batch_no: int) -> None:
    """Store the orders from the last stored day on, with those of a batch about to be added.

    Nothing is stored if the batch holds earlier days. The orders stored for the batch before
    are enough to find them, so that the whole history is read for the first batch only.
    """
    newest = store.newest("clean_orders").batch
    known = store.read_batch(newest, RECENT) if store.applied(RECENT, newest) else store.read("clean_orders")
    days = known.agg(F.max("order_date").alias("last"), batch.agg(first_day()).scalar().alias("first")).first()
    since = days.last or days.first
    if days.first >= since:
        day = F.col("order_date")
        recent = known.where(day.isNull() | (day >= F.lit(since))).unionByName(batch)
        store.save_batch(recent, batch_no, RECENT, since.isoformat())


def opening_balances(store: ModelStore, ledger: str, recent: DataFrame, key: str, since: str) -> DataFrame:
    """The last ledger row before the day `since` of each key of the recent orders.

    Such rows are kept in a table of their own for each version of the ledger. A batch adds those of
    the part stored last, so that no batch reads the whole ledger again.
    """
    newest = store.newest(ledger)
    balances = f"{ledger}_balances_{newest.version}"
    if not store.applied(balances, newest.batch):
        day, first = F.col("order_date"), F.lit(since).cast("date")
        before = store.rows_of(newest).where(day < first)
        if ledger in LATEST_OF_KEY:
            # Most keys have no row from that day on: only rows of their last day can be the last.
            latest = F.col(LATEST_OF_KEY[ledger][1])
            before = before.where((day >= latest) | (latest >= first))
        store.append(balances, last_rows(before, key).select(key, "_o.*"), newest.batch)
    return last_rows(with_keys(store.read(balances), keys_of(recent, [key]), [key]), key)


def refresh_ledger(store: ModelStore, ledger: str, batch: DataFrame, batch_no: int) -> None:
    """Bring the stored customer or partner ledger up to date with a batch."""
    key, model, continued, whole = {
        "customer_ledger": ("customer_id", models.customer_ledger, continue_customers, refresh_customer_ledger),
        "partner_ledger": ("partner_id", models.partner_ledger, continue_partners, refresh_partner_ledger),
    }[ledger]
    stored = store.read(ledger)
    if store.applied(RECENT, batch_no):
        recent, since = store.read_batch(batch_no, RECENT), store.first_day(batch_no, RECENT)
        # Fewer rows than make one key hot need no search for hot keys.
        within = model(recent, split=HotKeySplit() if recent.count() > HotKeySplit.max_rows else None)
        if within.columns == stored.columns:
            opening = opening_balances(store, ledger, recent, key, since)
            store.restate(ledger, continued(within, opening, stored.schema), batch_no, since)
            return
    store.replace(ledger, whole(stored, store.read("clean_orders"), batch), batch_no)


def refresh_snapshot(store: ModelStore, batch: DataFrame, batch_no: int) -> None:
    """Bring the stored customer snapshot up to date with the ledger rows that a batch restated."""
    ledger, newest = store.read("customer_ledger"), store.newest("customer_ledger")
    if newest.kind == "restate" and newest.batch == batch_no:
        ledger = batch = store.rows_of(newest)
    store.replace("customer_snapshot", refresh_customer_snapshot(store.read("customer_snapshot"), ledger, batch), batch_no)


# -- running a batch through the models --------------------------------------------


StopHook = Callable[[str, int], None]


def adopt_layout(store: ModelStore, model: str, layout: T.StructType, batch_no: int) -> None:
    """Rewrite a stored model whose columns differ from `layout`: new ones NULL, dropped ones gone."""
    stored = store.read(model)
    if [(f.name, f.dataType) for f in stored.schema.fields] != [(f.name, f.dataType) for f in layout.fields]:
        store.replace(model, sync_columns(stored, layout), -batch_no)


Steps = list[tuple[str, Callable[[], None]]]


def run_levels(
    store: ModelStore, batch_no: int, levels: list[Steps], wanted: set[str], stop: StopHook | None, parallel: bool = True
) -> None:
    """Run the wanted steps that the commit log does not record yet, level by level.

    Steps of one level read only models of earlier levels, so they run as concurrent
    Spark jobs; a level finishes before the next starts.
    """

    def step(name: str, run: Callable[[], None]) -> None:
        run()
        if stop:
            stop(name, batch_no)

    for level in levels:
        todo = [(n, run) for n, run in level if n in wanted and not store.applied(n, batch_no)]
        if len(todo) <= 1 or not parallel:
            for n, run in todo:
                step(n, run)
            continue
        run_together([lambda n=n, run=run: step(n, run) for n, run in todo])


def apply_batch(
    store: ModelStore,
    batch_no: int,
    converted: Callable[[], DataFrame],
    lookback_days: int = 0,
    only: Iterable[str] | None = None,
    stop: StopHook | None = None,
    parallel: bool = True,
) -> None:
    """Apply one delivery to the stored models, skipping steps the commit log records.

    `converted` yields the delivery's rows in clean form; it is only called when the
    accepted rows are not stored yet. `only` limits the run to some models (with the
    models they read). `stop(model, batch)` is called after each recorded step.
    """
    wanted = set(only or MODEL_ORDER)
    if not store.applied(ACCEPT, batch_no):
        rows = converted()
        adopt_layout(store, "clean_orders", rows.schema, batch_no)
        versions = store.read(VERSIONS) if store.has(VERSIONS) else None
        accepted = accept_rows(rows, store.read("clean_orders", before=batch_no), lookback_days, versions)
        store.save_batch(accepted, batch_no)
        if stop:
            stop(ACCEPT, batch_no)
    batch = store.read_batch(batch_no)
    if not store.applied("clean_orders", batch_no) and not store.applied(RECENT, batch_no):
        save_recent(store, batch, batch_no)

    def append_facts() -> None:
        facts = models.order_facts(batch)
        adopt_layout(store, "order_facts", facts.schema, batch_no)
        store.append("order_facts", facts, batch_no)

    def replace(name: str, make: Callable[[], DataFrame]) -> Callable[[], None]:
        return lambda: store.replace(name, make(), batch_no)

    def orders_since_batch() -> DataFrame:
        """Clean orders with at least those from the batch's earliest day on."""
        return store.read_batch(batch_no, RECENT) if store.applied(RECENT, batch_no) else store.read("clean_orders")

    levels = [
        [("clean_orders", lambda: store.append_batch("clean_orders", batch_no))],
        [
            ("order_facts", append_facts),
            ("customer_ledger", lambda: refresh_ledger(store, "customer_ledger", batch, batch_no)),
            ("partner_ledger", lambda: refresh_ledger(store, "partner_ledger", batch, batch_no)),
            ("campaign_ledger", replace("campaign_ledger", lambda: refresh_campaign_ledger(
                store.read("campaign_ledger"), orders_since_batch(), batch))),
        ],
        [("customer_snapshot", lambda: refresh_snapshot(store, batch, batch_no))],
        [
            ("monthly_growth", replace("monthly_growth", lambda: refresh_monthly_growth(
                store.read("monthly_growth"), store.read("order_facts"), store.read("customer_snapshot"), batch))),
            ("rfm_tiers", replace("rfm_tiers", lambda: refresh_rfm_tiers(
                store.read("customer_snapshot")))),
        ],
    ]
    run_levels(store, batch_no, levels, wanted, stop, parallel)


DEPENDS = {
    "clean_orders": {"clean_orders"},
    "order_facts": {"clean_orders", "order_facts"},
    "customer_ledger": {"clean_orders", "customer_ledger"},
    "partner_ledger": {"clean_orders", "partner_ledger"},
    "campaign_ledger": {"clean_orders", "campaign_ledger"},
    "customer_snapshot": {"clean_orders", "customer_ledger", "customer_snapshot"},
    "monthly_growth": {"clean_orders", "order_facts", "customer_ledger", "customer_snapshot", "monthly_growth"},
    "rfm_tiers": {"clean_orders", "customer_ledger", "customer_snapshot", "rfm_tiers"},
}


def needed_for(targets: Iterable[str]) -> set[str]:
    """The models a refresh of `targets` has to keep up to date."""
    out: set[str] = set()
    for t in targets:
        out |= DEPENDS[t]
    return out


def batch_numbers(deliveries: DataFrame) -> list[int]:
    """The delivery numbers present, ascending (a short list)."""
    return [r[0] for r in deliveries.select("batch_no").distinct().orderBy("batch_no").collect()]


def refresh_from_deliveries(
    store: ModelStore,
    deliveries: DataFrame,
    lookback_days: int = 0,
    only: Iterable[str] | None = None,
    stop: StopHook | None = None,
    part: int = 0,
) -> None:
    """Apply every delivery of `deliveries` (raw rows with batch_no) in ascending order.

    `part` tells apart the parts of a delivery whose files arrive at different times;
    together they give what the whole delivery gives.
    """
    raw_cols = [c for c in deliveries.columns if c not in ("batch_no", "arrived_at")]
    for b in batch_numbers(deliveries):
        rows = deliveries.where(F.col("batch_no") == b).select(*raw_cols)
        apply_batch(store, part_of_delivery(b, part), lambda rows=rows: models.clean_orders(rows), lookback_days, only, stop)


def load_deliveries(
    store: ModelStore,
    deliveries: DataFrame,
    lookback_days: int = 0,
    tag_outcomes: bool = False,
    part: int = 0,
) -> DataFrame | None:
    """Keep only the clean order table up to date with `deliveries`, batch by batch.

    A delivery whose layout differs from the stored table's (columns added,
    dropped or retyped) first makes the store adopt the new layout: the stored
    rows are rewritten to a new version, new columns NULL, dropped ones gone.
    The accepted rows are stored first, so that a later refresh of the other models
    finds them. `part` is that of `refresh_from_deliveries`.
    With `tag_outcomes`, every delivered row's outcome is stored and the tagged
    rows (batch_no, order_id, outcome) are returned.
    """
    raw_cols = [c for c in deliveries.columns if c not in ("batch_no", "arrived_at")]
    tagged_paths = []
    for b in batch_numbers(deliveries):
        rows = deliveries.where(F.col("batch_no") == b).select(*raw_cols)
        converted = models.clean_orders(rows)
        number = part_of_delivery(b, part)
        if store.applied("clean_orders", number) and not tag_outcomes:
            continue
        adopt_layout(store, "clean_orders", converted.schema, number)
        stored = store.read("clean_orders", before=number)
        bound = lower_bound(watermark(stored, "order_date"), lookback_days)
        tagged = classify_rows(converted, stored, bound).withColumn("batch_no", F.lit(b).cast("long"))
        path = store.scratch(f"outcomes-{number}")
        tagged.write.mode("errorifexists").parquet(path)
        tagged_paths.append(path)
        if not store.applied("clean_orders", number):
            if not store.applied(ACCEPT, number):
                outcome = store.spark.read.parquet(path)
                store.save_batch(outcome.where(F.col("outcome") == ACCEPTED).select(*stored.columns), number)
            store.append("clean_orders", store.read_batch(number), number)
    if not tag_outcomes:
        return None
    if not tagged_paths:
        return store.spark.createDataFrame([], "batch_no bigint, order_id bigint, outcome string")
    return store.spark.read.parquet(*tagged_paths)
