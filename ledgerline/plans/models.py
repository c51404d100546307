"""The eight order models, each a pure DataFrame -> DataFrame function.

    raw orders -> clean_orders -+-> order_facts -----> monthly_growth (growth.py)
                                +-> customer_ledger -> customer_snapshot -> rfm_tiers
                                +-> partner_ledger
                                +-> campaign_ledger

Rows of one key are ordered by order_date (NULL last), then order_id, then
index_id, so every running value is deterministic even for same-day orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    ACTIVITY_LABELS,
    FREQUENCY_LABELS,
    MONETARY_LABELS,
    band,
    cashback_status,
    discount_percentage,
    is_promoted,
    load_timestamp,
    money,
    partner_key,
    sentinel_date,
    to_order_date,
)
from ledgerline.operators.ranking import percent_ranks
from ledgerline.operators.running import HotKeySplit, LedgerSpec, running_ledger
from ledgerline.sources.schema import FACT_COLUMNS, SHARES

ORDER_TIES = ["order_id", "index_id"]


def clean_orders(raw: DataFrame, as_of: datetime | None = None, carry: list[str] | None = None) -> DataFrame:
    """Type, rename and enrich every raw order record; nothing is filtered.

    Dates keep the first ten characters of the text; amounts other than the
    order value are rounded to cents; partner_id hashes store and branch; the
    discount percentage uses the raw, unrounded amounts. A delivery without
    `zone` gives a table without it; a `channel` column is kept, and so are the
    columns named in `carry` (both before created_at).
    """
    extra = [c for c in raw.columns if c == "channel"] + list(carry or [])
    return raw.select(
        "index_id",
        "order_id",
        to_order_date("date").alias("order_date"),
        "customer_id",
        *(["zone"] if "zone" in raw.columns else []),
        "cuisine",
        "store_name",
        "branch_name",
        partner_key("store_name", "branch_name").alias("partner_id"),
        "promo_id",
        F.col("promo_name").alias("campaign_name"),
        sentinel_date("cashback_expiration_date").alias("cashback_expiration_date"),
        F.col("gmv").alias("order_total"),
        money("cashback_gained").alias("cashback_gained"),
        money("cashback_remaining_snapshot").alias("cashback_remaining"),
        money("cashback_redeemed").alias("cashback_redeemed"),
        money("discount").alias("discount"),
        discount_percentage("discount", "gmv").alias("discount_percentage"),
        money("platform_commission").alias("platform_commission"),
        *[money(s).alias(s) for s in SHARES],
        *extra,
        load_timestamp(as_of).alias("created_at"),
    )


def order_facts(clean: DataFrame) -> DataFrame:
    """The narrow order fact table read by the monthly growth model.

    Columns that a later layout of the deliveries no longer has are left out.
    """
    return clean.select(*[c for c in FACT_COLUMNS if c in clean.columns])


CUSTOMER_MEASURES = {
    "running_gross_revenue": "order_total",
    "running_cashback_earned": "cashback_gained",
    "running_discount_applied": "discount",
    "running_cltv": "platform_commission",
    "running_cashback_redeemed": "cashback_redeemed",
    "running_platform_discount_share": "platform_discount_share",
    "running_merchant_discount_share": "merchant_discount_share",
    "running_platform_cashback_share": "platform_cashback_share",
    "running_merchant_cashback_share": "merchant_cashback_share",
}

CUSTOMER_LEDGER_COLUMNS = [
    "customer_id",
    "order_date",
    *CUSTOMER_MEASURES,
    "running_total_orders",
    "acquisition_campaign",
    "last_campaign_engaged",
    "last_order_id",
    "last_partner_id",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
    "cashback_promo_status",
    "created_at",
]


def customer_ledger(
    clean: DataFrame, as_of: datetime | None = None, split: HotKeySplit | None = HotKeySplit()
) -> DataFrame:
    """One row per order with the customer's lifetime-to-date values.

    Keeps `order_id` and `index_id` out of the result; `last_order_id` is the
    row's own order id.
    """
    spec = LedgerSpec(
        keys=["customer_id"],
        ties=ORDER_TIES,
        sums={name: F.col(m) for name, m in CUSTOMER_MEASURES.items()},
        count="running_total_orders",
        first_of_key={"acquisition_campaign": F.col("campaign_name")},
        last_of_date={"last_campaign_engaged": F.col("campaign_name")},
        key_min={"first_order_date": F.col("order_date")},
        key_max={"last_order_date": F.col("order_date")},
        gap_days="days_since_last_order",
    )
    base = clean.select(
        "customer_id",
        "order_date",
        "order_id",
        "index_id",
        "partner_id",
        "campaign_name",
        "cashback_gained",
        "cashback_remaining",
        *[m for m in CUSTOMER_MEASURES.values() if m != "cashback_gained"],
    )
    ledger = running_ledger(base, spec, split)
    return ledger.select(
        "customer_id",
        "order_date",
        *CUSTOMER_MEASURES,
        "running_total_orders",
        "acquisition_campaign",
        "last_campaign_engaged",
        F.col("order_id").alias("last_order_id"),
        F.col("partner_id").alias("last_partner_id"),
        "first_order_date",
        "last_order_date",
        "days_since_last_order",
        cashback_status("cashback_gained", "cashback_remaining").alias("cashback_promo_status"),
        load_timestamp(as_of).alias("created_at"),
    )


def partner_measures() -> dict:
    """Output name -> per-order measure of the partner ledger (net is per row: NULL if either side is)."""
    return {
    "running_gross_revenue": F.col("order_total"),
    "running_partner_net_revenue": F.col("order_total") - F.col("platform_commission"),
    "running_platform_revenue": F.col("platform_commission"),
    "running_cashback_redeemed": F.col("cashback_redeemed"),
    "running_total_discounts": F.col("discount"),
    "running_platform_discount_cost": F.col("platform_discount_share"),
    "running_partner_discount_cost": F.col("merchant_discount_share"),
    "running_platform_cashback_cost": F.col("platform_cashback_share"),
    "running_partner_cashback_cost": F.col("merchant_cashback_share"),
    }

PARTNER_LEDGER_COLUMNS = [
    "partner_id",
    "order_date",
    "running_gross_revenue",
    "running_partner_net_revenue",
    "running_platform_revenue",
    "running_cashback_redeemed",
    "running_total_discounts",
    "running_total_orders",
    "running_platform_discount_cost",
    "running_partner_discount_cost",
    "running_platform_cashback_cost",
    "running_partner_cashback_cost",
]


def partner_ledger_with_ids(clean: DataFrame, split: HotKeySplit | None = HotKeySplit()) -> DataFrame:
    """The partner ledger plus the order_id and index_id that place each row."""
    spec = LedgerSpec(
        keys=["partner_id"],
        ties=ORDER_TIES,
        sums=partner_measures(),
        count="running_total_orders",
    )
    base = clean.select(
        "partner_id",
        "order_date",
        "order_id",
        "index_id",
        "order_total",
        "platform_commission",
        "cashback_redeemed",
        "discount",
        *SHARES,
    )
    return running_ledger(base, spec, split).select(*PARTNER_LEDGER_COLUMNS, *ORDER_TIES)


def partner_ledger(clean: DataFrame, split: HotKeySplit | None = HotKeySplit()) -> DataFrame:
    """One row per order with the partner's running revenue and costs.

    The NULL partner (store or branch missing) is one partner. One partner may
    hold a large share of all orders; hot partners are split by day (see
    `running_ledger`), so no task holds all of its rows.
    """
    return partner_ledger_with_ids(clean, split).select(*PARTNER_LEDGER_COLUMNS)


CAMPAIGN_MEASURES = {
    "running_total_revenue": ("order_total", "decimal(28,4)"),
    "running_total_ad_profit": ("platform_commission", "decimal(20,2)"),
    "running_total_ad_spend": ("discount", "decimal(20,2)"),
    "running_total_incentives": ("cashback_gained", "decimal(20,2)"),
    "running_total_campaign_cost": ("_cost", "decimal(21,2)"),
}

CAMPAIGN_LEDGER_COLUMNS = ["campaign_name", "order_date", "running_total_conversions", *CAMPAIGN_MEASURES]


def campaign_daily(clean: DataFrame) -> DataFrame:
    """Per (campaign, day) totals of promoted orders; the unit the campaign ledger accumulates."""
    promoted = clean.where(is_promoted("campaign_name")).withColumn(
        "_cost", F.col("discount") + F.col("cashback_gained")
    )
    return promoted.groupBy("campaign_name", "order_date").agg(
        F.count("order_id").alias("running_total_conversions"),
        *[F.sum(src).alias(name) for name, (src, _) in CAMPAIGN_MEASURES.items()],
    )


def accumulate_campaign_days(daily: DataFrame) -> DataFrame:
    """Running totals over a campaign's days (NULL day last), cast back to the day sums' types."""
    w = (
        Window.partitionBy("campaign_name")
        .orderBy(F.col("order_date").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "campaign_name",
        "order_date",
        F.sum("running_total_conversions").over(w).alias("running_total_conversions"),
        *[F.sum(name).over(w).cast(dtype).alias(name) for name, (_, dtype) in CAMPAIGN_MEASURES.items()],
    )


def campaign_ledger(clean: DataFrame) -> DataFrame:
    """Running campaign results per campaign and order day.

    Orders are first summed per (campaign, day) with partial aggregation, so the
    window runs over days, not orders, and a campaign with many orders is no
    hot spot. Campaign names are compared exactly as stored.
    """
    return accumulate_campaign_days(campaign_daily(clean))


SNAPSHOT_COLUMNS = [
    "customer_id",
    "total_gross_revenue",
    "total_cashback_earned",
    "total_cashback_redeemed",
    "total_discount_applied",
    "total_cltv",
    "total_orders",
    "acquisition_campaign",
    "last_campaign_engaged",
    "last_order_date",
    "last_order_id",
    "last_partner_id",
    "first_order_date",
    "days_since_last_order",
    "cashback_promo_status",
    "created_at",
]

_SNAPSHOT_FROM_LEDGER = {
    "total_gross_revenue": "running_gross_revenue",
    "total_cashback_earned": "running_cashback_earned",
    "total_cashback_redeemed": "running_cashback_redeemed",
    "total_discount_applied": "running_discount_applied",
    "total_cltv": "running_cltv",
    "total_orders": "running_total_orders",
    "acquisition_campaign": "acquisition_campaign",
    "last_campaign_engaged": "last_campaign_engaged",
    "last_order_date": "order_date",
    "last_order_id": "last_order_id",
    "last_partner_id": "last_partner_id",
    "first_order_date": "first_order_date",
    "days_since_last_order": "days_since_last_order",
    "cashback_promo_status": "cashback_promo_status",
}


def latest_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Each customer's last ledger row, as one struct column `last`.

    Along a customer's rows `running_total_orders` strictly increases, so the last
    row is the one with the highest count; this also separates identical re-sent
    copies of one order. `max_by` combines partially before the shuffle, so a
    customer with many rows sends one row per task, not all of them. It sorts its rows,
    so those before the customer's last order date, which cannot be the last, are left out first.
    """
    value = F.struct(*[F.col(c) for c in _SNAPSHOT_FROM_LEDGER.values()])
    latest = ledger.where(F.col("order_date").isNull() | (F.col("order_date") >= F.col("last_order_date")))
    return latest.groupBy("customer_id").agg(F.max_by(value, F.col("running_total_orders")).alias("last"))


def customer_snapshot(ledger: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Lifetime totals and last-order facts from each customer's latest ledger row.

    `days_since_last_order` is the gap between the last two orders. A customer who
    never earned cashback keeps a NULL `total_cashback_earned`.
    """
    latest = latest_ledger_rows(ledger)
    return latest.select(
        "customer_id",
        *[F.col(f"last.{src}").alias(out) for out, src in _SNAPSHOT_FROM_LEDGER.items()],
        load_timestamp(as_of).alias("created_at"),
    )


RANK_COLUMNS = {
    "recency_rank": "last_order_date",
    "frequency_rank": "total_orders",
    "monetary_rank": "total_gross_revenue",
}


def customer_percent_ranks(snapshot: DataFrame) -> DataFrame:
    """Exact percent ranks of recency, frequency and revenue over all customers.

    A rank is (customers strictly before) / (n - 1), NULLs after every value and
    tied with each other, 0 when n = 1. Computed without a single-partition window.
    """
    ranked = percent_ranks(snapshot.select("customer_id", *RANK_COLUMNS.values()), RANK_COLUMNS)
    return ranked.select("customer_id", *RANK_COLUMNS)


RFM_COLUMNS = [
    "customer_id",
    "acquisition_campaign",
    "last_order_date",
    "order_count",
    "total_gross_revenue",
    "activity_status",
    "frequency_segment",
    "monetary_segment",
]


def rfm_tiers(snapshot: DataFrame) -> DataFrame:
    """Relative recency, frequency and monetary tiers for every customer.

    Cut points are at percent ranks 0.30 and 0.70. Tiers are relative: ties can
    leave a top tier empty, and a NULL revenue ranks highest.
    """
    base = snapshot.select(
        "customer_id",
        "acquisition_campaign",
        "last_order_date",
        F.col("total_orders").alias("order_count"),
        "total_gross_revenue",
    )
    ranked = percent_ranks(
        base,
        {"_r": "last_order_date", "_f": "order_count", "_m": "total_gross_revenue"},
    )
    return ranked.select(
        "customer_id",
        "acquisition_campaign",
        "last_order_date",
        "order_count",
        "total_gross_revenue",
        band("_r", ACTIVITY_LABELS).alias("activity_status"),
        band("_f", FREQUENCY_LABELS).alias("frequency_segment"),
        band("_m", MONETARY_LABELS).alias("monetary_segment"),
    )
