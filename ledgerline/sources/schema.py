"""Declared layouts of the raw order feed and of the stored models."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_MONEY = T.DecimalType(18, 4)
MONEY = T.DecimalType(10, 2)

# The ten money columns of the raw feed, in feed order.
RAW_AMOUNTS = [
    "gmv",
    "platform_commission",
    "cashback_gained",
    "cashback_remaining_snapshot",
    "discount",
    "platform_discount_share",
    "merchant_discount_share",
    "cashback_redeemed",
    "platform_cashback_share",
    "merchant_cashback_share",
]

# The 21 declared columns of the raw order feed, in feed order.
RAW_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("index_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("promo_id", T.StringType()),
        T.StructField("promo_name", T.StringType()),
        T.StructField("cashback_expiration_date", T.StringType()),
    ]
    + [T.StructField(name, RAW_MONEY) for name in RAW_AMOUNTS]
)

RAW_COLUMNS = [f.name for f in RAW_ORDER_SCHEMA.fields]

# Delivery metadata carried by the arrival feeds after the order columns.
ARRIVAL_COLUMNS = ["batch_no", "arrived_at"]

# The four cost shares, in the order every model lists them.
SHARES = [
    "platform_discount_share",
    "merchant_discount_share",
    "platform_cashback_share",
    "merchant_cashback_share",
]

# Output column order of the clean order table.
CLEAN_COLUMNS = [
    "index_id",
    "order_id",
    "order_date",
    "customer_id",
    "zone",
    "cuisine",
    "store_name",
    "branch_name",
    "partner_id",
    "promo_id",
    "campaign_name",
    "cashback_expiration_date",
    "order_total",
    "cashback_gained",
    "cashback_remaining",
    "cashback_redeemed",
    "discount",
    "discount_percentage",
    "platform_commission",
    *SHARES,
    "created_at",
]

# Output column order of the order fact table.
FACT_COLUMNS = [
    "order_id",
    "order_date",
    "order_total",
    "customer_id",
    "partner_id",
    "zone",
    "cuisine",
    "campaign_name",
    "discount",
    "discount_percentage",
    "cashback_gained",
    "cashback_remaining",
    "cashback_redeemed",
    "platform_commission",
    *SHARES,
]
