"""Eight hand-made orders whose model results are worked out by hand.

The orders are made up for the test: same-day orders, a NULL partner, a NULL
order value, a refund, and two store/branch pairs that hash alike.
"""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import growth, models
from ledgerline.sources.schema import RAW_ORDER_SCHEMA


def d(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


# order, date, customer, store, branch, promo, gmv, commission, discount, gained,
# remaining, redeemed, platform/merchant discount share, platform/merchant cashback share, expiry
ORDERS = [
    (1, "2024-01-05", 1, "ab", "c", "WELCOME", 100, 10, 20, 5, 0, 0, 8, 12, 2, 3, "2024-02-04"),
    (2, "2024-01-05", 1, "a", "bc", "NO PROMO", 46, 5, 0, None, None, 5, 0, 0, None, None, "0"),
    (3, "2024-01-05", 2, "Pizza", "North", "WELCOME", 80, 8, 10, None, None, 0, 4, 6, None, None, "0"),
    (4, "2024-01-31", 3, "Pizza", None, None, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, "0"),
    (5, "2024-02-10", 1, "Pizza", "North", "SPRING", 200, 20, 30, 10, 10, 0, 12, 18, 4, 6, "2024-03-11"),
    (6, "2024-02-10", 4, "Pizza", "North", "WELCOME", None, 1.005, 5, 2, None, 0, 2, 3, 1, 1, "2024-03-11"),
    (7, "2024-04-01", 2, "ab", "c", "NO PROMO", -20, -2, 0, None, None, 0, 0, 0, None, None, "0"),
    (8, "2024-04-01", 1, "ab", "c", "SPRING", 60, 6, 6, 3, 1, 2, 2, 4, 1, 2, "2024-05-01"),
]


@pytest.fixture(scope="module")
def clean(spark):
    rows = []
    for o in ORDERS:
        (oid, day, cust, store, branch, promo, gmv, comm, disc, gained, remaining, redeemed, pd, md, pc, mc, exp) = o
        rows.append(
            (oid, oid, day, cust, "Z", "C", store, branch, None, promo, exp,
             d(gmv), d(comm), d(gained), d(remaining), d(disc), d(pd), d(md), d(redeemed), d(pc), d(mc))
        )
    raw = spark.createDataFrame(rows, RAW_ORDER_SCHEMA)
    return models.clean_orders(raw).cache()


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_clean_orders(clean):
    rows = by(clean, "order_id")
    assert [rows[(i,)]["discount_percentage"] for i in range(1, 9)] == [20.0, 0.0, 12.5, 0.0, 15.0, 0.0, 0.0, 10.0]
    assert rows[(6,)]["platform_commission"] == Decimal("1.01")
    shared = "900150983cd24fb0d6963f7d28e17f72"
    assert {rows[(i,)]["partner_id"] for i in (1, 2, 7, 8)} == {shared}
    assert rows[(4,)]["partner_id"] is None
    assert rows[(1,)]["cashback_expiration_date"] == date(2024, 2, 4)
    assert rows[(2,)]["cashback_expiration_date"] is None


def test_customer_ledger_same_day_peers(clean):
    led = models.customer_ledger(clean).where(F.col("customer_id") == 1).orderBy("running_total_orders").collect()
    assert [r["running_gross_revenue"] for r in led] == [100, 146, 346, 406]
    assert [r["days_since_last_order"] for r in led] == [None, 0, 36, 51]
    assert [r["last_campaign_engaged"] for r in led] == ["NO PROMO", "NO PROMO", "SPRING", "SPRING"]
    assert {r["acquisition_campaign"] for r in led} == {"WELCOME"}


def test_partner_ledger_collision_and_nulls(clean):
    led = models.partner_ledger(clean)
    shared = led.where(F.col("partner_id") == "900150983cd24fb0d6963f7d28e17f72").orderBy("running_total_orders").collect()
    assert [r["running_gross_revenue"] for r in shared] == [100, 146, 126, 186]
    assert [r["running_partner_net_revenue"] for r in shared] == [90, 131, 113, 167]
    north = led.where(F.col("partner_id") == F.md5(F.lit("PizzaNorth"))).orderBy("running_total_orders").collect()
    assert [r["running_gross_revenue"] for r in north] == [80, 280, 280]
    assert [r["running_partner_net_revenue"] for r in north] == [72, 252, 252]


def test_campaign_ledger(clean):
    rows = by(models.campaign_ledger(clean), "campaign_name", "order_date")
    w1 = rows[("WELCOME", date(2024, 1, 5))]
    assert (w1["running_total_conversions"], w1["running_total_revenue"], w1["running_total_ad_profit"]) == (2, 180, 18)
    assert (w1["running_total_ad_spend"], w1["running_total_incentives"], w1["running_total_campaign_cost"]) == (30, 5, 25)
    w2 = rows[("WELCOME", date(2024, 2, 10))]
    assert (w2["running_total_conversions"], w2["running_total_ad_profit"], w2["running_total_campaign_cost"]) == (
        3, Decimal("19.01"), 32)
    s2 = rows[("SPRING", date(2024, 4, 1))]
    assert (s2["running_total_revenue"], s2["running_total_campaign_cost"]) == (260, 49)
    assert len(rows) == 4


def test_snapshot(clean):
    snap = by(models.customer_snapshot(models.customer_ledger(clean)), "customer_id")
    c1 = snap[(1,)]
    assert (c1["total_gross_revenue"], c1["total_cashback_earned"], c1["total_cltv"], c1["total_orders"]) == (
        406, 18, 41, 4)
    assert (c1["last_order_id"], c1["days_since_last_order"], c1["cashback_promo_status"]) == (8, 51, "Used The Promo")
    c2 = snap[(2,)]
    assert c2["total_cashback_earned"] is None and c2["last_campaign_engaged"] == "NO PROMO"
    assert c2["days_since_last_order"] == 87 and c2["cashback_promo_status"] == "No Cashback"
    assert snap[(4,)]["total_gross_revenue"] is None and snap[(4,)]["total_cltv"] == Decimal("1.01")
    assert snap[(3,)]["acquisition_campaign"] is None


def test_monthly_growth(clean):
    rows = by(growth.monthly_growth(models.order_facts(clean)), "month")
    jan = rows[(date(2024, 1, 1),)]
    assert (jan["active_customers"], jan["new_customers"], jan["total_orders"], jan["total_revenue"]) == (3, 3, 4, 226)
    assert (jan["average_order_value"], jan["platform_net_revenue"], jan["average_sale_profit"]) == (57, 13, 5.75)
    feb = rows[(date(2024, 2, 1),)]
    assert (feb["platform_gross_revenue"], feb["platform_net_revenue"], feb["average_sale_profit"]) == (
        Decimal("21.01"), Decimal("2.01"), 10.505)
    apr = rows[(date(2024, 4, 1),)]
    assert apr["new_customers"] == 0 and apr["average_order_value"] == 20
    assert (date(2024, 3, 1),) not in rows


def test_rfm_tiers(clean):
    tiers = by(models.rfm_tiers(models.customer_snapshot(models.customer_ledger(clean))), "customer_id")
    got = {k[0]: (r["activity_status"], r["frequency_segment"], r["monetary_segment"]) for k, r in tiers.items()}
    assert got == {
        1: ("Dormant", "Power Buyers", "Mid-Tier Customers"),
        2: ("Dormant", "Regular Buyers", "Mid-Tier Customers"),
        3: ("Churned", "One-Time Buyers", "Bargain Shoppers"),
        4: ("Dormant", "One-Time Buyers", "High-Value Customers"),
    }


def test_one_customer_ranks_zero(spark, clean):
    snap = models.customer_snapshot(models.customer_ledger(clean.where(F.col("order_id") == 1)))
    r = models.rfm_tiers(snap).collect()[0]
    assert (r["activity_status"], r["frequency_segment"], r["monetary_segment"]) == (
        "Churned", "One-Time Buyers", "Bargain Shoppers")


def test_bad_input_fails(spark):
    # A made-up expiry that is not a date must fail the load, not become NULL.
    row = (1, 1, "2024-01-05", 1, "Z", "C", "s", "b", None, "P", "soon") + (d(1),) * 10
    raw = spark.createDataFrame([row], RAW_ORDER_SCHEMA)
    with pytest.raises(Exception):
        models.clean_orders(raw).collect()
    big = (1, 1, "2024-01-05", 1, "Z", "C", "s", "b", None, "P", "0", d(1), d(1), d(1), d(1), d(100000000))
    raw = spark.createDataFrame([big + (d(1),) * 5], RAW_ORDER_SCHEMA)
    with pytest.raises(Exception):
        models.clean_orders(raw).collect()
