"""Spent cashback against a day-by-day replay of every customer's balance."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline import jobs

from conftest import data_dir


def replay(rows):
    """(earned, spent) per expiry month from (customer, day, gained, redeemed, expiry) rows."""
    earned, spent, customers = defaultdict(Decimal), defaultdict(Decimal), defaultdict(list)
    for customer, day, gained, redeemed, expiry in rows:
        if gained and gained > 0:
            earned[expiry and expiry.replace(day=1)] += gained
        if customer is not None and day is not None:
            customers[customer].append((day, gained or 0, redeemed or 0, expiry))
    for orders in customers.values():
        lots = []
        for day in sorted({o[0] for o in orders}):
            due = sum(o[2] for o in orders if o[0] == day and o[2] > 0)
            for lot in sorted((lot for lot in lots if lot[0] >= day), key=lambda lot: lot[0]):
                used = min(due, lot[1])
                lot[1] -= used
                due -= used
                spent[None if lot[0] == dt.date.max else lot[0].replace(day=1)] += used
            lots += [[o[3] or dt.date.max, o[1]] for o in orders if o[0] == day and o[1] > 0]
    return {month: (earned[month], spent[month]) for month in earned}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_schedule_matches_a_replay(spark, scale):
    folder = data_dir(scale)
    columns = ["customer_id", "order_date", "cashback_gained", "cashback_redeemed", "cashback_expiration_date"]
    rows = [tuple(r) for r in jobs.clean(spark, folder).select(*columns).collect()]
    found = jobs.cashback_expiry_schedule(spark, folder).collect()
    assert {r.expiry_month: (r.cashback_earned, r.cashback_spent) for r in found} == replay(rows)
    assert all(r.cashback_unspent == r.cashback_earned - r.cashback_spent >= 0 for r in found)
    assert sum(r.cashback_spent for r in found) > 0
