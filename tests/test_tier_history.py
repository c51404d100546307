"""Tier runs against the tiers of every month end, each ranked from scratch."""

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions.columns import ACTIVITY_LABELS, FREQUENCY_LABELS, MONETARY_LABELS

from conftest import data_dir


def monthly_tiers(orders):
    """{customer: [(month, labels)]} from (customer, day, total) rows, ranking all customers so far each month."""
    months = sorted({day.replace(day=1) for _, day, _ in orders})
    at, found = months[0], {}
    while at <= months[-1]:
        after = (at + dt.timedelta(days=32)).replace(day=1)
        state = {}
        for customer, day, total in orders:
            if day < after:
                last, n, revenue = state.get(customer, (dt.date.min, 0, None))
                state[customer] = max(last, day), n + 1, revenue if total is None else (revenue or 0) + total
        labels = {c: [] for c in state}
        for i, names in enumerate((ACTIVITY_LABELS, FREQUENCY_LABELS, MONETARY_LABELS)):
            values = sorted(((s[i] is None, s[i] or 0) if i == 2 else (False, s[i]) for s in state.values()))
            below = {}
            for place, value in enumerate(values):
                below.setdefault(value, place)
            for customer, s in state.items():
                value = (s[i] is None, s[i] or 0) if i == 2 else (False, s[i])
                rank = below[value] / max(len(state) - 1, 1)
                labels[customer].append(names[0] if rank >= 0.7 else names[1] if rank >= 0.3 else names[2])
        for customer, three in labels.items():
            found.setdefault(customer, []).append((at, tuple(three)))
        at = after
    return found


def expected_runs(orders):
    runs = set()
    for customer, months in monthly_tiers(orders).items():
        for three, some in groupby(months, key=lambda m: m[1]):
            some = list(some)
            runs.add((customer, some[0][0], some[-1][0], *three))
    return runs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_runs_match_every_month_end(spark, scale):
    folder = data_dir(scale)
    dated = jobs.clean(spark, folder).where("order_date is not null")
    orders = [tuple(r) for r in dated.select("customer_id", "order_date", "order_total").collect()]
    rows = jobs.customer_tier_history(spark, folder).collect()
    assert len(rows) == len(set(map(tuple, rows)))
    assert set(map(tuple, rows)) == expected_runs(orders)


def test_last_runs_equal_the_current_tiers(spark):
    folder = data_dir("sf0.001")
    history = jobs.customer_tier_history(spark, folder)
    last = history.where(F.col("to_month") == history.agg(F.max("to_month")).scalar())
    dated = jobs.clean(spark, folder).where("order_date is not null")
    tiers = jobs.models.rfm_tiers(jobs.models.customer_snapshot(jobs.models.customer_ledger(dated)))
    columns = ["customer_id", "activity_status", "frequency_segment", "monetary_segment"]
    assert set(map(tuple, last.select(*columns).collect())) == set(map(tuple, tiers.select(*columns).collect()))
