"""Scores against what customers did next, and their independence of later orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.repeat_orders import repeat_order_scores

from conftest import data_dir

AS_OF = dt.date(2025, 4, 1)


def ranked_right(rows):
    """Share of pairs of one who ordered again and one who did not in which the first scores higher."""
    yes = [r.probability for r in rows if r.ordered_again]
    no = [r.probability for r in rows if not r.ordered_again]
    return sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores_tell_who_orders_again(spark, scale):
    folder = data_dir(scale)
    rows = jobs.repeat_order_scores(spark, folder, AS_OF).collect()
    orders = jobs.clean(spark, folder).where("customer_id is not null and order_date is not null")
    days = {}
    for customer, day in orders.select("customer_id", "order_date").distinct().collect():
        days.setdefault(customer, []).append((day - AS_OF).days)
    expected = {c: any(0 < d <= 90 for d in ds) for c, ds in days.items() if min(ds) <= 0}
    assert len(rows) == len(expected) and {r.customer_id: r.ordered_again for r in rows} == expected
    assert all(0 <= r.probability <= 1 for r in rows)
    assert ranked_right(rows) >= 0.7
    assert abs(sum(r.probability for r in rows) - sum(r.ordered_again for r in rows)) / len(rows) <= 0.1


def test_later_orders_change_no_score(spark):
    clean = jobs.clean(spark, data_dir("sf0.001"))
    scores = {r.customer_id: r.probability for r in repeat_order_scores(clean, AS_OF).collect()}
    cut = repeat_order_scores(clean.where(F.col("order_date") <= F.lit(AS_OF)), AS_OF).collect()
    assert {r.customer_id for r in cut} == set(scores) and not any(r.ordered_again for r in cut)
    assert all(abs(r.probability - scores[r.customer_id]) < 0.001 for r in cut)


@pytest.mark.parametrize("days_ago, chance", [((5,), 0.5), ((400,), 0.0), ((20, 100, 190, 280, 370), 1.0), ((), None)])
def test_histories_that_teach_nothing(spark, days_ago, chance):
    rows = [(1, AS_OF - dt.timedelta(days=d)) for d in days_ago] + [(None, AS_OF), (2, None)]
    clean = spark.createDataFrame(rows, "customer_id long, order_date date")
    found = [tuple(r) for r in repeat_order_scores(clean, AS_OF).collect()]
    assert found == ([] if chance is None else [(1, chance, False)])
