"""Column expressions shared by the models.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Under ANSI mode (Spark's default) the date and decimal casts fail
the job on bad input instead of producing NULLs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.sources.schema import MONEY

NO_PROMO = "NO PROMO"

# Labels of the cashback usage status of one order.
NO_CASHBACK = "No Cashback"
USED_PROMO = "Used The Promo"
NOT_USED = "Not Used"

# Tier labels from top to bottom, per RFM dimension.
ACTIVITY_LABELS = ("Active", "Dormant", "Churned")
FREQUENCY_LABELS = ("Power Buyers", "Regular Buyers", "One-Time Buyers")
MONETARY_LABELS = ("High-Value Customers", "Mid-Tier Customers", "Bargain Shoppers")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_order_date(c: str | Column) -> Column:
    """The date in the first ten characters of an ISO date or timestamp text."""
    return F.to_date(F.substring(col(c), 1, 10), "yyyy-MM-dd")


def sentinel_date(c: str | Column, sentinel: str = "0") -> Column:
    """A date text where `sentinel` means no date."""
    return F.to_date(F.nullif(col(c), F.lit(sentinel)), "yyyy-MM-dd")


def money(c: str | Column, dtype=MONEY) -> Column:
    """Round to cents, half away from zero; overflow fails the job under ANSI."""
    return col(c).cast(dtype)


def partner_key(store: str | Column, branch: str | Column) -> Column:
    """Hex MD5 of store then branch with no separator; NULL if either is NULL."""
    return F.md5(F.concat(col(store), col(branch)))


def discount_percentage(discount: str | Column, gmv: str | Column) -> Column:
    """100 * discount / gmv on the raw values when gmv > 0, else 0."""
    g = col(gmv)
    return F.when(g > 0, col(discount).cast("double") * 100.0 / g.cast("double")).otherwise(
        F.lit(0.0)
    )


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(c), "month")


def round_to_int(c: str | Column) -> Column:
    """Round half away from zero, then cast to int (a plain cast would truncate)."""
    return F.round(col(c), 0).cast("int")


def cashback_status(gained: str | Column, remaining: str | Column) -> Column:
    """Whether the cashback earned on an order was used; first match wins."""
    g, r = col(gained), col(remaining)
    return (
        F.when(g.isNull(), F.lit(NO_CASHBACK))
        .when(r < g, F.lit(USED_PROMO))
        .otherwise(F.lit(NOT_USED))
    )


def band(rank: str | Column, labels: tuple[str, str, str], low: float = 0.30, high: float = 0.70) -> Column:
    """Top label at or above `high`, middle at or above `low`, else bottom."""
    r = col(rank)
    top, middle, bottom = labels
    return F.when(r >= high, F.lit(top)).when(r >= low, F.lit(middle)).otherwise(F.lit(bottom))


def is_promoted(campaign: str | Column) -> Column:
    """True for a real campaign: not NULL and not exactly the no-campaign text."""
    c = col(campaign)
    return c.isNotNull() & (c != F.lit(NO_PROMO))


def load_timestamp(as_of: datetime | None = None) -> Column:
    """Audit time of a load: now, or a fixed time for reproducible runs."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def add_nullable(a: str | Column, b: str | Column) -> Column:
    """a + b that behaves like SUM over both: NULL only when both are NULL."""
    a, b = col(a), col(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )
