"""Brute-force, single-process replays of the delivery rules, for comparison in tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd


def order_day(text):
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return None
    return dt.date.fromisoformat(str(text)[:10])


def accept_replay(history: pd.DataFrame, arrivals: pd.DataFrame, lookback_days: int = 0):
    """(outcomes, accepted): every arrival row's outcome, and the accepted rows, batch by batch."""
    known = set(history["order_id"])
    dates = [d for d in map(order_day, history["date"]) if d is not None]
    mark = max(dates) if dates else None
    outcomes, accepted = [], []
    for b in sorted(arrivals["batch_no"].unique()):
        rows = arrivals[arrivals["batch_no"] == b]
        bound = None if mark is None else mark - dt.timedelta(days=lookback_days)
        new_ids, new_dates = set(), []
        for _, r in rows.iterrows():
            d = order_day(r["date"])
            if r["order_id"] in known:
                o = "known_order"
            elif d is None:
                o = "no_date"
            elif bound is not None and d < bound:
                o = "late"
            else:
                o = "accepted"
                new_ids.add(r["order_id"])
                new_dates.append(d)
                accepted.append(r)
            outcomes.append((int(b), int(r["order_id"]), o))
        known |= new_ids
        if new_dates:
            mark = max([mark, *new_dates]) if mark else max(new_dates)
    return outcomes, pd.DataFrame(accepted)


def late_monitor_replay(history: pd.DataFrame, arrivals: pd.DataFrame):
    dates = [d for d in map(order_day, history["date"]) if d is not None]
    mark = max(dates) if dates else None
    out = {}
    for b in sorted(arrivals["batch_no"].unique()):
        ds = [order_day(x) for x in arrivals[arrivals["batch_no"] == b]["date"]]
        late = [(mark - d).days for d in ds if d is not None and mark is not None and d < mark]
        out[int(b)] = (len(ds), len(late), sum(d is None for d in ds), max(late) if late else None)
        known = [d for d in ds if d is not None]
        if known:
            mark = max([mark, *known]) if mark else max(known)
    return out
