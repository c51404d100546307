"""Order updates that arrive in pieces change nothing until their delivery is complete."""

import os
import tempfile
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline import jobs
from ledgerline.streaming.complete import stream_complete_deliveries
from conftest import data_dir


def expected_status(folder):
    """Every delivery's row, counted in plain Python; and the complete deliveries' files."""
    con = duckdb.connect()
    files = con.execute(f"SELECT file_id, batch_no, row_count FROM read_parquet('{folder}/delivery_files.parquet')").fetchall()
    rows = con.execute(f"SELECT file_id, index_id, order_id, updated_at FROM read_parquet('{folder}/order_updates.parquet')").fetchall()
    records, delivery = defaultdict(set), {f: b for f, b, _ in files}
    for f, index, _, _ in rows:
        records[f].add(index)
    done = {b: all(len(records[f]) >= n for f, d, n in files if d == b) for b in delivery.values()}
    latest = {}
    for f, index, order, at in rows:
        if done.get(delivery.get(f)):
            latest[order] = max(latest.get(order, (at, index, f)), (at, index, f))
    current = Counter(delivery[f] for _, _, f in latest.values())
    status = {
        (b, sum(d == b for _, d, _ in files), sum(d == b and len(records[f]) >= n for f, d, n in files),
         sum(n for _, d, n in files if d == b), len(set().union(*(records[f] for f, d, _ in files if d == b))), done[b], current[b])
        for b in done
    }
    return status, [f for f, b in delivery.items() if done[b]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_of_every_delivery(spark, scale):
    folder = data_dir(scale)
    found = jobs.stream_complete_deliveries(spark, folder).collect()
    assert {tuple(r) for r in found} == expected_status(folder)[0]
