"""Raw-feed validation and schema drift, against brute-force pandas counts."""

import datetime as dt
import re

import duckdb
import pandas as pd
import pytest

from ledgerline import jobs
from ledgerline.plans import checks
from ledgerline.plans.checks import CENT_AMOUNTS, VALIDATION_RULES

from conftest import data_dir


def valid_day(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def valid_date(text):
    if valid_day(text):
        return True
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def brute_counts(df: pd.DataFrame) -> dict:
    cols = set(df.columns)
    n = {r: 0 for r in VALIDATION_RULES}
    n["order_id_null"] = int(df["order_id"].isna().sum())
    sizes = df["order_id"].dropna().value_counts()
    n["order_id_repeated"] = int(sizes[sizes > 1].sum())
    n["record_repeated"] = int(df.astype(str).duplicated().sum())
    n["customer_id_null"] = int(df["customer_id"].isna().sum())
    n["date_null"] = int(df["date"].isna().sum())
    n["date_invalid"] = int(sum(1 for x in df["date"] if x is not None and not valid_date(x)))
    n["expiry_invalid"] = int(
        sum(1 for x in df["cashback_expiration_date"] if x is not None and x != "0" and not valid_day(x))
    )
    over = pd.Series(False, index=df.index)
    for c in CENT_AMOUNTS:
        if c in cols:
            over |= df[c].apply(lambda v: v is not None and not pd.isna(v) and abs(round(float(v), 2)) >= 1e8)
    n["amount_overflow"] = int(over.sum())
    n["partner_incomplete"] = int((df["store_name"].isna() | df["branch_name"].isna()).sum())
    return n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_validate_raw_orders(spark, scale):
    folder = data_dir(scale)
    got = {}
    for r in jobs.validate_raw_orders(spark, folder).collect():
        got.setdefault(r.table_name, {})[r.rule] = r.failing_rows
    con = duckdb.connect()
    for t in ("order_log", "order_arrivals", "order_arrivals_v2"):
        df = con.execute(f"SELECT * FROM read_parquet('{folder}/{t}.parquet')").df()
        df = df.astype(object).where(df.notna(), None)
        assert got[t] == brute_counts(df), t


def test_detect_schema_drift(spark):
    rows = {(r.table_name, r.column_name): (r.change, r.old_type, r.new_type)
            for r in jobs.detect_schema_drift(spark, data_dir("sf0.001")).collect()}
    assert rows[("order_arrivals_v2", "zone")] == ("dropped", "string", None)
    assert rows[("order_arrivals_v2", "channel")] == ("added", None, "string")
    assert rows[("order_arrivals", "batch_no")] == ("added", None, "bigint")
    assert rows[("order_arrivals", "arrived_at")] == ("added", None, "timestamp")
    assert ("order_arrivals", "gmv") not in rows


def test_load_fails_on_mistyped_column(spark, tmp_path):
    from pyspark.sql import functions as F

    from ledgerline.sources.tables import SchemaMismatch, read_raw_orders

    raw = spark.read.parquet(f"{data_dir('sf0.001')}/order_log.parquet")
    retyped = str(tmp_path / "retyped.parquet")
    raw.withColumn("gmv", F.col("gmv").cast("string")).write.parquet(retyped)
    with pytest.raises(SchemaMismatch):
        read_raw_orders(spark, retyped)
    missing = str(tmp_path / "missing.parquet")
    raw.drop("zone").write.parquet(missing)
    with pytest.raises(SchemaMismatch):
        read_raw_orders(spark, missing)
    assert read_raw_orders(spark, f"{data_dir('sf0.001')}/order_arrivals.parquet").columns == raw.columns


def test_differences_count_copies_and_nulls(spark):
    left = spark.createDataFrame([(1, None), (1, None), (None, 1), (2, 2)], "a int, b int")
    right = spark.createDataFrame([(1, None), (2, 2), (2, 2), (3, 3)], "a int, b int")
    assert checks.multiset_differences(left, right) == (2, 2)
    assert checks.multiset_differences(left.limit(0), right.limit(0)) == (0, 0)
