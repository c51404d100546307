"""Data-quality checks on the raw feed and on the stored models.

Each check returns its findings as a DataFrame; an empty result or zero counts
means it passes. Counts over many columns are taken in one pass per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import is_promoted
from ledgerline.operators.merge import sync_columns
from ledgerline.sources.schema import RAW_COLUMNS

# Columns the customer snapshot declares not NULL, in declaration order.
SNAPSHOT_NOT_NULL = [
    "customer_id",
    "total_gross_revenue",
    "total_cashback_earned",
    "total_cashback_redeemed",
    "total_discount_applied",
    "total_cltv",
    "total_orders",
    "last_order_date",
    "last_order_id",
]

# Key columns of the clean order table that must not be NULL.
CLEAN_NOT_NULL = ["order_id", "order_date", "customer_id"]


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of `key` held by more than one row, with their counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_keys(snapshot: DataFrame, clean: DataFrame) -> DataFrame:
    """Repeated customer ids in the snapshot and repeated order ids in the clean orders."""
    return repeated_keys(snapshot, "customer_id").select(
        F.lit("customer_snapshot").alias("model"), "key_value", "occurrences"
    ).unionByName(
        repeated_keys(clean, "order_id").select(F.lit("clean_orders").alias("model"), "key_value", "occurrences")
    )


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One row per column with its NULL count and the table's row count, from one scan."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(columns)],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("null_rows")) for i, c in enumerate(columns)])
    )
    return agg.select(F.lit(model).alias("model"), rows.alias("r"), "_total").select(
        "model", "r.column_name", "r.null_rows", F.col("_total").alias("total_rows")
    )


def check_not_null(snapshot: DataFrame, clean: DataFrame) -> DataFrame:
    """NULL counts in the snapshot's declared not-NULL columns and the clean order keys."""
    return null_counts(snapshot, "customer_snapshot", SNAPSHOT_NOT_NULL).unionByName(
        null_counts(clean, "clean_orders", CLEAN_NOT_NULL)
    )


def run_snapshot_tests(snapshot: DataFrame) -> DataFrame:
    """The snapshot's ten declared tests (one unique, nine not-NULL) with failing-row counts."""
    dup = repeated_keys(snapshot, "customer_id").agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("test"), F.lit("customer_id").alias("column_name"), "failures"
    )
    nulls = null_counts(snapshot, "customer_snapshot", SNAPSHOT_NOT_NULL).select(
        F.lit("not_null").alias("test"), "column_name", F.col("null_rows").alias("failures")
    )
    return dup.unionByName(nulls).withColumn("passed", F.col("failures") == 0)


def record_digest(columns: list[str]) -> list[Column]:
    """128 bits that stand for a whole record, equal for equal records.

    Hashing skips NULLs, so which columns are NULL is hashed too.
    """
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(i), *values).alias(f"_record{i}") for i in range(2)]


def multiset_differences(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    """Rows found only in `left` and rows found only in `right`, counting repeats (NULLs equal).

    Both are read once, and only digests of their rows are shuffled.
    """
    sides = [
        side.select(*record_digest(left.columns), F.lit(sign).alias("_n"))
        for side, sign in ((left, 1), (sync_columns(right, left.schema), -1))
    ]
    surplus = sides[0].unionByName(sides[1]).groupBy("_record0", "_record1").agg(F.sum("_n").alias("_n"))
    found = surplus.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return found[0] or 0, found[1] or 0


def copies_of_records(df: DataFrame, keep: list[str]) -> DataFrame:
    """`keep`, the record's digest and `_copies`, one row per distinct record.

    Only the digests are shuffled, not the full-width rows, and the copies are counted
    before that, so a record repeated many times costs one row per task.
    """
    digest = record_digest(df.columns)
    return df.select(*keep, *digest).groupBy(*keep, "_record0", "_record1").agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_orders_report(raw: DataFrame) -> DataFrame:
    """Order ids delivered more than once: copies, distinct records and their index ids."""
    per_order = copies_of_records(raw.select(*RAW_COLUMNS), ["order_id", "index_id"]).groupBy("order_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.array_sort(F.collect_set("index_id")).alias("index_ids"),
    )
    return per_order.where(F.col("copies") > 1).select(
        "order_id", "copies", "distinct_records", "index_ids", (F.col("distinct_records") > 1).alias("conflicting")
    )


def partner_key_collisions(clean: DataFrame) -> DataFrame:
    """Partner keys produced by two or more distinct (store, branch) pairs."""
    pairs = (
        clean.where(F.col("partner_id").isNotNull())
        .groupBy("partner_id", "store_name", "branch_name")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return (
        pairs.groupBy("partner_id")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("_orders").alias("orders"))
        .where(F.col("pairs") >= 2)
    )


def normal_campaign_name(c) -> F.Column:
    """Trimmed, inner white space collapsed to one space, lower-cased."""
    trimmed = F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.lower(trimmed)


def campaign_name_variants(raw: DataFrame) -> DataFrame:
    """Campaign names that differ only by case or white space, grouped by normal form."""
    names = raw.where(F.col("promo_name").isNotNull()).groupBy("promo_name").agg(F.count(F.lit(1)).alias("_n"))
    grouped = names.groupBy(normal_campaign_name(F.col("promo_name")).alias("normal_name")).agg(
        F.array_sort(F.collect_list("promo_name")).alias("spellings"),
        F.sum("_n").alias("orders"),
    )
    return grouped.where(F.size("spellings") >= 2)


def share_consistency_check(raw: DataFrame) -> DataFrame:
    """Raw orders whose platform and merchant shares do not add up to the amount they split."""

    def rule(name, total, platform, merchant):
        checked = F.col(total).isNotNull() & F.col(platform).isNotNull() & F.col(merchant).isNotNull()
        failing = checked & ((F.col(platform) + F.col(merchant)) != F.col(total))
        return F.count_if(failing).alias(f"{name}_f"), F.count_if(checked).alias(f"{name}_c")

    agg = raw.agg(
        *rule("discount_split", "discount", "platform_discount_share", "merchant_discount_share"),
        *rule("cashback_split", "cashback_gained", "platform_cashback_share", "merchant_cashback_share"),
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(r).alias("rule"), F.col(f"{r}_f").alias("failing_rows"), F.col(f"{r}_c").alias("checked_rows"))
                for r in ("discount_split", "cashback_split")
            ]
        )
    )
    return agg.select(rows.alias("x")).select("x.*")


def null_partner_orders(raw: DataFrame) -> DataFrame:
    """Orders that fall into the single NULL partner, by which name is missing."""
    store, branch = F.col("store_name"), F.col("branch_name")
    part = (
        F.when(store.isNull() & branch.isNull(), F.lit("both"))
        .when(store.isNull(), F.lit("store"))
        .when(branch.isNull(), F.lit("branch"))
    )
    return (
        raw.where(part.isNotNull())
        .groupBy(part.alias("missing_part"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("gmv").cast("decimal(28,4)").alias("revenue"),
            F.count_distinct("store_name").alias("stores"),
        )
    )


def reconcile_models(
    clean: DataFrame,
    snapshot: DataFrame,
    growth: DataFrame,
    partner_ledger: DataFrame,
    campaign_ledger: DataFrame,
    tiers: DataFrame,
) -> DataFrame:
    """Cross-checks of totals between the stored models; `matches` is NULL-safe equality."""
    dec = T.DecimalType(38, 4)
    orders = clean.agg(F.count("order_id").cast(dec).alias("v"))
    revenue = clean.agg(F.sum("order_total").cast(dec).alias("v"))
    promoted = clean.where(is_promoted("campaign_name")).agg(F.count("order_id").cast(dec).alias("v"))
    last_day = campaign_ledger.groupBy("campaign_name").agg(
        F.max_by("running_total_conversions", F.struct(F.col("order_date").isNull(), F.col("order_date"))).alias("c")
    )

    def check(name, left, right):
        return left.select(F.lit(name).alias("check"), F.lit(True).alias("_left"), "v").unionByName(
            right.select(F.lit(name).alias("check"), F.lit(False).alias("_left"), "v")
        )

    checks = [
        check("snapshot_orders", snapshot.agg(F.sum("total_orders").cast(dec).alias("v")), orders),
        check("growth_orders", growth.agg(F.sum("total_orders").cast(dec).alias("v")), orders),
        check("growth_revenue", growth.agg(F.sum("total_revenue").cast(dec).alias("v")), revenue),
        check("snapshot_revenue", snapshot.agg(F.sum("total_gross_revenue").cast(dec).alias("v")), revenue),
        check(
            "partner_orders",
            partner_ledger.groupBy("partner_id")
            .agg(F.max("running_total_orders").alias("m"))
            .agg(F.sum("m").cast(dec).alias("v")),
            orders,
        ),
        check("campaign_conversions", last_day.agg(F.sum("c").cast(dec).alias("v")), promoted),
        check(
            "rfm_customers",
            tiers.agg(F.count(F.lit(1)).cast(dec).alias("v")),
            snapshot.agg(F.count(F.lit(1)).cast(dec).alias("v")),
        ),
    ]
    sides = reduce(DataFrame.unionByName, checks).groupBy("check").agg(
        F.max(F.when(F.col("_left"), F.col("v"))).alias("left_value"),
        F.max(F.when(~F.col("_left"), F.col("v"))).alias("right_value"),
    )
    return sides.withColumn("matches", F.col("left_value").eqNullSafe(F.col("right_value")))


# Amounts rounded to cents on load; a rounded value at or above this overflows.
AMOUNT_LIMIT = 100_000_000
CENT_AMOUNTS = [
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

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_DATE_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

VALIDATION_RULES = [
    "order_id_null",
    "order_id_repeated",
    "record_repeated",
    "customer_id_null",
    "date_null",
    "date_invalid",
    "expiry_invalid",
    "amount_overflow",
    "partner_incomplete",
]


def _valid_date_text(c) -> F.Column:
    day = c.rlike(_DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    stamp = c.rlike(_DATE_TIME_TEXT) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return day | stamp


def row_rule_flags(df: DataFrame) -> list[tuple[str, F.Column]]:
    """Per-row rules over the columns a delivery has; a missing column breaks no rule."""
    cols = set(df.columns)
    false = F.lit(False)

    def has(c):
        return c in cols

    flags = [
        ("order_id_null", F.col("order_id").isNull() if has("order_id") else false),
        ("customer_id_null", F.col("customer_id").isNull() if has("customer_id") else false),
        ("date_null", F.col("date").isNull() if has("date") else false),
        (
            "date_invalid",
            (F.col("date").isNotNull() & ~_valid_date_text(F.col("date"))) if has("date") else false,
        ),
        (
            "expiry_invalid",
            (
                F.col("cashback_expiration_date").isNotNull()
                & (F.col("cashback_expiration_date") != F.lit("0"))
                & ~(
                    F.col("cashback_expiration_date").rlike(_DATE_TEXT)
                    & F.try_to_date(F.col("cashback_expiration_date"), "yyyy-MM-dd").isNotNull()
                )
            )
            if has("cashback_expiration_date")
            else false,
        ),
        (
            "amount_overflow",
            reduce(
                lambda a, b: a | b,
                [F.coalesce(F.abs(F.round(F.col(c), 2)) >= AMOUNT_LIMIT, false) for c in CENT_AMOUNTS if has(c)],
                false,
            ),
        ),
        (
            "partner_incomplete",
            (F.col("store_name").isNull() | F.col("branch_name").isNull())
            if has("store_name") and has("branch_name")
            else false,
        ),
    ]
    return [(name, F.coalesce(flag, false)) for name, flag in flags]


QUARANTINE_RULES = ("date_invalid", "expiry_invalid", "amount_overflow")


def validation_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Failing-row counts per rule for one delivery, every rule present."""
    flags = row_rule_flags(df)
    per_row = df.agg(*[F.count_if(f).alias(n) for n, f in flags])
    by_order = (
        df.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("order_id_repeated"))
    )
    by_record = (
        copies_of_records(df, [])
        .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("record_repeated"))
    )
    row_rules = [n for n, _ in flags]
    long_rows = per_row.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("failing_rows")) for r in row_rules])).alias("x")
    ).select("x.*")
    keyed = by_order.select(F.lit("order_id_repeated").alias("rule"), F.col("order_id_repeated").cast("long").alias("failing_rows"))
    records = by_record.select(F.lit("record_repeated").alias("rule"), F.col("record_repeated").cast("long").alias("failing_rows"))
    return long_rows.unionByName(keyed).unionByName(records).select(F.lit(table_name).alias("table_name"), "rule", "failing_rows")


def quarantine_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows breaking a conversion rule, with the names of the rules they break."""
    flags = dict(row_rule_flags(df))
    rules = F.filter(
        F.array(*[F.when(flags[r], F.lit(r)) for r in QUARANTINE_RULES]), lambda x: x.isNotNull()
    )
    return df.select(F.lit(table_name).alias("table_name"), "*", rules.alias("rules")).where(F.size("rules") > 0)


def schema_drift(history: T.StructType, delivery: T.StructType, table_name: str) -> list[tuple]:
    """Columns added, dropped or retyped in `delivery` relative to the `history` layout."""
    old = {f.name: f.dataType.simpleString() for f in history.fields}
    new = {f.name: f.dataType.simpleString() for f in delivery.fields}
    out = []
    for name in sorted(set(old) | set(new)):
        if name not in old:
            out.append((table_name, name, "added", None, new[name]))
        elif name not in new:
            out.append((table_name, name, "dropped", old[name], None))
        elif old[name] != new[name]:
            out.append((table_name, name, "retyped", old[name], new[name]))
    return out


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("old_type", T.StringType()),
        T.StructField("new_type", T.StringType()),
    ]
)
