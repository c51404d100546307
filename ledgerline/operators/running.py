"""Running (cumulative) ledgers over ordered rows of a key, safe for hot keys.

A plain `Window.partitionBy(key)` sends every row of a key to one task. When one
customer or partner holds a large share of all rows, that task holds the same
share of the data. `running_ledger` therefore divides the rows of keys above a row
threshold into buckets that are contiguous in the row order: the order day, and
inside a day a block of order ids. Each bucket is windowed on its own; a summary of
the hot keys, with one row per bucket, gives every bucket the totals of the buckets
before it. An ordinary key is one bucket. The hot keys are a table inside the plan,
so it is the same plan for all data: one shuffle and one sort of the rows. The number of
tasks grows with the rows, so that the memory of one does not.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Window frames. The expressions of this module are SQL text: a ledger has some hundred of
# them, and each Column operation in Python costs a call into Spark of its own.
SO_FAR = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass
class HotKeySplit:
    """When a key counts as hot and how its rows are split.

    max_rows: a key with more rows than this is split. One task sorts and windows all rows of
        a key that is not, so its memory grows with this number.
    ids_per_bucket: within one order day, a hot key's rows are split into blocks of
        this many consecutive order ids.
    rows_per_task: how many rows a task gets on average. A fixed number of shuffle partitions
        would give each task more rows the larger the table is.
    """

    max_rows: int = 500_000
    ids_per_bucket: int = 1 << 24
    rows_per_task: int = 100_000


@dataclass
class LedgerSpec:
    """What to accumulate along each key's ordered rows.

    keys: the key columns; a NULL key is one key.
    date: the order date; rows are ordered by it with NULLs last, then by `ties`.
    ties: tie-breaking columns, the first one numeric (an order id) and never NULL.
    sums: output name -> measure; SUM over this row and all earlier rows, NULL until
        the first non-NULL measure.
    count: output name for the number of rows so far, or None.
    first_of_key: output name -> column; its value on the key's first row.
    last_of_date: output name -> column; its value on the last row sharing this
        row's date (NULL dates share one date).
    key_min / key_max: output name -> column; MIN / MAX over all rows of the key.
    gap_days: output name for days since the previous row's date, or None.
    """

    keys: list[str]
    date: str = "order_date"
    ties: list[str] = field(default_factory=lambda: ["order_id", "index_id"])
    sums: dict[str, Column] = field(default_factory=dict)
    count: str | None = None
    first_of_key: dict[str, Column] = field(default_factory=dict)
    last_of_date: dict[str, Column] = field(default_factory=dict)
    key_min: dict[str, Column] = field(default_factory=dict)
    key_max: dict[str, Column] = field(default_factory=dict)
    gap_days: str | None = None

    def inputs(self) -> list[Column]:
        """The columns to accumulate, each named `_in_` and its output name."""
        groups = (self.sums, self.first_of_key, self.last_of_date, self.key_min, self.key_max)
        return [c.alias(f"_in_{n}") for group in groups for n, c in group.items()]


def hot_keys(df: DataFrame, keys: list[str], split: HotKeySplit) -> DataFrame:
    """The keys holding more than `max_rows` rows, NULL being one key.

    There are at most (rows of `df`) / `max_rows` of them, so the table is small enough
    to broadcast at any size. The count is combined before its shuffle.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > split.max_rows).drop("_rows")


def _mark_hot(df: DataFrame, keys: list[str], split: HotKeySplit) -> DataFrame:
    """`df` with `_hot`: whether the row's key is split."""
    hot = hot_keys(df, keys, split).select(*[F.col(k).alias(f"_h{i}") for i, k in enumerate(keys)], F.lit(True).alias("_is"))
    same = [F.col(k).eqNullSafe(F.col(f"_h{i}")) for i, k in enumerate(keys)]
    marked = df.join(F.broadcast(hot), same, "left")
    return marked.select(*df.columns, F.col("_is").isNotNull().alias("_hot"))


def _encoded(expression: str, dtype: T.DataType, name: str) -> list[str]:
    """A NULL-safe equi-join key as two never-NULL columns: value or default, and is-NULL."""
    kind = dtype.simpleString()
    default = {"string": "''", "date": "DATE'1970-01-01'", "boolean": "false"}.get(kind, f"CAST(0 AS {kind})")
    return [f"coalesce({expression}, {default}) AS {name}_v", f"({expression}) IS NULL AS {name}_n"]


def running_ledger(df: DataFrame, spec: LedgerSpec, split: HotKeySplit | None = None) -> DataFrame:
    """Add the running columns of `spec` to every row of `df`.

    With `split` given, hot keys are computed in buckets; results are identical
    either way.
    """
    rows = df.select("*", F.col(spec.date).isNull().alias("_dnull"), *spec.inputs())
    if split is None:
        ledger = _in_buckets(rows, spec, [f"`{k}`" for k in spec.keys], "")
    else:
        ledger = _split_ledger(rows, spec, split)
    return ledger.drop("_dnull", *[c for c in rows.columns if c.startswith("_in_")])


def _in_buckets(df: DataFrame, spec: LedgerSpec, bucket: list[str], prefix: str) -> DataFrame:
    """The running columns, each named with `prefix`, inside every bucket.

    Rows are ordered by (date is NULL, date) and the tie-breakers, so NULL dates come last.
    The window over a whole day is partitioned by (bucket, date is NULL, date), which is
    the order that the running windows already need, so Spark adds no second sort for it.
    """
    ties = ", ".join(f"`{t}`" for t in spec.ties)
    part = f"PARTITION BY {', '.join(bucket)}"
    ordered = f"{part} ORDER BY _dnull, `{spec.date}`, {ties}"
    out = [f"sum(_in_{n}) OVER ({ordered} {SO_FAR}) AS {prefix}{n}" for n in spec.sums]
    if spec.count:
        out.append(f"count(1) OVER ({ordered} {SO_FAR}) AS {prefix}{spec.count}")
    out += [f"first(_in_{n}) OVER ({ordered} {ALL}) AS {prefix}{n}" for n in spec.first_of_key]
    out += [f"min(_in_{n}) OVER ({part}) AS {prefix}{n}" for n in spec.key_min]
    out += [f"max(_in_{n}) OVER ({part}) AS {prefix}{n}" for n in spec.key_max]
    if spec.gap_days:
        out.append(f"datediff(`{spec.date}`, lag(`{spec.date}`) OVER ({ordered})) AS {prefix}{spec.gap_days}")
        if prefix:
            out.append(f"row_number() OVER ({ordered}) = 1 AS _starts")
    result = df.selectExpr("*", *out)
    if spec.last_of_date:
        day = f"{part}, _dnull, `{spec.date}` ORDER BY {ties} {ALL}"
        result = result.selectExpr("*", *[f"last(_in_{n}) OVER ({day}) AS {prefix}{n}" for n in spec.last_of_date])
    return result


def _carried(hot: DataFrame, spec: LedgerSpec, key: list[str], bucket: list[str]) -> DataFrame:
    """One row per bucket of the hot rows: what the key's other buckets add to its rows.

    The buckets are summed before the shuffle, so only summaries of hot rows move.
    """
    order = f"struct(_dnull, `{spec.date}`, {', '.join(f'`{t}`' for t in spec.ties)})"
    summary = hot.groupBy(*bucket).agg(*map(F.expr, [
        *[f"sum(_in_{n}) AS _t_{n}" for n in spec.sums],
        "count(1) AS _t_count",
        *[f"min_by(_in_{n}, {order}) AS _t_{n}" for n in spec.first_of_key],
        *[f"max_by(_in_{n}, {order}) AS _t_{n}" for n in spec.last_of_date],
        *[f"min(_in_{n}) AS _t_{n}" for n in spec.key_min],
        *[f"max(_in_{n}) AS _t_{n}" for n in spec.key_max],
        f"max_by(`{spec.date}`, {order}) AS _t_date",
    ]))
    part = f"PARTITION BY {', '.join(key)}"
    across = f"{part} ORDER BY _sd_n, _sd_v, _sb_v"
    return summary.selectExpr(
        *bucket,
        *[f"sum(_t_{n}) OVER ({across} {BEFORE}) AS _p_{n}" for n in spec.sums],
        f"sum(_t_count) OVER ({across} {BEFORE}) AS _p_count",
        *[f"first(_t_{n}) OVER ({across} {ALL}) AS _p_{n}" for n in spec.first_of_key],
        *[f"min(_t_{n}) OVER ({part}) AS _p_{n}" for n in spec.key_min],
        *[f"max(_t_{n}) OVER ({part}) AS _p_{n}" for n in spec.key_max],
        f"lag(_t_date) OVER ({across}) AS _p_date",
        *[f"last(_t_{n}) OVER ({part}, _sd_n, _sd_v ORDER BY _sb_v {ALL}) AS _p_{n}" for n in spec.last_of_date],
    )


def _split_ledger(df: DataFrame, spec: LedgerSpec, split: HotKeySplit) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    # Never-NULL key and bucket columns. The windows and the join use exactly these
    # columns, so the rows are shuffled once.
    encoded = [e for i, k in enumerate(spec.keys) for e in _encoded(f"`{k}`", types[k], f"_k{i}")]
    encoded += _encoded(f"IF(_hot, `{spec.date}`, NULL)", T.DateType(), "_sd")
    block = f"CAST(floor(`{spec.ties[0]}` / {split.ids_per_bucket}) AS BIGINT)"
    base = _mark_hot(df, spec.keys, split).selectExpr("*", *encoded, f"IF(_hot, {block}, 0) AS _sb_v")
    key = [f"_k{i}_{s}" for i in range(len(spec.keys)) for s in ("v", "n")]
    bucket = [*key, "_sd_v", "_sd_n", "_sb_v"]

    tasks = df.count() // split.rows_per_task + 1
    within = _in_buckets(base.repartition(tasks, *bucket), spec, bucket, "_w_")
    kinds = {f.name: f.dataType.simpleString() for f in within.schema.fields}
    out = [f"CAST(coalesce(_p_{n} + _w_{n}, _p_{n}, _w_{n}) AS {kinds[f'_w_{n}']}) AS {n}" for n in spec.sums]
    if spec.count:
        out.append(f"coalesce(_p_count, 0) + _w_{spec.count} AS {spec.count}")
    out += [f"IF(_hot, _p_{n}, _w_{n}) AS {n}" for n in [*spec.first_of_key, *spec.key_min, *spec.key_max]]
    if spec.gap_days:
        since_last_bucket = f"datediff(`{spec.date}`, _p_date)"
        out.append(f"IF(_hot AND _starts, {since_last_bucket}, _w_{spec.gap_days}) AS {spec.gap_days}")
    out += [f"IF(_hot, _p_{n}, _w_{n}) AS {n}" for n in spec.last_of_date]
    joined = within.join(_carried(base.where("_hot"), spec, key, bucket), bucket, "left")
    return joined.selectExpr(*[f"`{c}`" for c in df.columns], *out)
