"""A versioned store of the eight models, and the full build that fills it.

Layout under a root folder (a shared location every executor can reach):

    <root>/<layer>/<model>/v<n>-<token>           one folder per stored version
    <root>/<layer>/<model>/v<n>-b<b>-<token>      rows added to version n by batch b
    <root>/batches/batch-<b>-<token>              accepted rows of batch b
    <root>/commits/commit-...                     commit log: which model applied which batch

Nothing is ever overwritten or deleted. Every write goes to a fresh folder, and
the commit log records it; readers read exactly the committed folders. Rows that a batch
adds are either appended, or they restate the model from a day on: then they stand for
all rows of that day, of later days and without a date, and readers leave out the older
ones. A batch so writes its own days only, not the whole history again. A write
cut short by a crash leaves an uncommitted folder that no reader sees, and the
step runs again into a new folder. The commit log is a folder of small JSON files (one
per step of a batch); its schema column lets an empty version be read back.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import growth, models

MODEL_ORDER = [
    "clean_orders",
    "order_facts",
    "customer_ledger",
    "partner_ledger",
    "campaign_ledger",
    "customer_snapshot",
    "monthly_growth",
    "rfm_tiers",
]

LAYERS = {
    "clean_orders": "staging",
    "order_facts": "staging",
    "customer_ledger": "staging",
    "partner_ledger": "staging",
    "campaign_ledger": "staging",
    "customer_snapshot": "intermediate",
    "monthly_growth": "intermediate",
    "rfm_tiers": "modeling",
}

# Rows inside each stored file are sorted by these columns (no global sort). Readers of the
# latest months skip the older pages of the order facts.
SORT_WITHIN = {
    "order_facts": ["order_date"],
    "customer_ledger": ["customer_id", "order_date"],
    "partner_ledger": ["partner_id", "order_date"],
    "campaign_ledger": ["order_date"],
}

# A value that is the same in all rows of a key: the latest one stored counts for older rows too.
LATEST_OF_KEY = {"customer_ledger": ("customer_id", "last_order_date")}

# A store keeps every version, and most of its bytes are written once and read seldom.
COMPRESSION = "zstd"

# The batch number under which the first (full) build is recorded.
BUILD_BATCH = 0

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("since", T.StringType()),
        T.StructField("at", T.StringType()),
    ]
)


def _token() -> str:
    return uuid.uuid4().hex[:12]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small new file in whichever file system the path names, without a Spark job."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


@dataclass
class Commit:
    model: str
    batch: int
    version: int
    kind: str
    schema: str
    path: str
    since: str | None = None
    at: str | None = None


# A delivery whose files arrive apart is applied in parts, each recorded as a batch of its own.
_PART = 10**9


def part_of_delivery(delivery: int, part: int) -> int:
    """The batch number under which one part of a delivery is recorded; part 0 is the delivery's own."""
    return delivery + part * _PART


def delivery_of(batch: int) -> int:
    return batch % _PART


class ModelStore:
    """Stored models under `root`, with a commit log for restartable refreshes."""

    def __init__(self, spark: SparkSession, root: str):
        # The shuffle files of a step go when it ends. A refresh has hundreds of steps, whose files
        # would otherwise fill the disks until memory runs short and Spark looks for unused ones.
        spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] | None = None
        self._lock = threading.Lock()

    # -- commit log -------------------------------------------------------------
    @property
    def log_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> list[Commit]:
        if self._commits is None:
            try:
                rows = (
                    self.spark.read.schema(_LOG_SCHEMA)
                    .option("mode", "DROPMALFORMED")
                    .json(self.log_path)
                    .collect()
                )
            except Exception as e:
                if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                    raise
                rows = []
            self._commits = sorted(
                (Commit(**r.asDict()) for r in rows),
                key=lambda c: (c.version, c.at, c.batch),
            )
        return self._commits

    def _commit(self, c: Commit) -> None:
        """Record a step. Each record is a file of its own, so steps that run at the same
        time never write into the same one; one cut short by a crash does not count."""
        c.at = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
        # Names starting with "_" or "." are hidden from Spark's file listing, so
        # every record starts with a letter.
        name = f"commit-{c.model.lstrip('_')}-{c.batch}-{c.version}-{c.kind}-{_token()}.json"
        write_text(self.spark, f"{self.log_path}/{name}", json.dumps(asdict(c)) + "\n")
        with self._lock:
            self.commits().append(c)

    def applied(self, model: str, batch: int) -> bool:
        with self._lock:
            return any(c.model == model and c.batch == batch for c in self.commits())

    def last_batch(self, model: str) -> int | None:
        done = [c.batch for c in self.commits() if c.model == model]
        return max(done) if done else None

    def _current(self, model: str) -> Commit | None:
        with self._lock:
            mine = [c for c in self.commits() if c.model == model and c.kind == "replace"]
        return max(mine, key=lambda c: c.version) if mine else None

    # -- locations --------------------------------------------------------------
    def _dir(self, model: str, version: int) -> str:
        return f"{self.root}/{LAYERS.get(model, 'staging')}/{model}/v{version}"


    def has(self, model: str) -> bool:
        return self._current(model) is not None

    # -- reading and writing ----------------------------------------------------
    def _parts(self, model: str, before: int | None = None) -> list[Commit]:
        """The current version of `model` and what batches added to it since, oldest first."""
        cur = self._current(model)
        if cur is None:
            raise KeyError(f"model {model} is not stored")
        with self._lock:
            return [cur] + [
                c for c in self.commits() if c.model == model and c.kind in ("append", "restate") and c.version == cur.version
                and (before is None or delivery_of(c.batch) != delivery_of(before))
            ]

    def newest(self, model: str) -> Commit:
        """What was stored last of `model`: a whole version, or the rows that a batch added."""
        return self._parts(model)[-1]

    def rows_of(self, *parts: Commit) -> DataFrame:
        """The rows that some steps stored for one model, read in the layout of the first."""
        return self.spark.read.schema(T.StructType.fromJson(json.loads(parts[0].schema))).parquet(*[c.path for c in parts])

    def _current_rows(self, model: str, before: int | None = None) -> DataFrame:
        """The rows of `model` that no later batch restated."""
        groups: list[tuple[str | None, list[Commit]]] = []
        end = None
        for c in reversed(self._parts(model, before)):
            if not groups or groups[-1][0] != end:
                groups.append((end, []))
            groups[-1][1].append(c)
            if c.kind == "restate":
                end = min(end or c.since, c.since)
        day = F.col("order_date")
        found = [
            self.rows_of(*parts) if end is None else self.rows_of(*parts).where(day < F.lit(end).cast("date"))
            for end, parts in reversed(groups)
        ]
        return reduce(DataFrame.unionByName, found)

    def read(self, model: str, before: int | None = None) -> DataFrame:
        """The committed rows of `model`: its current version plus what batches added to it.

        With `before`, the added parts of that batch's delivery are left out.
        """
        rows = self._current_rows(model, before)
        restated = [c for c in self._parts(model, before) if c.kind == "restate"]
        if not restated or model not in LATEST_OF_KEY:
            return rows
        key, value = LATEST_OF_KEY[model]
        latest = self.rows_of(*restated).groupBy(F.col(key).alias("_key")).agg(F.max(value).alias("_latest"))
        joined = rows.join(latest, F.col(key).eqNullSafe(F.col("_key")), "left")
        return joined.select(*[F.greatest(c, "_latest").alias(c) if c == value else c for c in rows.columns])

    def _write(self, model: str, df: DataFrame, path: str) -> None:
        if model in SORT_WITHIN:
            df = df.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in SORT_WITHIN[model]])
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)

    def replace(self, model: str, df: DataFrame, batch: int) -> None:
        """Store `df` as a new version of `model` and record it as applied for `batch`."""
        cur = self._current(model)
        version = (cur.version + 1) if cur else 1
        path = f"{self._dir(model, version)}-{_token()}"
        self._write(model, df, path)
        self._commit(Commit(model, batch, version, "replace", df.schema.json(), path))

    def append(self, model: str, df: DataFrame, batch: int) -> None:
        """Add `df` to the current version of `model` as batch `batch`.

        The rows go to a new folder that counts once committed; a repeat after a
        crash writes a new folder and the uncommitted one is never read.
        """
        cur = self._current(model)
        if cur is None:
            self.replace(model, df, batch)
            return
        path = f"{self._dir(model, cur.version)}-b{batch}-{_token()}"
        df.select(*[f["name"] for f in json.loads(cur.schema)["fields"]]).write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._commit(Commit(model, batch, cur.version, "append", cur.schema, path))

    def append_batch(self, model: str, batch: int) -> None:
        """Add the rows stored for `batch` to the current version of `model`, without a second copy."""
        cur = self._current(model)
        self._commit(Commit(model, batch, cur.version, "append", cur.schema, self._stored_batch(batch, "_accepted").path))

    def restate(self, model: str, df: DataFrame, batch: int, since: str) -> None:
        """Store `df` as all rows of `model` that are dated on or after the day `since`, or have no date."""
        cur = self._current(model)
        path = f"{self._dir(model, cur.version)}-b{batch}-{_token()}"
        self._write(model, df, path)
        self._commit(Commit(model, batch, cur.version, "restate", cur.schema, path, since))

    def save_batch(self, df: DataFrame, batch: int, kind: str = "_accepted", since: str | None = None) -> DataFrame:
        """Store rows that a batch brings before any model changes; return them as read back."""
        path = f"{self.root}/batches/{kind.strip('_')}-{batch}-{_token()}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._commit(Commit(kind, batch, 0, "batch", df.schema.json(), path, since))
        return self.read_batch(batch, kind)

    def read_batch(self, batch: int, kind: str = "_accepted") -> DataFrame:
        """The rows last stored for a batch."""
        return self.rows_of(self._stored_batch(batch, kind))

    def _stored_batch(self, batch: int, kind: str) -> Commit:
        with self._lock:
            return [c for c in self.commits() if c.model == kind and c.batch == batch][-1]

    def first_day(self, batch: int, kind: str) -> str:
        """The day from which on the rows stored for a batch restate the models."""
        return self._stored_batch(batch, kind).since

    def batches(self, kind: str = "_accepted") -> list[int]:
        """The batches that rows are stored for, in ascending order."""
        with self._lock:
            return sorted({c.batch for c in self.commits() if c.model == kind})

    def scratch(self, name: str) -> str:
        """A fresh folder under the store for intermediate tables of one step."""
        return f"{self.root}/scratch/{name}-{_token()}"

    def counts(self) -> DataFrame:
        """Stored row count per model, as build_all_models reports it."""
        rows = [(m, self._current_rows(m).count()) for m in MODEL_ORDER if self.has(m)]
        return self.spark.createDataFrame(rows, "model string, rows bigint")


def run_together(steps: list[Callable[[], None]]) -> None:
    """Run steps as concurrent Spark jobs. All of them end before the first error is raised."""
    if not steps:
        return
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        errors = [f.exception() for f in [pool.submit(s) for s in steps]]
    for e in errors:
        if e is not None:
            raise e


def build_all_models(store: ModelStore, raw: DataFrame, batch: int = BUILD_BATCH,
                     only: set[str] | None = None) -> DataFrame:
    """First run or full refresh: build the eight models from raw orders and store each.

    The clean orders are stored first and read back, so the four models that read
    them start from the stored table instead of re-running the conversion; the
    ledger and snapshot are likewise read back for the models built on them. Models that
    do not read each other are built at the same time, so that the last tasks of one leave
    no cores idle.
    `only` limits the build to some models (callers include what those read).
    Returns the stored row count per model.
    """
    return build_from_clean(store, models.clean_orders(raw), batch, only)


def build_from_clean(store: ModelStore, clean: DataFrame, batch: int = BUILD_BATCH,
                     only: set[str] | None = None) -> DataFrame:
    """`build_all_models` from orders that are already in clean form."""
    want = set(only or MODEL_ORDER)
    levels = [
        {"clean_orders": lambda: clean},
        {
            "customer_ledger": lambda: models.customer_ledger(store.read("clean_orders")),
            "partner_ledger": lambda: models.partner_ledger(store.read("clean_orders")),
            "order_facts": lambda: models.order_facts(store.read("clean_orders")),
            "campaign_ledger": lambda: models.campaign_ledger(store.read("clean_orders")),
        },
        {
            "customer_snapshot": lambda: models.customer_snapshot(store.read("customer_ledger")),
            "monthly_growth": lambda: growth.monthly_growth(store.read("order_facts")),
        },
        {"rfm_tiers": lambda: models.rfm_tiers(store.read("customer_snapshot"))},
    ]
    for level in levels:
        run_together([
            lambda name=name, make=make: store.replace(name, make(), batch) for name, make in level.items() if name in want
        ])
    return store.counts()
