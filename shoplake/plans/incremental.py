"""Incremental maintenance: per-month silver partitions, merged batches, late-data backfill.

Full rebuilds reread all of bronze. These jobs touch only what changed:

* monthly features live in a table partitioned by month; one month is rebuilt by
  reading only that month's events (a range filter pushed into the Parquet scan) and
  replacing only that partition;
* the silver features are kept with their additive state in a table partitioned by a
  hash bucket of ``user_id``; a batch is merged by recomputing its users and rewriting
  only the buckets they fall in;
* daily metrics are repaired after late arrivals by recomputing only the dates that the
  newly received rows touch and replacing those date partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.events import clean_events
from shoplake.functions.timeutils import utc_date, utc_month
from shoplake.operators.features import (
    SILVER_COLUMNS, STATE_COLUMNS, feature_state, features_from_state,
)
from shoplake.operators.metrics import daily_core_metrics
from shoplake.operators.tables import TableStore
from shoplake.plans.bronze import BRONZE, append_batches, seed_bronze
from shoplake.plans.silver import new_store
from shoplake.sources.parquet import event_batches, read_table, shop_events
from shoplake.session import materialize

MONTHLY = "user_features_monthly"
SILVER_STATE = "user_features_silver_state"
SILVER_LOG = "user_features_silver_batches"
SILVER_TOUCHED = "user_features_silver_touched"
DAILY = "daily_metrics"
STATE_BUCKETS = 64


# Monthly features ------------------------------------------------------------------------

def monthly_features(events: DataFrame) -> DataFrame:
    """Silver features per (UTC month of event_time, user_id)."""
    ev = events.select(utc_month("event_time").alias("month"), "user_id", "event_type", "price")
    state = feature_state(ev, ("month", "user_id"))
    return features_from_state(state, ("month", "user_id"))


def build_monthly(store: TableStore, events: DataFrame, table: str = MONTHLY) -> DataFrame:
    """Write monthly features for every month, partitioned by month."""
    return store.overwrite(monthly_features(events), table, partition_by=["month"],
                           replace_schema=True)


def rebuild_month(store: TableStore, events: DataFrame, month: dt.date,
                  table: str = MONTHLY) -> DataFrame:
    """Recompute one month and replace only its partition.

    The month's bounds are a range filter on event_time, which reaches the Parquet scan
    as pushed filters, so only that month's row groups are read.
    """
    start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    end = (dt.datetime(month.year + 1, 1, 1, tzinfo=dt.timezone.utc) if month.month == 12
           else dt.datetime(month.year, month.month + 1, 1, tzinfo=dt.timezone.utc))
    one = events.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    return store.overwrite_partitions(monthly_features(one), table, partition_by=["month"])


def monthly_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly silver features, written by month; January is then rebuilt alone."""
    store = new_store(spark, "monthly")
    events = read_table(spark, folder, "shop_events", ["event_time", "user_id", "event_type",
                                                       "price"])
    build_monthly(store, events)
    rebuild_month(store, events, dt.date(2024, 1, 1))
    return store.read(MONTHLY).select("month", *SILVER_COLUMNS)


# Silver merged batch by batch ---------------------------------------------------------------

def _bucket(col: str = "user_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(STATE_BUCKETS)).cast("int")


def init_silver_state(store: TableStore, events: DataFrame, table: str = SILVER_STATE
                      ) -> DataFrame:
    """Silver features with their additive state, partitioned by user bucket."""
    state = feature_state(events.select("user_id", "event_type", "price"))
    rows = features_from_state(state, keep_state=True).withColumn("bucket", _bucket())
    return store.overwrite(rows, table, partition_by=["bucket"], replace_schema=True)


def refresh_users(store: TableStore, events: DataFrame, users: DataFrame,
                  table: str = SILVER_STATE) -> DataFrame:
    """Recompute the silver state of ``users`` from all their ``events``.

    Totals are replaced, never added to, so a refresh may be repeated at will. Only the
    buckets that these users fall in are rewritten.
    """
    users = materialize(users.select(F.col("user_id").alias("refreshed")).distinct())
    theirs = F.col("user_id").eqNullSafe(F.col("refreshed"))
    fresh = feature_state(events.select("user_id", "event_type", "price").join(users, theirs, "left_semi"))
    touched = users.select(_bucket("refreshed").alias("bucket")).distinct()
    others = store.read(table).join(touched, "bucket", "left_semi").join(users, theirs, "left_anti")
    columns = ["user_id", "total_events", "purchases", *STATE_COLUMNS]
    state = others.select(*columns).unionByName(fresh.select(*columns))
    out = features_from_state(state, keep_state=True).withColumn("bucket", _bucket())
    # The refresh reads the partitions it replaces: cut the lineage to the shared
    # checkpoint folder before overwriting them.
    out = materialize(out)
    store.overwrite_partitions(out, table, partition_by=["bucket"])
    # A bucket whose last user is gone has no rows to replace the old ones.
    empty = touched.join(out.select("bucket").distinct(), "bucket", "left_anti")
    store.drop_partitions(table, "bucket", [row[0] for row in empty.collect()])
    return store.read(table)


def merge_batches(store: TableStore, batches: DataFrame, state: str = SILVER_STATE,
                  bronze: str = BRONZE, log: str = SILVER_LOG, touched: str = SILVER_TOUCHED
                  ) -> DataFrame:
    """Apply delivered batches (latest attempt, each batch once) to bronze and silver.

    Attempts already merged into silver are read from its log and skipped. Before bronze
    changes, the users of the new rows and of those they replace are noted in ``touched``;
    their features are then recomputed from bronze. A run that was cut off at any point
    can be repeated and gives the same table.
    """
    last = batches.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    last = last.withColumn("item", F.concat_ws("/", "batch_id", "attempt"))
    pending = materialize(last.join(store.committed(log), "item", "left_anti"))
    if pending.isEmpty():
        return store.read(state)
    rows = batches.join(pending, ["batch_id", "attempt"], "left_semi")
    before = store.read(bronze).select("batch_id", "user_id")
    users = rows.select("batch_id", "user_id").union(before).join(pending, "batch_id")
    store.append(users.select("item", "user_id").distinct(), touched)
    append_batches(store, rows, bronze)
    refresh_users(store, store.read(bronze), store.read(touched).join(pending, "item", "left_semi"), state)
    store.record(log, pending.select("item"))
    return store.read(state)


def incremental_silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the landed events, then every delivered batch merged in (twice, to
    show that a repeated delivery changes nothing)."""
    store = new_store(spark, "merge")
    events = shop_events(spark, folder)
    seed_bronze(store, events)
    init_silver_state(store, events)
    batches = event_batches(spark, folder)
    merge_batches(store, batches)
    merge_batches(store, batches)
    return store.read(SILVER_STATE).select(*SILVER_COLUMNS)


# Daily metrics backfill ----------------------------------------------------------------------

DEFAULT_CUTOFF = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
_CLEAN_INPUT = ["user_id", "user_session", "event_time", "event_type", "product_id",
                "received_at", "price"]


def publish_daily(store: TableStore, events: DataFrame, table: str = DAILY) -> DataFrame:
    """Daily metrics of cleaned ``events``, written partitioned by date."""
    return store.overwrite(daily_core_metrics(clean_events(events, ["price"])), table,
                           partition_by=["event_date"], replace_schema=True)


def backfill_daily(store: TableStore, events: DataFrame, received_since: dt.datetime,
                   table: str = DAILY) -> DataFrame:
    """Recompute the dates touched by rows received at or after ``received_since`` and
    replace only those date partitions.

    The touched dates are a short list (at most one per calendar day), so they are
    brought to the driver and turned into a range filter plus a date list; the range
    reaches the Parquet scan. Dedup is per event key, and the key holds event_time, so
    restricting to whole dates before deduplicating is exact.
    """
    new_rows = events.where(F.col("received_at") >= F.lit(received_since))
    dates = [r[0] for r in new_rows.select(utc_date("event_time").alias("d")).distinct()
             .orderBy("d").collect()]
    if not dates:
        return store.read(table)
    lo = dt.datetime.combine(dates[0], dt.time(), tzinfo=dt.timezone.utc)
    affected = events.where((F.col("event_time") >= F.lit(lo))
                            & utc_date("event_time").isin(dates))
    fresh = daily_core_metrics(clean_events(affected, ["price"]))
    return store.overwrite_partitions(fresh, table, partition_by=["event_date"])


def daily_metrics_backfill(spark: SparkSession, folder: str,
                           cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish daily metrics from rows received before ``cutoff``, then backfill the
    dates touched by rows received later; returns the final table."""
    store = new_store(spark, "daily")
    events = read_table(spark, folder, "shop_events", _CLEAN_INPUT)
    publish_daily(store, events.where(F.col("received_at") < F.lit(cutoff)))
    backfill_daily(store, events, cutoff)
    return store.read(DAILY).select("event_date", "events", "users", "purchases", "revenue")
