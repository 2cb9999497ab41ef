"""What the tables were like at earlier times: users by day, silver quality, product versions.

Each job summarises the events once per key and day (or per change) and builds the history
from these few rows, so no event is read again for every date it counts towards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.text import brand_key_map
from shoplake.functions.timeutils import utc_date, utc_month
from shoplake.operators.features import (
    SILVER_COLUMNS, STATE_COLUMNS, feature_state, features_from_state, merge_state,
)
from shoplake.operators.quality import quality_report
from shoplake.operators.tables import TableStore
from shoplake.plans.silver import SILVER_TABLE, new_store
from shoplake.session import materialize
from shoplake.sources.parquet import read_table

SNAPSHOTS = "user_features_snapshots"
SILVER_REPORTS = "user_features_silver_reports"
PRODUCTS = "product_history"


# Users by day ----------------------------------------------------------------------------

def feature_snapshots(events: DataFrame) -> DataFrame:
    """Silver features of every user at the end of every UTC date that has events.

    Users appear from their first event on. A user's dates are summed up in order, and each
    total holds until the user's next date; NULL users form one group.
    """
    days = events.select(utc_date("event_time").alias("day"), "user_id", "event_type", "price")
    state = materialize(feature_state(days, ("day", "user_id")))
    # One row per calendar day, so the numbering window stays small.
    dates = materialize(state.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day"))))
    last = dates.count()
    by_day = Window.partitionBy("user_id").orderBy("number")
    sums = {name: F.sum(name).over(by_day) for name in ("total_events", "purchases", *STATE_COLUMNS)}
    totals = state.join(F.broadcast(dates), "day").withColumns(
        sums | {"next": F.coalesce(F.lead("number").over(by_day), F.lit(last + 1))})
    held = totals.withColumn("number", F.explode(F.sequence("number", F.col("next") - 1))).drop("day")
    named = held.join(F.broadcast(dates.withColumnRenamed("day", "snapshot_date")), "number")
    return features_from_state(named, ("snapshot_date", "user_id"))


def silver_feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily snapshots of all users, partitioned by date, and return them."""
    events = read_table(spark, folder, "shop_events", ["event_time", "user_id", "event_type", "price"])
    store = new_store(spark, "snapshots")
    return store.overwrite(feature_snapshots(events), SNAPSHOTS, ["snapshot_date"]).select(
        "snapshot_date", *SILVER_COLUMNS)


# Silver quality by month -----------------------------------------------------------------

def publish_month(store: TableStore, events: DataFrame, month: dt.date, silver: str = SILVER_TABLE,
                  reports: str = SILVER_REPORTS) -> DataFrame:
    """Publish silver with the events received in ``month`` added, and keep a report of it.

    Months have to come in order. Silver says which month it goes up to, so a run that was
    cut off can be repeated: events are never added twice, and a missing report is made up
    for. Returns all reports so far.
    """
    done = store.read(silver).agg(F.max("published")).first()[0] if store.exists(silver) else None
    if done and done > month:
        raise ValueError(f"silver already holds {done}, which is after {month}")
    if done != month:
        start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
        end = (start + dt.timedelta(days=32)).replace(day=1)
        new = events.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
        state = feature_state(new.select("user_id", "event_type", "price"))
        if done:
            state = merge_state(store.read(silver), state)
        features = features_from_state(state, keep_state=True)
        store.overwrite(features.withColumn("published", F.lit(month)), silver, replace_schema=True)
    report = quality_report(store.read(silver).select(*SILVER_COLUMNS), "n_users")
    store.overwrite_partitions(report.withColumn("publish_month", F.lit(month)), reports, ["publish_month"])
    return store.read(reports).select("publish_month", "n_users", *SILVER_COLUMNS)


def silver_quality_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver month by month of arrival; return the report kept with each publish."""
    store = new_store(spark, "quality_history")
    events = read_table(spark, folder, "shop_events", ["received_at", "user_id", "event_type", "price"])
    months = events.select(utc_month("received_at").alias("month")).distinct().orderBy("month").collect()
    reports = spark.createDataFrame([], "publish_month date, n_users long, user_id long, total_events long, "
                                    "purchases long, total_spent long, avg_price long")
    for (month,) in months:
        reports = publish_month(store, events, month)
    return reports


# Product versions ------------------------------------------------------------------------

_STATE = ("price", "category_id", "category_code", "brand")


def product_versions(events: DataFrame) -> DataFrame:
    """Each product's category, brand and price, with the time from and to which they held.

    Only events with a price above 0 tell a product's state. Where an instant has several,
    the smallest counts. Neighbouring equal states are one version; its ``valid_to`` is the
    next one's ``valid_from``, and NULL for the current version.

    A hot product's events are first reduced to the changes within each day, then the days
    are put together, so no task sorts all events of a product.
    """
    priced = events.where(F.col("price") > 0)
    brands = brand_key_map(priced)
    priced = priced.join(brands, priced["brand"] == brands["raw_brand"], "left").drop("brand", "raw_brand")
    priced = priced.withColumnRenamed("brand_key", "brand")
    instants = priced.groupBy("product_id", "event_time").agg(F.min(F.struct(*_STATE)).alias("state"))

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        before = F.lag("state").over(Window.partitionBy(*group).orderBy("event_time"))
        return rows.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")

    by_day = changes(instants.withColumn("day", utc_date("event_time")), "product_id", "day").drop("day")
    versions = changes(by_day, "product_id")
    valid_to = F.lead("event_time").over(Window.partitionBy("product_id").orderBy("event_time"))
    return versions.withColumn("valid_to", valid_to).select(
        "product_id", "state.category_id", "state.category_code", "state.brand", "state.price",
        F.col("event_time").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def with_version(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``version_from`` to events: the start of their product's version at that time.

    It is NULL before a product's first version. Versions and events are merged by time, day
    by day, so hot products are spread over many tasks: the last version before a day comes
    from one row per product and day.
    """
    marks = versions.select("product_id", F.col("valid_from").alias("event_time"))
    day = utc_date("event_time")
    days = events.select("product_id", day.alias("day")).union(marks.select("product_id", day)).distinct()
    last = marks.groupBy("product_id", day.alias("day")).agg(F.max("event_time").alias("last"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(last, ["product_id", "day"], "left").select(
        "product_id", "day", F.max("last").over(earlier).alias("carried"))
    rows = events.withColumn("is_event", F.lit(True)).unionByName(
        marks.withColumn("version_from", F.col("event_time")), allowMissingColumns=True)
    in_day = Window.partitionBy("product_id", "day").orderBy("event_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = rows.withColumn("day", day).withColumn("version_from", F.max("version_from").over(in_day))
    found = merged.where("is_event").join(days, ["product_id", "day"], "left")
    return found.select(*events.columns, F.coalesce("version_from", "carried").alias("version_from"))


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of product versions and return it."""
    events = read_table(spark, folder, "shop_events", ["event_time", "product_id", *_STATE])
    return new_store(spark, "products").overwrite(product_versions(events), PRODUCTS)
