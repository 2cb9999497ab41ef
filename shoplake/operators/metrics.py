"""Shop-level metrics over cleaned events: daily, hourly, cubes and category rollups.

Inputs are cleaned events (see :func:`shoplake.functions.events.clean_events`): one
row per event key, normalised type. Every report is a grouping with partial
aggregation before its shuffle; distinct counts use Spark's exact distinct aggregation
(expand + two-level aggregate), which also runs partially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import (
    CART, PURCHASE, REMOVE, VIEW, count_type, exact_sum_or_zero, purchase_revenue, safe_ratio,
)
from shoplake.functions.text import category_level
from shoplake.functions.timeutils import utc_date, utc_hour_of_day, utc_month
from shoplake.session import materialize


def daily_metrics(events: DataFrame) -> DataFrame:
    """Per UTC date: events, users, sessions, purchases, buyers, revenue, conversion."""
    is_purchase = F.col("event_type") == PURCHASE
    daily = events.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"),
        F.count_if(is_purchase).alias("purchases"),
        F.count_distinct(F.when(is_purchase, F.col("user_id"))).alias("buyers"),
        purchase_revenue().alias("revenue"))
    return daily.withColumn("conversion", safe_ratio(F.col("buyers"), F.col("users")))


def daily_core_metrics(events: DataFrame) -> DataFrame:
    """Per UTC date: events, users, purchases and revenue (the backfilled table)."""
    return events.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        count_type(PURCHASE).alias("purchases"),
        purchase_revenue().alias("revenue"))


def hourly_type_mix(events: DataFrame) -> DataFrame:
    """Event counts by UTC hour of day (all 24 hours) and type, with 'other' and total.

    Conditional counts in one aggregation instead of a pivot: one pass, no list of
    distinct types computed up front, and the 24 hours are a fixed spine.
    """
    t = F.col("event_type")
    known = t.isin(VIEW, CART, REMOVE, PURCHASE)
    counts = events.groupBy(utc_hour_of_day("event_time").alias("hour")).agg(
        count_type(VIEW).alias(VIEW), count_type(CART).alias(CART),
        count_type(REMOVE).alias(REMOVE), count_type(PURCHASE).alias(PURCHASE),
        F.count_if(t.isNull() | ~known).alias("other"),
        F.count(F.lit(1)).alias("total"))
    spark = events.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    joined = hours.join(counts, "hour", "left")
    return joined.select("hour", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in (VIEW, CART, REMOVE, PURCHASE, "other", "total")])


def event_type_cube(events: DataFrame) -> DataFrame:
    """Event counts over every subset of (level1, event_type, month), with subtotals.

    grouping_id has bit 4 for level1 rolled up, 2 for event_type and 1 for month, as
    ``CUBE`` computes it; real NULL values stay separate groups from rolled-up ones.
    """
    base = events.select(category_level("category_code", 1).alias("level1"), "event_type",
                         utc_month("event_time").alias("month"))
    return base.cube("level1", "event_type", "month").agg(
        F.grouping_id("level1", "event_type", "month").cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("events")).select("grouping_id", "level1", "event_type",
                                                  "month", "events")


def category_rollup(events: DataFrame) -> DataFrame:
    """Events, purchases, revenue rolled up level1 -> level2 -> grand total.

    grouping is 2 for (level1, level2) rows, 1 for level1 subtotals, 0 for the total.
    """
    base = events.select(category_level("category_code", 1).alias("level1"),
                         category_level("category_code", 2).alias("level2"),
                         "event_type", "price")
    rolled = base.rollup("level1", "level2").agg(
        F.grouping_id("level1", "level2").alias("_gid"),
        F.count(F.lit(1)).alias("events"),
        count_type(PURCHASE).alias("purchases"),
        purchase_revenue().alias("revenue"))
    grouping = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(grouping.cast("int").alias("grouping"), "level1", "level2",
                         "events", "purchases", "revenue")


def revenue_share_by_category(events: DataFrame) -> DataFrame:
    """Per category with a purchase: revenue, purchases and share of all revenue.

    The shop total is a scalar subquery over the per-category rows (not the events).
    """
    per_cat = events.where(F.col("event_type") == PURCHASE).groupBy("category_id").agg(
        exact_sum_or_zero("price").alias("revenue"), F.count(F.lit(1)).alias("purchases")) \
        .transform(materialize)
    total = per_cat.agg(F.sum(F.col("revenue").cast("decimal(38,10)")).cast("double"))
    return per_cat.select("category_id", "revenue", "purchases",
                          safe_ratio(F.col("revenue"), total.scalar()).alias("share"))


def conversion_by_price_band(events: DataFrame) -> DataFrame:
    """View-to-cart and view-to-purchase rates by price band (prices > 0)."""
    p = F.col("price")
    band = (F.when(p < 10, "under_10").when(p < 50, "10_50").when(p < 200, "50_200")
            .otherwise("200_plus"))
    out = events.where(p > 0).groupBy(band.alias("band")).agg(
        count_type(VIEW).alias("views"), count_type(CART).alias("carts"),
        count_type(PURCHASE).alias("purchases"))
    return out.select("band", "views", "carts", "purchases",
                      safe_ratio(F.col("carts"), F.col("views")).alias("cart_rate"),
                      safe_ratio(F.col("purchases"), F.col("views")).alias("purchase_rate"))
