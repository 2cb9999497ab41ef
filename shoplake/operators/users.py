"""User analytics over events: activity spans, RFM, cohorts, ranks, bots, targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.events import (
    CART, PURCHASE, REMOVE, VIEW, count_type, exact_sum_or_zero, normalized_type,
    purchase_revenue,
)
from shoplake.functions.text import category_level
from shoplake.functions.timeutils import (
    MICROS_PER_DAY, MICROS_PER_MINUTE, truncate_to, utc_date, utc_month, utc_week_monday,
    whole_seconds_between,
)
from shoplake.session import materialize


def user_features_clean(events: DataFrame) -> DataFrame:
    """Per non-NULL user over cleaned events: activity by type, sessions, revenue and
    average purchase price (revenue counted on purchases only)."""
    t = F.col("event_type")
    priced_purchase = (t == PURCHASE) & F.col("price").isNotNull()
    out = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        count_type(VIEW).alias("views"), count_type(CART).alias("carts"),
        count_type(REMOVE).alias("removes"), count_type(PURCHASE).alias("purchases"),
        F.count_distinct("user_session").alias("sessions"),
        purchase_revenue().alias("revenue"),
        F.count_if(priced_purchase).alias("_priced"))
    avg = F.when(F.col("_priced") > 0, F.col("revenue") / F.col("_priced"))
    return out.select("user_id", "total_events", "views", "carts", "removes", "purchases",
                      "sessions", "revenue", avg.alias("avg_purchase_price"))


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per non-NULL user: first/last event time, active UTC days, ever purchased."""
    is_buy = normalized_type("event_type") == PURCHASE
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count_distinct(utc_date("event_time")).alias("active_days"),
        F.coalesce(F.bool_or(is_buy), F.lit(False)).alias("ever_purchased"))


def user_rfm(events: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Recency (days to the data's last event), frequency (purchasing sessions) and
    monetary value (revenue) for every buyer.

    The as-of instant is the latest ``event_time`` of ``times`` when given (the raw
    column: dedup never changes the maximum, and one column is cheaper to scan)."""
    buys = events.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull())
    per = buys.groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase"),
        F.count_distinct("user_session").alias("frequency"),
        exact_sum_or_zero("price").alias("monetary"))
    as_of = (events if times is None else times).agg(F.max("event_time")).scalar()
    days = (F.unix_micros(as_of) - F.unix_micros("last_purchase"))
    recency = ((days - days % F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_DAY)).cast("int")
    return per.select("user_id", "last_purchase", recency.alias("recency_days"),
                      "frequency", "monetary")


def cohort_retention_weekly(events: DataFrame) -> DataFrame:
    """Users by week of first event, and how many are active in each later week."""
    active = events.where(F.col("user_id").isNotNull()).select(
        "user_id", utc_week_monday("event_time").alias("week")).distinct().transform(materialize)
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    joined = active.join(first, "user_id")
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = joined.groupBy("cohort_week", offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("active_users"))
    out = counts.join(sizes, "cohort_week")
    return out.select("cohort_week", "week_offset", "cohort_users", "active_users",
                      (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def repeat_buyers_monthly(events: DataFrame) -> DataFrame:
    """Per month with a buyer: buyers, new buyers and buyers who bought in an earlier month."""
    buys = events.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull()).select(
        "user_id", utc_month("event_time").alias("month")).distinct().transform(materialize)
    first = buys.groupBy("user_id").agg(F.min("month").alias("first_month"))
    joined = buys.join(first, "user_id")
    out = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("repeat_buyers"))
    return out.select("month", "buyers", (F.col("buyers") - F.col("repeat_buyers")).alias("new_buyers"),
                      "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share"))


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Per (user, product) bought: first view at or before the first purchase, and the
    seconds between them.

    One aggregation: the earliest view precedes the first purchase exactly when any view
    does, so both minima come from the same pass over the events.
    """
    ev = events.where(F.col("user_id").isNotNull() & F.col("event_type").isin(VIEW, PURCHASE))
    t = F.col("event_type")
    firsts = ev.groupBy("user_id", "product_id").agg(
        F.min(F.when(t == PURCHASE, F.col("event_time"))).alias("first_purchase"),
        F.min(F.when(t == VIEW, F.col("event_time"))).alias("_fv"))
    firsts = firsts.where(F.col("first_purchase").isNotNull())
    fv = F.when(F.col("_fv") <= F.col("first_purchase"), F.col("_fv"))
    return firsts.select("user_id", "product_id", fv.alias("first_view"), "first_purchase",
                         whole_seconds_between(fv, F.col("first_purchase")).alias(
                             "seconds_to_purchase"))


def rolling_7d_user_spend(events: DataFrame, days: int = 7) -> DataFrame:
    """Per buyer and purchase day: the day's revenue and the trailing ``days`` total.

    The range window runs over one row per (user, day), so a heavy user contributes at
    most one row per day to its partition.
    """
    buys = events.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull())
    daily = buys.groupBy("user_id", utc_date("event_time").alias("purchase_date")).agg(
        exact_sum_or_zero("price").alias("day_revenue"))
    w = Window.partitionBy("user_id").orderBy(F.unix_date("purchase_date")).rangeBetween(
        -(days - 1), 0)
    # Summed as decimals so the trailing total does not depend on the addition order.
    exact_day = F.col("day_revenue").try_cast("decimal(38,10)")
    total = F.coalesce(F.sum(exact_day).over(w), F.lit(0)).cast("double")
    return daily.select("user_id", "purchase_date", "day_revenue", total.alias("revenue_7d"))


def user_spend_rank(events: DataFrame, top: int = 100) -> DataFrame:
    """Buyers with dense rank <= ``top`` by revenue (equal revenue, equal rank).

    A global rank would need one task to see every buyer. Instead the ``top`` largest
    distinct revenue values are found with a distributed top-k (a bounded list), ranked
    among themselves, and joined back to the buyers.
    """
    per = events.where((F.col("event_type") == PURCHASE) & F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(exact_sum_or_zero("price").alias("revenue")).transform(materialize)
    best = per.select("revenue").distinct().orderBy(F.desc("revenue")).limit(top)
    ranked = best.select("revenue", F.dense_rank().over(Window.orderBy(F.desc("revenue")))
                         .cast("int").alias("rank"))
    return per.join(F.broadcast(ranked), "revenue").select("user_id", "revenue", "rank")


def user_top_category(events: DataFrame) -> DataFrame:
    """Each user's top-level category with most events (ties alphabetical), its count
    and share of the user's rows with a code."""
    ev = events.where(F.col("user_id").isNotNull() & F.col("category_code").isNotNull())
    per = ev.groupBy("user_id", category_level("category_code", 1).alias("level1")).agg(
        F.count(F.lit(1)).alias("n"))
    best = per.groupBy("user_id").agg(
        F.min(F.struct(F.negative("n").alias("neg"), F.col("level1"))).alias("_b"),
        F.sum("n").alias("_total"))
    return best.select("user_id", F.col("_b.level1").alias("top_level1"),
                       F.negative("_b.neg").alias("events_in_top"),
                       (F.negative("_b.neg") / F.col("_total")).alias("share"))


def bot_detection(events: DataFrame, burst: int = 20, heavy: int = 1000) -> DataFrame:
    """Users with a burst of >= ``burst`` events in one UTC minute, or >= ``heavy``
    events and no purchase. Per-minute counts are a partial aggregation first."""
    ev = events.where(F.col("user_id").isNotNull())
    per_min = ev.groupBy("user_id", truncate_to("event_time", MICROS_PER_MINUTE).alias("m")).agg(
        F.count(F.lit(1)).alias("n"), count_type(PURCHASE).alias("p"))
    per = per_min.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("events"), F.sum("p").cast("bigint").alias("purchases"),
        F.max("n").alias("max_per_minute"))
    is_burst = F.col("max_per_minute") >= burst
    idle = (F.col("events") >= heavy) & (F.col("purchases") == 0)
    return per.where(is_burst | idle).select(
        "user_id", "events", "purchases", "max_per_minute",
        F.when(is_burst, "burst").otherwise("no_purchase").alias("reason"))

