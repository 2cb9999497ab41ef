"""Session analytics over cleaned events.

Two ideas keep these jobs safe when one user or session holds a large share of the
rows (a crawler can make a tenth of all traffic):

* per-session facts are plain aggregations, partially combined before the shuffle;
* order-dependent steps (gaps between consecutive events, transitions) run windows
  partitioned by (key, time bucket) rather than by key alone, then stitch bucket
  boundaries with a second window over one summary row per bucket. A hot key is thus
  spread over as many tasks as it has buckets, and no task holds a whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.events import (
    CART, PURCHASE, VIEW, count_type, purchase_revenue, safe_ratio,
)
from shoplake.functions.timeutils import MICROS_PER_HOUR, truncate_to, utc_date, whole_seconds_between
from shoplake.session import materialize

SESSION_GAP_MICROS = 30 * 60 * 1_000_000
DEFAULT_BUCKET_MICROS = MICROS_PER_HOUR


def session_summary(events: DataFrame) -> DataFrame:
    """One row per non-NULL session: owner, span, activity by type, revenue."""
    s = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        count_type(VIEW).alias("views"), count_type(CART).alias("carts"),
        count_type(PURCHASE).alias("purchases"),
        F.count_distinct("product_id").alias("distinct_products"),
        purchase_revenue().alias("revenue"))
    return s.select("user_session", "user_id", "start_time", "end_time",
                    whole_seconds_between("start_time", "end_time").alias("duration_seconds"),
                    "events", "views", "carts", "purchases", "distinct_products", "revenue",
                    (F.col("purchases") > 0).alias("purchased"))


def session_length_histogram(events: DataFrame) -> DataFrame:
    """Sessions by event-count bucket, with purchasing sessions and total events."""
    per = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.count(F.lit(1)).alias("n"), count_type(PURCHASE).alias("p"))
    n = F.col("n")
    bucket = (F.when(n == 1, "1").when(n <= 5, "2-5").when(n <= 20, "6-20")
              .when(n <= 100, "21-100").otherwise("101+"))
    return per.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("p") > 0).alias("purchasing_sessions"),
        F.sum("n").cast("bigint").alias("events"))


def cart_abandonment_daily(events: DataFrame) -> DataFrame:
    """Per UTC date of a session's first event: carting and abandoned sessions, rate."""
    per = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        F.min("event_time").alias("first_time"),
        count_type(CART).alias("carts"), count_type(PURCHASE).alias("purchases"))
    carting = per.where(F.col("carts") > 0)
    out = carting.groupBy(utc_date("first_time").alias("session_date")).agg(
        F.count(F.lit(1)).alias("carting_sessions"),
        F.count_if(F.col("purchases") == 0).alias("abandoned_sessions"))
    return out.withColumn("abandonment_rate",
                          safe_ratio(F.col("abandoned_sessions"), F.col("carting_sessions")))


def conversion_funnel_by_category(events: DataFrame) -> DataFrame:
    """Per category: sessions that viewed, carted, purchased there, with step rates.

    First one row per (category, session) with three flags (partial aggregation), then
    counts per category.
    """
    t = F.col("event_type")
    per = events.where(F.col("user_session").isNotNull()).groupBy(
        "category_id", "user_session").agg(
        F.max(t.eqNullSafe(VIEW).cast("int")).alias("v"),
        F.max(t.eqNullSafe(CART).cast("int")).alias("c"),
        F.max(t.eqNullSafe(PURCHASE).cast("int")).alias("p"))
    out = per.groupBy("category_id").agg(
        F.sum("v").cast("bigint").alias("viewed"), F.sum("c").cast("bigint").alias("carted"),
        F.sum("p").cast("bigint").alias("purchased"))
    return out.select("category_id", "viewed", "carted", "purchased",
                      safe_ratio(F.col("carted"), F.col("viewed")).alias("cart_rate"),
                      safe_ratio(F.col("purchased"), F.col("carted")).alias("purchase_rate"))


def previous_in_key(events: DataFrame, key: str, order_cols: list[str], carry: list[str],
                     bucket_micros: int) -> DataFrame:
    """Attach, to each row, the ``carry`` values of the previous row of the same key.

    Rows are ordered by ``order_cols`` (the first one a timestamp, which defines the
    bucket). The lag window is partitioned by (key, bucket); the first row of a bucket
    takes the last row of the closest earlier non-empty bucket, found by a lag over one
    summary row per (key, bucket). Adds ``prev_<c>`` for each carried column and
    ``has_prev``.
    """
    ts = order_cols[0]
    with_bucket = events.withColumn("_bucket", truncate_to(ts, bucket_micros))
    w = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc_nulls_first()
                                                       for c in order_cols])
    lagged = with_bucket.select(
        "*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
        (F.row_number().over(w) == 1).alias("_first_in_bucket"))
    last_struct = F.max(F.struct(*[F.col(c) for c in order_cols],
                                 *[F.col(c).alias(f"_v_{c}") for c in carry]))
    summary = with_bucket.groupBy(key, "_bucket").agg(last_struct.alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(key, "_bucket", F.lag("_last").over(wb).alias("_prev_last"))
    joined = lagged.join(summary, [key, "_bucket"])
    cols = []
    for c in carry:
        cols.append(F.when(F.col("_first_in_bucket"), F.col(f"_prev_last._v_{c}"))
                    .otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}"))
    has_prev = F.when(F.col("_first_in_bucket"), F.col("_prev_last").isNotNull()).otherwise(True)
    keep = [c for c in events.columns]
    return joined.select(*keep, *cols, has_prev.alias("has_prev"))


def event_transitions(events: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS
                      ) -> DataFrame:
    """Counts of consecutive (from_type, to_type) pairs within sessions, with shares.

    Events of a session are ordered by event_time, event_type, product_id (NULLs first).
    """
    ev = events.where(F.col("user_session").isNotNull()).select(
        "user_session", "event_time", "event_type", "product_id").transform(materialize)
    paired = previous_in_key(ev, "user_session", ["event_time", "event_type", "product_id"],
                              ["event_type"], bucket_micros)
    pairs = paired.where(F.col("has_prev")).groupBy(
        F.col("prev_event_type").alias("from_type"), F.col("event_type").alias("to_type")
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("from_type")
    return pairs.select("from_type", "to_type", "n",
                        (F.col("n") / F.sum("n").over(w)).alias("share"))


def sessionize_by_gap(events: DataFrame, gap_micros: int = SESSION_GAP_MICROS,
                      bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Rebuild sessions per user from event times with an inactivity gap.

    A session starts at a user's first event and at every event more than the gap after
    the previous one (exactly the gap continues). Session numbers are a running count
    of starts: counted per (user, bucket), turned into per-bucket offsets by a window
    over one row per bucket, and added to the running count inside each bucket.
    """
    # The narrow input and the flagged rows each feed two branches: materialise them.
    ev = events.where(F.col("user_id").isNotNull()).select("user_id", "event_time").transform(materialize)
    prev = previous_in_key(ev, "user_id", ["event_time"], ["event_time"], bucket_micros)
    gap = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    starts = prev.withColumn("_start", (~F.col("has_prev") | (gap > gap_micros)).cast("int")) \
        .withColumn("_bucket", truncate_to("event_time", bucket_micros)) \
        .select("user_id", "event_time", "_start", "_bucket").transform(materialize)
    per_bucket = starts.groupBy("user_id", "_bucket").agg(F.sum("_start").alias("_n"))
    wb = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select("user_id", "_bucket",
                                F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("user_id", "_bucket").orderBy("event_time", F.desc("_start")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = starts.join(offsets, ["user_id", "_bucket"]).withColumn(
        "session_no", (F.col("_offset") + F.sum("_start").over(w)).cast("bigint"))
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("events"))
