"""Daily demand of each category for the coming week, from its past weeks.

A category's weekly purchases follow a level that is smoothed exponentially, with the rate
that would have forecast its own past best. Weekdays share that level out by a profile that
leans on all categories while a category has few purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import EVENT_KEY, PURCHASE, normalized_type
from shoplake.functions.timeutils import utc_date

#: Smoothing rates to choose from.
RATES = (0.05, 0.1, 0.2, 0.3, 0.5)
#: A category's own weekdays count as much as everyone's once it has this many purchases.
PROFILE_WEIGHT = 500.0


def _smoothed(weeks: Column, rate: float) -> Column:
    """Level after the last of ``weeks``, and the squared error of forecasting each by those before.

    The first four weeks start the level off as their mean.
    """
    start = F.aggregate(F.slice(weeks, 1, 4), F.lit(0.0), lambda a, x: a + x) / F.least(F.size(weeks), F.lit(4))
    return F.aggregate(
        F.slice(weeks, 5, F.greatest(F.size(weeks), F.lit(1))), F.struct(F.lit(0.0).alias("error"), start.alias("level")),
        lambda s, x: F.struct((s["error"] + (x - s["level"]) * (x - s["level"])).alias("error"),
                              (s["level"] + rate * (x - s["level"])).alias("level")))


def week_forecasts(daily: DataFrame, origins: DataFrame) -> DataFrame:
    """Forecast the seven days after each origin from the days up to it.

    ``daily`` holds ``category_id``, ``day`` (a number) and ``purchases``; ``origins`` the column
    ``origin``. Returns ``category_id``, ``day`` and ``forecast`` for categories with purchases
    by then. Rows of a category are one per day, so its history is as long as the calendar.
    """
    past = daily.join(F.broadcast(origins), daily["day"] <= origins["origin"]).withColumns({
        "week": F.floor((F.col("origin") - F.col("day")) / 7).cast("int"),
        "place": F.pmod(F.col("day") - F.col("origin") - 1, F.lit(7)).cast("int")})
    everyone = past.groupBy("origin", "place").agg(F.sum("purchases").alias("n"))
    everyone = everyone.groupBy("origin").agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("shares"),
                                              F.sum("n").alias("all"))
    weekly = past.groupBy("origin", "category_id", "week").agg(
        F.sum("purchases").cast("double").alias("n"),
        *[F.sum(F.when(F.col("place") == i, F.col("purchases")).otherwise(0)).alias(f"n{i}") for i in range(7)])
    each = weekly.groupBy("origin", "category_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("by_week"), F.max("week").alias("first"),
        F.sum("n").alias("total"), F.array(*[F.sum(f"n{i}") for i in range(7)]).alias("own"))
    weeks = F.transform(F.sequence("first", F.lit(0)), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0.0)))
    # The oldest week is whole only by chance; it goes where there are others.
    each = each.withColumn("weeks", F.when(F.size(weeks) > 1, F.slice(weeks, 2, F.size(weeks))).otherwise(weeks))
    each = each.withColumn("level", F.array_min(F.array(*[_smoothed(F.col("weeks"), r) for r in RATES]))["level"])
    days = each.join(F.broadcast(everyone), "origin").select("*", F.posexplode("own").alias("place", "here"))
    common = (F.coalesce(F.try_element_at("shares", "place"), F.lit(0)) + 1) / (F.col("all") + 7)
    share = (F.col("here") + PROFILE_WEIGHT * common) / (F.col("total") + PROFILE_WEIGHT)
    return days.select("category_id", (F.col("origin") + F.col("place") + 1).alias("day"),
                       F.greatest(F.col("level") * share, F.lit(0.0)).alias("forecast"))


def category_demand(events: DataFrame) -> DataFrame:
    """Purchases and forecasts per category for the last full week and the coming one.

    The last full day is the one before the latest event's. Dates up to it have the day's
    distinct purchases beside what the rows before that week would have forecast (0 for a
    category without purchases by then); later dates have NULL purchases. Without events
    there are no rows. A NULL category is one of its own.
    """
    bought = events.where(normalized_type("event_type") == PURCHASE)
    keys = [c for c in EVENT_KEY if c != "event_type"]
    day = F.unix_date(utc_date("event_time"))
    last = events.agg((F.max(day) - 1).alias("last"))
    daily = bought.select("category_id", *keys).distinct().groupBy("category_id", day.alias("day")).agg(
        F.count("*").alias("purchases"))
    daily = daily.join(F.broadcast(last), F.col("day") <= F.col("last")).drop("last")
    forecasts = week_forecasts(daily, last.select(F.explode(F.array(F.col("last") - 7, "last")).alias("origin")))
    dates = daily.select("category_id").distinct().join(F.broadcast(last)).select(
        "category_id", "last", F.explode(F.sequence(F.col("last") - 6, F.col("last") + 7)).alias("day"))
    rows = dates.select("category_id", "day", F.when(F.col("day") <= F.col("last"), 0).cast("bigint").alias("purchases"),
                        F.lit(0.0).alias("forecast"))
    week = daily.join(F.broadcast(last), F.col("day") > F.col("last") - 7).select(
        "category_id", "day", "purchases", F.lit(0.0).alias("forecast"))
    predicted = forecasts.select("category_id", "day", F.lit(None).cast("bigint").alias("purchases"), "forecast")
    return rows.union(week).union(predicted).groupBy("category_id", "day").agg(
        F.sum("purchases").alias("purchases"), F.sum("forecast").alias("forecast")).select(
        "category_id", F.date_from_unix_date("day").alias("forecast_date"), "purchases", "forecast")
