"""Report jobs over the landed events of a folder.

Each job reads ``shop_events`` with only the columns it needs (the Parquet scan's
ReadSchema shows the pruning), cleans it where the report is defined on cleaned events
(first-received copy per event key, normalised type), and returns the report as a
DataFrame. Nothing is collected; callers write or display the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions.events import BRONZE_COLUMNS, clean_events
from shoplake.operators import approx, baskets, metrics, products, sessions, users
from shoplake.plans.silver import new_store
from shoplake.sources.parquet import category_tree, read_table


CLEAN_EVENTS = "events_clean"
# Every non-key column, so the cleaned events table can serve any report.
CLEAN_CARRY = ("category_id", "category_code", "brand", "price", "source_file", "received_at")


def cleaned(spark: SparkSession, folder: str, carry: Sequence[str] = ()) -> DataFrame:
    """Cleaned events of the folder with the key columns plus ``carry``.

    The scan reads only the key, the arrival time and ``carry``.
    """
    cols = ["user_id", "user_session", "event_time", "event_type", "product_id", "received_at",
            *[c for c in carry if c != "received_at"]]
    return clean_events(read_table(spark, folder, "shop_events", cols), carry)


def landed(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Landed events of the folder, only ``columns``, repeats included."""
    return read_table(spark, folder, "shop_events", columns)


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_metrics(cleaned(spark, folder, ["price"]))


def hourly_event_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hourly_type_mix(cleaned(spark, folder))


def event_type_cube(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.event_type_cube(cleaned(spark, folder, ["category_code"]))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_rollup(cleaned(spark, folder, ["category_code", "price"]))


def revenue_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_share_by_category(cleaned(spark, folder, ["category_id", "price"]))


def conversion_by_price_band(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.conversion_by_price_band(cleaned(spark, folder, ["price"]))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_summary(cleaned(spark, folder, ["price"]))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_length_histogram(cleaned(spark, folder))


def cart_abandonment_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.cart_abandonment_daily(cleaned(spark, folder))


def conversion_funnel_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.conversion_funnel_by_category(cleaned(spark, folder, ["category_id"]))


def event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.event_transitions(cleaned(spark, folder))


def sessionize_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessionize_by_gap(cleaned(spark, folder))


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_features(cleaned(spark, folder, ["price"]))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_per_category(cleaned(spark, folder, ["category_id", "price"]))


def brand_normalization_map(spark: SparkSession, folder: str) -> DataFrame:
    return products.brand_normalization_map(landed(spark, folder, ["brand"]))


def brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.brand_revenue(cleaned(spark, folder, ["brand", "price"]),
                                  landed(spark, folder, ["brand"]))


def price_median_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_median_by_category(cleaned(spark, folder, ["category_id", "price"]))


def price_anomaly_events(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_anomaly_events(cleaned(spark, folder, ["price"]))


def price_history_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_history_per_product(
        landed(spark, folder, ["product_id", "event_time", "price"]))


def category_code_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_code_consistency(
        landed(spark, folder, ["category_id", "category_code"]), category_tree(spark, folder))


def events_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the cleaned events table: the first-received copy of every event
    (copies received at the same instant told apart by their other columns), with the
    type normalised. Reports can read this table instead of deduplicating again."""
    store = new_store(spark, "clean")
    events = read_table(spark, folder, "shop_events")
    table = store.overwrite(clean_events(events, CLEAN_CARRY), CLEAN_EVENTS, replace_schema=True)
    return table.select(*BRONZE_COLUMNS)


def user_features_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned events table, then the per-user features built from it."""
    store = new_store(spark, "clean")
    events = read_table(spark, folder, "shop_events")
    clean = store.overwrite(clean_events(events, CLEAN_CARRY), CLEAN_EVENTS,
                            replace_schema=True)
    return store.overwrite(users.user_features_clean(clean), "user_features_clean",
                           replace_schema=True)


def user_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_first_last_seen(landed(spark, folder, ["user_id", "event_time",
                                                             "event_type"]))


def user_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_rfm(cleaned(spark, folder, ["price"]), landed(spark, folder, ["event_time"]))


def cohort_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return users.cohort_retention_weekly(cleaned(spark, folder))


def repeat_buyers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return users.repeat_buyers_monthly(cleaned(spark, folder))


def time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return users.time_to_purchase(cleaned(spark, folder))


def rolling_7d_user_spend(spark: SparkSession, folder: str) -> DataFrame:
    return users.rolling_7d_user_spend(cleaned(spark, folder, ["price"]))


def user_spend_rank(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_spend_rank(cleaned(spark, folder, ["price"]))


def user_top_category(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_top_category(landed(spark, folder, ["user_id", "category_code"]))


def bot_detection(spark: SparkSession, folder: str) -> DataFrame:
    return users.bot_detection(cleaned(spark, folder))


def approx_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_unique_users(landed(spark, folder, ["event_time", "user_id"]))


def approx_users_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_users_per_category(
        landed(spark, folder, ["category_id", "user_id", "event_type"]))


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_price_quantiles_by_category(
        landed(spark, folder, ["category_id", "price"]))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_products(landed(spark, folder, ["product_id", "event_type"]))


def co_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.co_purchase_pairs(cleaned(spark, folder))


def frequent_cart_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_itemsets(baskets.cart_transactions(cleaned(spark, folder)))
