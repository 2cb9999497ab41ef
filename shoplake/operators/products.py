"""Product, brand and category analytics over events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.events import (
    CART, PURCHASE, REMOVE, VIEW, count_type, exact_sum_or_zero, purchase_revenue, safe_ratio,
)
from shoplake.functions.text import brand_key_map
from shoplake.functions.timeutils import MICROS_PER_DAY
from shoplake.operators.sessions import previous_in_key
from shoplake.session import materialize


def product_features(events: DataFrame) -> DataFrame:
    """Per product: views, carts, removals, purchases, viewers, buyers, revenue, rate."""
    t = F.col("event_type")
    out = events.groupBy("product_id").agg(
        count_type(VIEW).alias("views"), count_type(CART).alias("carts"),
        count_type(REMOVE).alias("removes"), count_type(PURCHASE).alias("purchases"),
        F.count_distinct(F.when(t == VIEW, F.col("user_id"))).alias("viewers"),
        F.count_distinct(F.when(t == PURCHASE, F.col("user_id"))).alias("buyers"),
        purchase_revenue().alias("revenue"))
    return out.withColumn("view_to_purchase", safe_ratio(F.col("purchases"), F.col("views")))


def top_products_per_category(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category, ranked 1..k.

    The ranking window runs on one row per (category, product) with a purchase, never
    on events, so a category's partition holds only its product list.
    """
    per = events.where(F.col("event_type") == PURCHASE).groupBy("category_id", "product_id").agg(
        exact_sum_or_zero("price").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    w = Window.partitionBy("category_id").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("category_id", "rank", "product_id",
                                                   "revenue", "purchases")


def brand_normalization_map(events: DataFrame) -> DataFrame:
    """Every raw brand spelling, its normalised key, row count and number of variants."""
    counts = events.where(F.col("brand").isNotNull()).groupBy(
        F.col("brand").alias("raw_brand")).agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = counts.join(brand_key_map(counts, "raw_brand"), "raw_brand")
    w = Window.partitionBy("brand_key")
    variants = F.when(F.col("brand_key").isNotNull(), F.count(F.lit(1)).over(w)).otherwise(
        F.lit(1))
    return keyed.select("raw_brand", "brand_key", "n_rows", variants.cast("bigint").alias("variants"))


def brand_revenue(events: DataFrame, brands: DataFrame | None = None) -> DataFrame:
    """Per normalised brand with any event: purchases, buyers, revenue.

    The brand map is built from the distinct raw spellings (of ``brands``, a DataFrame
    with a ``brand`` column, when given: reading the raw column is cheaper than
    deriving it from cleaned events) and joined to the events on the raw value;
    adaptive execution broadcasts it when small.
    """
    ev = events.where(F.col("brand").isNotNull())
    mapping = brand_key_map(ev.select("brand") if brands is None else brands, "brand")
    joined = ev.join(mapping, ev["brand"] == mapping["raw_brand"]).where(
        F.col("brand_key").isNotNull())
    t = F.col("event_type")
    return joined.groupBy(F.col("brand_key").alias("brand")).agg(
        count_type(PURCHASE).alias("purchases"),
        F.count_distinct(F.when(t == PURCHASE, F.col("user_id"))).alias("buyers"),
        purchase_revenue().alias("revenue"))


def _positions(per_value: DataFrame, key: str) -> DataFrame:
    """Cumulative counts over (key, price, n) rows ordered by price within each key."""
    w = Window.partitionBy(key).orderBy("price").rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    wk = Window.partitionBy(key)
    return per_value.select(key, "price", "n", F.sum("n").over(w).alias("cum"),
                            F.sum("n").over(wk).alias("total"))


def exact_quantiles(values: DataFrame, key: str, fractions: dict[str, tuple[int, int]]
                    ) -> DataFrame:
    """Exact quantiles per key: for each name, the value at position ceil(n * a / b).

    ``fractions`` maps an output name to the fraction a/b as integers, so positions are
    computed without floating point. The values are first counted per (key, price) with
    partial aggregation; the ordering window then holds one row per *distinct* price of
    a key, not one per event, so a key with a huge share of rows costs only its distinct
    prices. Returns key, n, one column per name, min_price, max_price.
    """
    per_value = values.groupBy(key, "price").agg(F.count(F.lit(1)).alias("n"))
    pos = _positions(per_value, key)
    aggs = [F.first("total").alias("n"), F.min("price").alias("min_price"),
            F.max("price").alias("max_price")]
    for name, (a, b) in fractions.items():
        target = ((F.col("total") * a + (b - 1)) / b).cast("bigint")  # ceil(total*a/b)
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("price"))).alias(name))
    return pos.groupBy(key).agg(*aggs)


def price_median_by_category(events: DataFrame) -> DataFrame:
    """Per category: count, lower median, p90, min and max of positive purchase prices."""
    vals = events.where((F.col("event_type") == PURCHASE) & (F.col("price") > 0)).select(
        "category_id", "price")
    q = exact_quantiles(vals, "category_id", {"median_price": (1, 2), "p90_price": (9, 10)})
    return q.select("category_id", F.col("n").cast("bigint"), "median_price", "p90_price",
                    "min_price", "max_price")


def price_anomaly_events(events: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Purchases priced <= 0, below ``low`` x or above ``high`` x the product's usual price.

    The usual price is the lower median of the product's positive prices over all its
    events, computed exactly per product (see :func:`exact_quantiles`).
    """
    usual = exact_quantiles(events.where(F.col("price") > 0).select("product_id", "price"),
                            "product_id", {"usual_price": (1, 2)}).select("product_id",
                                                                         "usual_price")
    buys = events.where((F.col("event_type") == PURCHASE) & F.col("price").isNotNull())
    joined = buys.join(usual, "product_id", "left")
    p, u = F.col("price"), F.col("usual_price")
    anomalous = (p <= 0) | (u.isNotNull() & ((p < u * low) | (p > u * high)))
    return joined.where(anomalous).select("user_id", "user_session", "event_time",
                                          "product_id", "price", "usual_price")


def price_history_per_product(events: DataFrame) -> DataFrame:
    """Per product with positive prices: distinct prices, range, first/last, changes.

    Repeats do not matter, so the work starts from distinct (product, time, price)
    points. Changes are counted with a lag over those points, partitioned by
    (product, UTC day) and stitched across days by one summary row per day, so a
    product with a very long history is spread over many tasks.
    """
    pts = events.where(F.col("price") > 0).select("product_id", "event_time", "price") \
        .distinct().transform(materialize)
    summary = pts.groupBy("product_id").agg(
        F.count_distinct("price").alias("n_prices"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min(F.struct("event_time", "price"))["price"].alias("first_price"),
        F.max(F.struct("event_time", F.negative("price").alias("neg")))["neg"].alias("_neg_last"))
    prev = previous_in_key(pts, "product_id", ["event_time", "price"], ["price"], MICROS_PER_DAY)
    changes = prev.groupBy("product_id").agg(
        F.count_if(F.col("has_prev") & (F.col("price") != F.col("prev_price"))).alias("n_changes"))
    return summary.join(changes, "product_id").select(
        "product_id", "n_prices", "min_price", "max_price", "first_price",
        F.negative("_neg_last").alias("last_price"), F.col("n_changes").cast("bigint"))


def category_code_consistency(events: DataFrame, tree: DataFrame) -> DataFrame:
    """Categories whose events carry a code that differs from the dimension, or that the
    dimension lacks: in_tree, tree_code, rows, mismatching rows, codes seen.

    Events are first reduced to one row per (category_id, code) with a count, so the
    join with the dimension and the code lists work on that small table.
    """
    per_code = events.groupBy("category_id", "category_code").agg(F.count(F.lit(1)).alias("n"))
    dim = tree.select("category_id", F.col("category_code").alias("tree_code"),
                      F.lit(True).alias("in_tree"))
    joined = per_code.join(dim, "category_id", "left")
    in_tree = F.coalesce(F.col("in_tree"), F.lit(False))
    mismatch = ~in_tree | ~F.col("category_code").eqNullSafe(F.col("tree_code"))
    out = joined.groupBy("category_id").agg(
        F.first(in_tree).alias("in_tree"), F.first("tree_code").alias("tree_code"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(mismatch, F.col("n")).otherwise(0)).cast("bigint").alias("n_mismatch"),
        F.array_sort(F.collect_set("category_code")).alias("codes_seen"))
    return out.where(F.col("n_mismatch") > 0)
