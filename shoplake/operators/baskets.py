"""Market-basket analytics: co-purchased pairs and frequent cart itemsets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import CART, PURCHASE
from shoplake.session import materialize


def co_purchase_pairs(events: DataFrame) -> DataFrame:
    """Pairs of distinct products bought in the same session, with session counts and lift.

    Each session contributes its C(k, 2) pairs once, which is exactly what the output
    counts. The self-join is on the session over one row per (session, product): it is
    partitioned by session, and adaptive execution splits a session whose partition is
    skewed. lift = n_sessions * S / (sessions buying a * sessions buying b), with S the
    sessions with any purchase.
    """
    # Used by four branches below: materialised once (reliable checkpoint in the shared
    # folder) instead of rescanning and deduplicating the events for each.
    bought = events.where((F.col("event_type") == PURCHASE) & F.col("user_session").isNotNull()) \
        .select("user_session", "product_id").distinct().transform(materialize)
    a = bought.select("user_session", F.col("product_id").alias("product_a"))
    b = bought.select("user_session", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "user_session").where(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_sessions"))
    per_product = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    sessions = bought.select(F.count_distinct("user_session")).scalar()
    na = per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    nb = per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    out = counts.join(na, "product_a").join(nb, "product_b")
    lift = F.col("n_sessions") * sessions / (F.col("na") * F.col("nb"))
    return out.select("product_a", "product_b", "n_sessions", lift.cast("double").alias("lift"))


def cart_transactions(events: DataFrame) -> DataFrame:
    """One row per session: the distinct products it carted or bought (``items``)."""
    return events.where(F.col("event_type").isin(CART, PURCHASE)
                        & F.col("user_session").isNotNull()) \
        .groupBy("user_session").agg(F.collect_set("product_id").alias("items"))


def frequent_itemsets(transactions: DataFrame, min_support: int = 3) -> DataFrame:
    """Every itemset contained in at least ``min_support`` transactions, of any size.

    Runs Spark ML's parallel FP-Growth. Its support threshold is a fraction, turned
    into a count as ceil(fraction * n); the fraction is set half a transaction below
    the wanted count, so rounding can never lift the threshold, and the exact count
    filter is applied afterwards.
    """
    n = transactions.count()
    if n == 0:
        return transactions.sparkSession.createDataFrame(
            [], "items array<bigint>, size int, support bigint")
    fraction = (min_support - 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=fraction, minConfidence=1.0).fit(transactions)
    sets = model.freqItemsets.where(F.col("freq") >= min_support)
    return sets.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("support"))
