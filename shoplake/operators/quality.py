"""Data-quality operators: row counts, NULL profiles, duplicate checks, event flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.events import PURCHASE


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_profile(df: DataFrame) -> DataFrame:
    """One row with each column's NULL count under that column's name, in schema order.

    Columns are discovered from the schema at run time. NaN and empty strings are not
    NULL. One global aggregate: each task counts its rows, one small merge follows.
    """
    return df.agg(*[F.count_if(F.col(_quoted(c)).isNull()).alias(c) for c in df.columns])


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One-row DataFrame holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def quality_report(df: DataFrame, count_name: str = "n_users") -> DataFrame:
    """Row count and per-column NULL counts in one pass over ``df``."""
    return df.agg(F.count(F.lit(1)).alias(count_name),
                  *[F.count_if(F.col(_quoted(c)).isNull()).alias(c) for c in df.columns])


def duplicate_keys(df: DataFrame, keys: Sequence[str], distinct_of: str | None = None
                   ) -> DataFrame:
    """Keys held by two or more rows, with ``n_rows`` (and distinct ``distinct_of``).

    NULL equals NULL in the key. Counting is partial before the shuffle on the key, so a
    key with very many copies is collapsed on the map side.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if distinct_of:
        aggs.append(F.count_distinct(F.col(distinct_of)).alias("n_arrivals"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("n_rows") > 1)


def exact_duplicates(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """One row per distinct row of ``df`` (NULL equals NULL) with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def event_flags(events: DataFrame, event_type: str = "event_type", price: str = "price"
                ) -> DataFrame:
    """Per-event flags, other columns copied.

    is_purchase: raw type equals 'purchase' exactly (NULL when the type is NULL);
    purchase_marker: TRUE when is_purchase, else NULL; price_missing: price IS NULL.
    """
    is_purchase = F.col(event_type) == F.lit(PURCHASE)
    return events.select(
        *[F.col(c) for c in events.columns],
        is_purchase.alias("is_purchase"),
        F.when(is_purchase, F.lit(True)).alias("purchase_marker"),
        F.col(price).isNull().alias("price_missing"),
    )
