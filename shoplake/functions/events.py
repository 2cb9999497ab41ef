"""Column expressions and small DataFrame steps shared by the event jobs.

Event rows carry no key. The natural key of an event is
``(user_id, user_session, event_time, event_type, product_id)``; copies of one event
(exact repeats, or the same event re-sent later) share it. Spark's grouping treats
NULL as equal to NULL, which is the equality this key needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_KEY = ("user_id", "user_session", "event_time", "event_type", "product_id")

# The nine columns of an exported event line, in export order.
EXPORT_COLUMNS = ("event_time", "event_type", "product_id", "category_id", "category_code",
                  "brand", "price", "user_id", "user_session")

# Bronze as landed: the nine export columns plus arrival bookkeeping.
BRONZE_COLUMNS = EXPORT_COLUMNS + ("source_file", "received_at")

# Normalised event types used in reports.
VIEW, CART, REMOVE, PURCHASE = "view", "cart", "remove_from_cart", "purchase"


def normalized_type(col: Column | str = "event_type") -> Column:
    """Event type trimmed of white space, lower-cased, with '-' read as '_'."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), "-", "_")


def is_exact_purchase(col: Column | str = "event_type") -> Column:
    """True when the raw type is exactly 'purchase' (case and spaces matter); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c == F.lit(PURCHASE)


# Order in which carried columns decide between copies of one event received at the
# same instant (smallest first, NULL before any value), so the choice is reproducible.
TIE_BREAK = ("category_id", "category_code", "brand", "price", "source_file")


def first_received(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per event key: the copy received first.

    ``carry`` names the non-key columns the caller needs; they are taken from the
    earliest-received copy. Copies received at the same instant are told apart by the
    carried columns themselves (in :data:`TIE_BREAK` order), which keeps the choice
    reproducible without reading columns the caller does not need. The aggregation is
    partial before the shuffle on the key, so a key repeated many times collapses on
    the map side instead of landing whole in one task.
    """
    keep_received = "received_at" in carry
    carry = [c for c in carry if c not in EVENT_KEY and c != "received_at"]
    carry = sorted(carry, key=lambda c: TIE_BREAK.index(c) if c in TIE_BREAK else len(TIE_BREAK))
    if not carry and not keep_received:
        return events.select(*EVENT_KEY).distinct()
    first = F.min(F.struct(F.col("received_at").alias("_r"),
                           *[F.col(c).alias(f"_f{i}") for i, c in enumerate(carry)]))
    out = events.groupBy(*EVENT_KEY).agg(first.alias("_first"))
    received = [F.col("_first._r").alias("received_at")] if keep_received else []
    return out.select(*[F.col(k) for k in EVENT_KEY],
                      *[F.col(f"_first._f{i}").alias(c) for i, c in enumerate(carry)],
                      *received)


def clean_events(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cleaned events: first-received copy per event key, then the type normalised.

    The key uses the raw type, so ' view' and 'view' stay separate events; the
    normalised type replaces ``event_type`` afterwards.
    """
    deduped = first_received(events, carry)
    return deduped.withColumn("event_type", normalized_type("event_type"))


def count_type(type_value: str, col: str = "event_type") -> Column:
    """Number of rows whose (already normalised) type equals ``type_value``; 0 if none."""
    return F.count_if(F.col(col) == F.lit(type_value))


def _is_finite(c: Column) -> Column:
    return ~(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))


def exact_sum(col: Column | str) -> Column:
    """Sum of a DOUBLE money column that does not depend on row order or partitioning.

    Finite values are summed as DECIMAL(38,10) and the total cast back to DOUBLE, so a
    rerun, a different partitioning or an incremental merge gives the same bits. NaN or
    infinite inputs propagate as in a plain double sum. NULLs are skipped; the result is
    NULL when every input is NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    finite = F.sum(F.when(_is_finite(c), c.cast("decimal(38,10)")))
    nonfinite = F.sum(F.when(~_is_finite(c), c))
    return F.when(finite.isNull() & nonfinite.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(finite.cast("double"), F.lit(0.0)) + F.coalesce(nonfinite, F.lit(0.0)))


def exact_sum_or_zero(col: Column | str) -> Column:
    """``exact_sum`` with 0.0 instead of NULL when there is nothing to add."""
    return F.coalesce(exact_sum(col), F.lit(0.0))


def purchase_revenue(type_col: str = "event_type", price_col: str = "price") -> Column:
    """Revenue: exact sum of non-NULL prices of purchase events, 0 when none."""
    return exact_sum_or_zero(F.when(F.col(type_col) == F.lit(PURCHASE), F.col(price_col)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))

