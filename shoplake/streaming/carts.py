"""Abandoned carts, reported from the event stream in time to remind the shopper.

Each micro-batch stores what its on-time rows say about carts, by event date. A cart is judged
once rows that could still change it would be late, and only the dates around the carts to be
judged are read. Progress lives in tables, so nothing is dropped by a watermark: a cart in a
file that lands after newer ones is judged when it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions.events import CART, PURCHASE, REMOVE, normalized_type
from shoplake.functions.timeutils import MICROS_PER_DAY, utc_date
from shoplake.operators.tables import TableStore
from shoplake.session import materialize
from shoplake.streaming.jobs import (
    LATE_AFTER_MICROS, BatchPartitionSink, StreamTables, on_time, run_to_end,
)

#: A cart is abandoned when nothing happens to it for this long.
ABANDONED_AFTER_MICROS = MICROS_PER_DAY
CART_COLUMNS = ("user_id", "product_id", "cart_time")


def cart_activity(events: DataFrame) -> DataFrame:
    """Per user, product and instant of on-time rows: was it put in a cart, was the cart closed?

    Buying and removing close a cart. Repeated rows make no difference.
    """
    kind = normalized_type("event_type")
    known = events.where(on_time(events) & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                         & kind.isin(CART, PURCHASE, REMOVE))
    return known.groupBy("user_id", "product_id", "event_time").agg(
        F.bool_or(kind == CART).alias("added"), F.bool_or(kind != CART).alias("closed"))


def abandoned(activity: DataFrame) -> DataFrame:
    """Carts that are not closed at their own instant and see no later row for a day.

    Any later row counts: it closes the cart, or is a newer cart row, which takes its place.
    """
    instants = activity.groupBy("user_id", "product_id", "event_time").agg(
        F.bool_or("added").alias("added"), F.bool_or("closed").alias("closed"))
    following = F.lead("event_time").over(Window.partitionBy("user_id", "product_id").orderBy("event_time"))
    pause = F.unix_micros(following) - F.unix_micros("event_time")
    judged = instants.withColumn("left_alone", F.coalesce(pause > ABANDONED_AFTER_MICROS, F.lit(True)))
    return judged.where("added and not closed and left_alone").select(
        "user_id", "product_id", F.col("event_time").alias("cart_time"))


class AbandonedCartSink:
    """``foreachBatch`` writer that adds each abandoned cart to a table, once.

    All that a micro-batch writes is in partitions of its own number and depends on earlier
    batches alone, so a replay replaces its rows. A reported cart stays reported, even if a
    purchase turns up in a file that lands later.
    """

    def __init__(self, store: TableStore, table: str):
        self.store = store
        self.table = table
        self.activity, self.progress = f"{table}_activity", f"{table}_progress"

    def _judged_until(self, before: int):
        """Carts earlier than this were judged by the batches before number ``before``."""
        settled = F.max(F.unix_micros("reached")) - (ABANDONED_AFTER_MICROS + LATE_AFTER_MICROS)
        return self.store.read(self.progress).where(F.col("batch_id") < before).agg(settled).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        reached = batch.agg(F.max("received_at").alias("reached")).where("reached is not null")
        BatchPartitionSink(self.store, self.progress)(reached, batch_id)
        rows = materialize(cart_activity(batch).withColumns(
            {"event_date": utc_date("event_time"), "batch_id": F.lit(batch_id).cast("bigint")}))
        self.store.overwrite_partitions(rows, self.activity, ["event_date", "batch_id"])

        done, until = self._judged_until(batch_id), self._judged_until(batch_id + 1)
        if until is None:
            return
        micros, date = F.unix_micros("cart_time"), utc_date("cart_time")
        near, due = F.lit(True), micros < until
        if done is not None:
            # Dates of carts that land after their time for judgement has passed.
            dates = [row[0] for row in rows.where(F.col("added") & (F.unix_micros("event_time") < done))
                     .select("event_date").distinct().collect()]
            due = due & ((micros >= done) | date.isin(dates))
            near = ((F.col("event_date") >= utc_date(F.timestamp_micros(F.lit(done))))
                    | F.col("event_date").isin(dates) | F.date_sub("event_date", 1).isin(dates))
        found = abandoned(self.store.read(self.activity).where(near)).where(due)
        if self.store.exists(self.table):
            told = self.store.read(self.table).where(F.col("batch_id") < batch_id).select(
                *[F.col(c).alias(f"told_{c}") for c in CART_COLUMNS])
            same = [F.col(c).eqNullSafe(F.col(f"told_{c}")) for c in CART_COLUMNS]
            found = found.join(told, same, "left_anti")
        BatchPartitionSink(self.store, self.table)(materialize(found), batch_id)


def abandoned_carts_state(stream: DataFrame, out: StreamTables,
                          table: str = "abandoned_carts") -> StreamingQuery:
    """Report carts as they turn out to be abandoned; see :func:`abandoned_carts`."""
    return run_to_end(stream.writeStream.foreachBatch(AbandonedCartSink(out.store, table)).option(
        "checkpointLocation", f"{out.checkpoint}/{table}"))


def abandoned_carts(out: StreamTables, table: str = "abandoned_carts") -> DataFrame:
    """All carts reported so far: user, product and the time it was put in the cart."""
    return out.store.read(table).select(*CART_COLUMNS)
