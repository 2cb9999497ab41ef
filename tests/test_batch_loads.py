"""Deliveries that come again, come later in full, do not fit, or are cut off by a crash."""

import math
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from shoplake.functions.events import EXPORT_COLUMNS
from shoplake.operators.tables import SchemaMismatch, TableStore
from shoplake.plans import bronze, incremental


@pytest.fixture
def store(spark):
    name = "loads_" + uuid.uuid4().hex[:8]
    yield TableStore(spark, name, tempfile.mkdtemp(prefix="shoplake-loads-") + "/db")
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def delivery(spark, batch, attempt, users):
    """Made-up rows of one delivery attempt, one for each user."""
    rows = [(batch, attempt, i, u, 1.5 * i) for i, u in enumerate(users)]
    df = spark.createDataFrame(rows, "batch_id long, attempt int, row_no int, user_id long, price double")
    return df.select(
        "batch_id", "attempt", "row_no", F.lit("2024-01-01").cast("timestamp").alias("event_time"),
        F.lit("purchase").alias("event_type"), F.lit(1).cast("long").alias("product_id"),
        F.lit(2).cast("long").alias("category_id"), F.lit("a.b").alias("category_code"),
        F.lit("x").alias("brand"), "price", "user_id", F.lit("s").alias("user_session"))


def test_a_later_attempt_replaces_a_cut_off_one(spark, store):
    for _ in range(2):
        bronze.apply_batches_once(store, delivery(spark, 1, 1, [7]).union(delivery(spark, 2, 1, [8])))
    later = delivery(spark, 1, 2, [7, 7, 9])
    for _ in range(2):
        rows = bronze.apply_batches_once(store, later).select("batch_id", "attempt", "user_id").collect()
        assert sorted(map(tuple, rows)) == [(1, 2, 7), (1, 2, 7), (1, 2, 9), (2, 1, 8)]
    # An attempt that arrives after a later one changes nothing.
    assert bronze.apply_batches_once(store, delivery(spark, 1, 1, [7])).count() == 4


def test_a_batch_with_an_extra_column_is_rejected(spark, store):
    bronze.seed_bronze(store, delivery(spark, 0, 1, [1, 2]))
    with pytest.raises(SchemaMismatch):
        bronze.append_batches(store, delivery(spark, 1, 1, [3]).withColumn("extra", F.lit(1)))
    assert store.read(bronze.BRONZE).count() == 2


def test_compaction_keeps_its_bound_for_each_target(spark, store):
    rows = spark.range(20_000).selectExpr("id % 50 AS k", "CAST(id % 7 AS STRING) AS v")
    store.overwrite(rows.repartition(40), "t")
    for share in (6, 1):
        target = store.file_stats("t")[1] // share + 1
        store.compact("t", target)
        files, size = store.file_stats("t")
        assert files <= math.ceil(size / target) + 1
        assert not store.compact("t", target)
    assert store.read("t").count() == 20_000


def test_users_of_a_replaced_attempt_only_leave_silver(spark):
    """Made-up batches: user 7 stands only in the first attempt, which the second replaces."""
    import datetime as dt

    noon = dt.datetime(2024, 1, 1, 12)
    schema = ("batch_id long, attempt int, row_no int, loaded_at timestamp, event_time timestamp, event_type string, "
              "product_id long, category_id long, category_code string, brand string, price double, user_id long, user_session string")
    row = lambda attempt, user: (1, attempt, 1, noon, noon, "view", 1, 1, None, None, 1.0, user, "s")
    store = TableStore(spark, f"replaced_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp())
    landed = spark.createDataFrame([row(0, 1)], schema).select(*EXPORT_COLUMNS)
    bronze.seed_bronze(store, landed)
    incremental.init_silver_state(store, landed)
    incremental.merge_batches(store, spark.createDataFrame([row(1, 7)], schema))
    merged = incremental.merge_batches(store, spark.createDataFrame([row(1, 7), row(2, 8)], schema))
    assert {r.user_id for r in merged.collect()} == {1, 8}
