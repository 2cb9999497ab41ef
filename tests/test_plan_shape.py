"""Physical plans have the intended shape: pruned scans, pushed filters, few shuffles."""

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F
from shoplake.plans import reports
from shoplake.plans.incremental import monthly_features
from shoplake.sources.parquet import read_table, shop_events


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_month_rebuild_pushes_the_range_into_the_scan(spark, sf):
    ev = read_table(spark, sf, "shop_events", ["event_time", "user_id", "event_type", "price"])
    lo = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    plan = _plan(monthly_features(ev.where((F.col("event_time") >= lo) & (F.col("event_time") < hi))))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(event_time" in p and "LessThan(event_time" in p for p in pushed)


def test_reports_scan_only_needed_columns(spark, sf):
    plan = _plan(reports.daily_metrics(spark, sf))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "brand" not in schema and "category_code" not in schema and "source_file" not in schema


def test_python_only_on_distinct_brands(spark, sf):
    plan = _plan(reports.brand_normalization_map(spark, sf))
    tree = plan.split("\n\n", 1)[0]
    assert len(re.findall(r"ArrowEvalPython \(\d+\)", tree)) == 1
    # The Python step sits above (is fed by) the distinct aggregation of raw brands.
    below = tree.split("ArrowEvalPython", 1)[1]
    assert "HashAggregate" in below


def test_tasks_that_group_whole_rows_become_more_with_the_rows(spark):
    from shoplake.session import GROUPED_ROWS, small_tasks
    names = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    before = [spark.conf.get(name) for name in names]
    with small_tasks(spark, 40 * GROUPED_ROWS):
        plan = spark.range(9).groupBy(F.expr("id % 5").alias("rest")).count()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(.*, 40[,)]", plan)
    assert [spark.conf.get(name) for name in names] == before
