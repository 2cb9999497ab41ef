"""Silver layer: build, check and publish the per-user feature table.

Read bronze events, aggregate the per-user features, replace the silver table in one
step, then report the user count and NULL profile from the *saved* table
(one cheap scan of a small table instead of recomputing the aggregation for every
check), and read it back with SQL.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.features import SILVER_COLUMNS, user_features
from shoplake.operators.quality import quality_report
from shoplake.operators.tables import TableStore
from shoplake.session import run_dir
from shoplake.sources.parquet import shop_events

SILVER_TABLE = "user_features_silver"


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A table store in a fresh folder under the session's shared folder."""
    location = run_dir(spark, label)
    return TableStore(spark, f"{label}_{uuid.uuid4().hex[:8]}", location)


@dataclass
class SilverBuild:
    table: DataFrame
    report: DataFrame


def build_silver(store: TableStore, events: DataFrame, silver: str = SILVER_TABLE
                 ) -> SilverBuild:
    """Aggregate per-user features from ``events`` and publish them as ``silver``.

    The new rows take the old ones' place in one step, so a failed run leaves the previous
    silver table intact. Returns the saved table and its saved quality report (``n_users``
    and one NULL count per column); the checks only report and never block publishing.
    """
    features = user_features(events)
    table = store.overwrite(features, silver, replace_schema=True)
    report = store.overwrite(quality_report(table, "n_users"), f"{silver}_quality", replace_schema=True)
    return SilverBuild(table=table, report=report)


def preview(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a saved feature table by user_id (NULL user first), in SQL."""
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:t) ORDER BY user_id ASC NULLS FIRST LIMIT :n",
        args={"t": table, "n": n})


def silver_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver features from the folder's bronze events; return the saved table."""
    store = new_store(spark, "silver")
    return build_silver(store, shop_events(spark, folder)).table.select(*SILVER_COLUMNS)


def silver_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """User count and per-column NULL counts of the published silver table."""
    store = new_store(spark, "silver")
    return build_silver(store, shop_events(spark, folder)).report


def silver_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten rows of the published silver table by user_id, read back with SQL."""
    store = new_store(spark, "silver")
    build_silver(store, shop_events(spark, folder))
    return preview(spark, f"{store.database}.{SILVER_TABLE}")
