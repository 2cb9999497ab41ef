"""The whole project flow as one job: CSV exports -> bronze -> batches -> compact -> silver.

Steps, each a Spark job over tables in the shared folder:

1. parse the export lines of files matching the glob; bad lines go to the quarantine
   table, good ones become bronze (nine event columns and a NULL batch id);
2. append each delivered batch's latest attempt, once, without dedup;
3. compact bronze's files;
4. build and publish the silver per-user features and report the user count and NULL
   profile of the published table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.features import SILVER_COLUMNS
from shoplake.operators.tables import DEFAULT_TARGET_BYTES, TableStore
from shoplake.plans.bronze import BRONZE, QUARANTINE, append_batches, compact_bronze, seed_bronze
from shoplake.plans.silver import SILVER_TABLE, build_silver, new_store
from shoplake.sources.export_lines import EXPORT_GLOB, classify, good_rows, quarantine_rows
from shoplake.sources.parquet import event_batches, event_lines


@dataclass
class FlowResult:
    silver: DataFrame
    report: DataFrame
    compacted: bool


def run_flow(store: TableStore, lines: DataFrame, batches: DataFrame,
             glob: str = EXPORT_GLOB, target_bytes: int = DEFAULT_TARGET_BYTES,
             bronze: str = BRONZE, silver: str = SILVER_TABLE) -> FlowResult:
    """Run the flow end to end into ``store``; returns silver, its report, and whether
    compaction rewrote anything."""
    classified = classify(lines, glob)
    store.overwrite(quarantine_rows(classified), QUARANTINE, replace_schema=True)
    seed_bronze(store, good_rows(classified), bronze)
    append_batches(store, batches, bronze)
    compacted = compact_bronze(store, bronze, target_bytes)
    built = build_silver(store, store.read(bronze), silver)
    return FlowResult(silver=built.table, report=built.report, compacted=compacted)


def end_to_end_csv_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver features after the whole flow over the folder's exports and batches."""
    store = new_store(spark, "flow")
    result = run_flow(store, event_lines(spark, folder), event_batches(spark, folder))
    return result.silver.select(*SILVER_COLUMNS)
