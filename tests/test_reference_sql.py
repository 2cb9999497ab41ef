"""Every job with a reference query returns the same rows as DuckDB at sf0.01."""

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from shoplake.plans import bronze, history, incremental, reference_sql, reference_sql_names, reports, silver

JOBS = {
    "silver_user_features": silver.silver_user_features,
    "silver_quality_checks": silver.silver_quality_checks,
    "silver_preview": silver.silver_preview,
    "event_flags": bronze.bronze_event_flags,
    "null_profile_events": bronze.bronze_null_profile,
    "dedup_first_event_per_user": bronze.first_event_per_user,
    "limit_batch": bronze.bronze_limit_batch,
    "duplicate_event_keys": bronze.duplicate_event_keys,
    "exact_duplicate_rows": bronze.exact_duplicate_rows,
    "events_per_source_file": bronze.events_per_source_file,
    "late_arrivals_report": bronze.late_arrivals_report,
    "batch_ingest_exactly_once": bronze.batch_ingest_exactly_once,
    "bronze_append_batches": bronze.bronze_append_batches,
    "batch_audit": bronze.batch_audit_report,
    "quarantine_summary": bronze.quarantine_summary,
    "monthly_user_features": incremental.monthly_user_features,
    "incremental_silver_merge": incremental.incremental_silver_merge,
    "daily_metrics_backfill": incremental.daily_metrics_backfill,
    "silver_feature_snapshots": history.silver_feature_snapshots,
    "silver_quality_history": history.silver_quality_history,
    "product_history": history.product_history,
}
for _name in reference_sql_names():
    if _name not in JOBS and hasattr(reports, _name):
        JOBS[_name] = getattr(reports, _name)


def test_every_reference_query_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(set(reference_sql_names()) & set(JOBS)))
def test_matches_reference(spark, sf, name):
    df = JOBS[name](spark, sf)
    con = duck(sf)
    cur = con.execute(reference_sql(name))
    duck_cols = [d[0] for d in cur.description]
    assert df.columns == duck_cols
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, reference_sql(name)), df.columns)
