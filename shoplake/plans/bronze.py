"""Bronze layer: CSV ingest with quarantine, restartable loads, batch appends, compaction.

Monthly CSV exports are landed in a bronze table, small batches are appended, and the
fragmented files are compacted. Each step is a Spark job with the safety the flow needs
on a cluster:

* CSV lines are parsed by each file's own header, with bad lines quarantined verbatim;
* a restartable loader records committed files and replaces, rather than adds to, a file
  whose load was cut short (bronze is partitioned by file, written with dynamic
  partition overwrite, so a rerun of a file swaps its partition);
* batch appends take each batch's latest delivery attempt once: the applied attempts
  are read back from bronze itself, so a crash between the data commit and the log
  write cannot apply a batch twice, and a later attempt replaces a cut-off one;
* compaction packs the small files of each partition and reports what changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.events import BRONZE_COLUMNS, EVENT_KEY, EXPORT_COLUMNS
from shoplake.functions.timeutils import utc_month, whole_seconds_between, utc_date
from shoplake.operators.quality import duplicate_keys, event_flags, exact_duplicates, null_profile
from shoplake.operators.rows import first_per_key, take_batch
from shoplake.operators.tables import DEFAULT_TARGET_BYTES, TableStore, check_compatible
from shoplake.plans.silver import new_store
from shoplake.sources.export_lines import (
    EXPORT_GLOB, classify, good_rows, infer_types, matching_files, quarantine_rows,
    read_export_lines, read_typed, single_file,
)
from shoplake.sources.parquet import event_batches, event_lines, shop_events
from shoplake.session import materialize, small_tasks

CSV_BRONZE = "events_bronze_csv"
QUARANTINE = "events_quarantine"
FILE_LOG = "events_bronze_csv_files"
BATCH_LOG = "events_bronze_batches"
BRONZE = "events_bronze"

INGEST_COLUMNS = ("file_name", "line_no") + EXPORT_COLUMNS
BATCH_COLUMNS = ("batch_id", "attempt", "row_no") + EXPORT_COLUMNS
BRONZE_BATCH_COLUMNS = EXPORT_COLUMNS + ("batch_id", "attempt")


# CSV exports -----------------------------------------------------------------------------

def ingest_exports(store: TableStore, lines: DataFrame, glob: str = EXPORT_GLOB,
                   bronze: str = CSV_BRONZE, quarantine: str = QUARANTINE) -> DataFrame:
    """Load every matching export file into ``bronze``; bad lines go to ``quarantine``.

    One pass per table over the parsed lines; both tables are replaced whole.
    """
    classified = classify(lines, glob)
    store.overwrite(quarantine_rows(classified), quarantine, replace_schema=True)
    return store.overwrite(good_rows(classified), bronze, replace_schema=True)


def pending_files(store: TableStore, lines: DataFrame, glob: str = EXPORT_GLOB,
                  log: str = FILE_LOG) -> DataFrame:
    """Names of matching files not yet recorded as committed (one row per file)."""
    files = matching_files(lines, glob).select("file_name").distinct()
    done = store.committed(log).select(F.col("item").alias("file_name"))
    return files.join(done, "file_name", "left_anti")


def load_exports_step(store: TableStore, lines: DataFrame, max_files: int | None = None,
                      glob: str = EXPORT_GLOB, bronze: str = CSV_BRONZE,
                      quarantine: str = QUARANTINE, log: str = FILE_LOG) -> bool:
    """Load up to ``max_files`` uncommitted files; return False when none was left.

    Each file's rows replace that file's partition of ``bronze`` (dynamic partition
    overwrite), so a file whose earlier load stopped half way is replaced, never added
    to. The file names are recorded in ``log`` only after the data commit; a crash in
    between just reloads the same files on restart, with the same result.
    """
    pending = pending_files(store, lines, glob, log)
    if max_files is not None:
        pending = pending.orderBy("file_name").limit(max_files)
    pending = pending.transform(materialize)
    if pending.isEmpty():
        return False
    # The names are a short list (one per file of this step).
    names = [r[0] for r in pending.collect()]
    # Written once: both tables take their rows from the parsed lines.
    classified = classify(lines.where(F.col("file_name").isin(names)), glob).transform(materialize)
    # A file's earlier, unfinished load may have left rows; partitions present in the new
    # rows are replaced anyway, but a file that now yields no rows for a table would
    # keep them, so the chosen files' partitions are dropped first.
    for table in (bronze, quarantine):
        store.drop_partitions(table, "file_name", names)
    store.overwrite_partitions(good_rows(classified).select(*INGEST_COLUMNS), bronze,
                               partition_by=["file_name"])
    store.overwrite_partitions(quarantine_rows(classified).select(
        "line_no", "line", "reason", "file_name"), quarantine, partition_by=["file_name"])
    store.record(log, pending.select(F.col("file_name").alias("item")))
    return True


def load_exports(store: TableStore, lines: DataFrame, files_per_step: int | None = None,
                 glob: str = EXPORT_GLOB, bronze: str = CSV_BRONZE,
                 quarantine: str = QUARANTINE, log: str = FILE_LOG, growth: int = 1) -> DataFrame:
    """Run :func:`load_exports_step` until every matching file is committed.

    Safe to call again after any interruption: committed files are skipped. Each step may
    load ``growth`` times as many files as the one before, so that many files, however
    small, do not need as many steps, each of which looks through all lines.
    """
    while load_exports_step(store, lines, files_per_step, glob, bronze, quarantine, log):
        files_per_step = files_per_step and files_per_step * growth
    return store.read(bronze).select(*INGEST_COLUMNS)


# Batches -----------------------------------------------------------------------------------

def latest_attempts(batches: DataFrame) -> DataFrame:
    """Rows of each batch's highest attempt; earlier attempts contribute nothing.

    The per-batch maximum is one row per batch; the semi join back is broadcast by
    adaptive execution when that list is small, and shuffled otherwise.
    """
    top = batches.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return batches.join(top, ["batch_id", "attempt"], "left_semi")


def apply_attempts(store: TableStore, batches: DataFrame, table: str, log: str,
                   columns) -> DataFrame:
    """Put the ``columns`` of each batch's last attempt into ``table`` exactly once.

    The (batch, attempt) pairs in ``table`` itself tell what was applied, so a crash
    before the log write cannot apply a batch twice. A later attempt of an applied batch
    (the first was cut off) takes its place: the table is then rewritten without the old
    rows. All other loads only append. ``log`` keeps when each batch was applied.
    """
    last = batches.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    if store.exists(table):
        applied = store.read(table).where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
            F.max("attempt").alias("applied"))
    else:
        applied = store.spark.createDataFrame([], "batch_id bigint, applied int")
    # Stored before the table changes: the same batches are then logged as were written.
    pending = materialize(last.join(applied, "batch_id", "left").where(
        F.col("applied").isNull() | (F.col("applied") < F.col("attempt"))))
    if not pending.isEmpty():
        rows = batches.join(pending, ["batch_id", "attempt"], "left_semi").select(*columns)
        replaced = pending.where(F.col("applied").isNotNull()).select("batch_id")
        if replaced.isEmpty():
            store.append(rows, table)
        else:
            others = store.read(table).join(replaced, "batch_id", "left_anti").select(*columns)
            store.overwrite(others.unionByName(rows), table)
        store.record(log, pending.select(F.col("batch_id").alias("item")))
    return store.read(table)


def append_batches(store: TableStore, batches: DataFrame, bronze: str = BRONZE,
                   log: str = BATCH_LOG) -> DataFrame:
    """Add each delivered batch's latest attempt to ``bronze`` once, without dedup.

    Rows equal to ones already in bronze stay as extra copies. The batches are checked
    against the bronze schema (by name and type) and rejected whole on a mismatch. See
    :func:`apply_attempts` for repeated, later and interrupted deliveries.
    """
    expected = {f.name: f for f in store.read(bronze).schema.fields} if store.exists(bronze) else {}
    delivery = {"batch_id", "attempt", "row_no", "loaded_at"}
    check_compatible(T.StructType([f for f in batches.schema.fields if f.name not in delivery]),
                     T.StructType([expected[c] for c in EXPORT_COLUMNS if c in expected])
                     if expected else batches.select(*EXPORT_COLUMNS).schema)
    return apply_attempts(store, batches, bronze, log, BRONZE_BATCH_COLUMNS)


def seed_bronze(store: TableStore, events: DataFrame, bronze: str = BRONZE) -> DataFrame:
    """Start ``bronze`` from landed events: the nine export columns and no batch."""
    rows = events.select(*EXPORT_COLUMNS, F.lit(None).cast("bigint").alias("batch_id"),
                         F.lit(None).cast("int").alias("attempt"))
    return store.overwrite(rows, bronze, replace_schema=True)


def batch_audit(batches: DataFrame, landed: DataFrame) -> DataFrame:
    """Per delivered batch: attempts, chosen attempt, kept/dropped rows, missing prices,
    rows replaying data already landed, and whether an earlier attempt was cut off.

    Replays are found with a NULL-safe semi join of the landed events against the kept
    rows' distinct event tuples; only the matched tuples are joined back.
    """
    per_attempt = batches.groupBy("batch_id", "attempt").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("price").isNull()).alias("null_price"))
    chosen = per_attempt.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempt").alias("chosen_attempt"),
        F.max_by("n", "attempt").alias("rows_kept"),
        (F.sum("n") - F.max_by("n", "attempt")).alias("rows_dropped"),
        F.max_by("null_price", "attempt").alias("null_price_rows"),
        F.max_by("n", "attempt").alias("_chosen_n"),
        F.collect_list(F.struct("attempt", "n")).alias("_sizes"))
    cut_off = F.exists("_sizes", lambda s: (s["attempt"] < F.col("chosen_attempt"))
                       & (s["n"] < F.col("_chosen_n")))
    kept = latest_attempts(batches)
    tuples = kept.select(*EXPORT_COLUMNS).distinct().transform(materialize)
    landed_tuples = landed.select(*EXPORT_COLUMNS)
    # The landed events stream past the (small) batch tuples, which are the build side
    # of the semi join, broadcast when small: the landed events are never shuffled whole.
    cond = [landed_tuples[c].eqNullSafe(tuples[c]) for c in EXPORT_COLUMNS]
    replayed_tuples = landed_tuples.join(tuples, cond, "left_semi").distinct()
    cond2 = [kept[c].eqNullSafe(replayed_tuples[c]) for c in EXPORT_COLUMNS]
    replayed = kept.join(replayed_tuples, cond2, "left_semi").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("replayed_rows"))
    out = chosen.join(replayed, "batch_id", "left")
    return out.select(
        F.col("batch_id").cast("bigint"), F.col("attempts").cast("bigint"),
        F.col("chosen_attempt").cast("int"), F.col("rows_kept").cast("bigint"),
        F.col("rows_dropped").cast("bigint"), F.col("null_price_rows").cast("bigint"),
        F.coalesce(F.col("replayed_rows"), F.lit(0)).cast("bigint").alias("replayed_rows"),
        cut_off.alias("cut_off"))


def compact_bronze(store: TableStore, bronze: str = BRONZE,
                   target_bytes: int = DEFAULT_TARGET_BYTES) -> bool:
    """Compact ``bronze``; False when it is already compact (nothing rewritten)."""
    return store.compact(bronze, target_bytes)


def compaction_report(store: TableStore, bronze: str = BRONZE,
                      target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Compact ``bronze`` and compare the files of each of its partitions with before.

    Returns the partition columns, ``n_rows`` and the number and bytes of data files before
    and after, as measured on the stored files. Partitions left alone have equal values.
    """
    parts = store.partition_columns(bronze)
    before = materialize(store.partition_sizes(bronze))
    compact_bronze(store, bronze, target_bytes)
    renamed = {name: f"{name}_after" for name in (*parts, "n_rows", "files", "bytes")}
    after = store.partition_sizes(bronze).withColumnsRenamed(renamed)
    same = [F.col(p).eqNullSafe(F.col(f"{p}_after")) for p in parts] or [F.lit(True)]
    return before.join(after, same).select(
        *parts, "n_rows", F.col("files").alias("files_before"), F.col("bytes").alias("bytes_before"),
        "files_after", "bytes_after")


# Jobs over an input folder -----------------------------------------------------------------

def bronze_ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's 2024-*.csv export lines into a bronze table; return its rows."""
    store = new_store(spark, "bronze")
    return ingest_exports(store, event_lines(spark, folder)).select(*INGEST_COLUMNS)


def bronze_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The export lines that cannot be loaded, kept verbatim with a reason."""
    store = new_store(spark, "bronze")
    ingest_exports(store, event_lines(spark, folder))
    return store.read(QUARANTINE).select("file_name", "line_no", "line", "reason")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file and reason: quarantined lines, with the file's loaded and
    quarantined totals, so repairs can start with the files that lose most rows."""
    classified = classify(event_lines(spark, folder)).select(
        "file_name", F.coalesce(F.col("reason"), F.lit("loaded")).alias("reason"))
    per = classified.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    totals = per.groupBy("file_name").agg(
        F.sum(F.when(F.col("reason") == "loaded", F.col("lines")).otherwise(0)).alias("loaded"),
        F.sum(F.when(F.col("reason") != "loaded", F.col("lines")).otherwise(0))
        .alias("quarantined"))
    return per.where(F.col("reason") != "loaded").join(totals, "file_name").select(
        "file_name", "reason", F.col("lines").cast("bigint"),
        F.col("loaded").cast("bigint").alias("file_loaded"),
        F.col("quarantined").cast("bigint").alias("file_quarantined"))


def csv_single_file_scan(spark: SparkSession, folder: str,
                         file_name: str = "2024-Apr-00000.csv") -> DataFrame:
    """One export file read with its header, every column as text."""
    _, rows = single_file(event_lines(spark, folder), file_name)
    return rows


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of every header column across the 2024-*.csv exports."""
    return infer_types(event_lines(spark, folder))


def csv_read_inferred(spark: SparkSession, exports: str) -> DataFrame:
    """The 2024-*.csv files in folder ``exports`` as one table with inferred column types.

    The lines are parsed twice, once to find the types, as Spark's own inference does.
    """
    return read_typed(read_export_lines(spark, exports))


def apply_batches_once(store: TableStore, batches: DataFrame, table: str = "batch_rows",
                       log: str = "batch_rows_applied") -> DataFrame:
    """Load each delivered batch's last attempt into ``table`` exactly once.

    Safe to run again with the same or more deliveries.
    """
    return apply_attempts(store, batches, table, log, BATCH_COLUMNS)


def batch_ingest_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a restartable loader applies: each batch's last delivery, once (the
    load is run twice; the second run finds every batch applied)."""
    store = new_store(spark, "batches")
    batches = event_batches(spark, folder)
    apply_batches_once(store, batches)
    return apply_batches_once(store, batches).select(*BATCH_COLUMNS)


def bronze_append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after appending every batch's latest attempt to the landed events."""
    store = new_store(spark, "bronze")
    seed_bronze(store, shop_events(spark, folder))
    batches = event_batches(spark, folder)
    append_batches(store, batches)
    return store.read(BRONZE).select(*EXPORT_COLUMNS)


def batch_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch delivery audit against the folder's landed events."""
    return batch_audit(event_batches(spark, folder), shop_events(spark, folder))


# Checks over landed bronze -------------------------------------------------------------------

def bronze_event_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed event flagged as purchase or not and whether its price is missing."""
    events = shop_events(spark, folder).select("event_time", "user_id", "event_type", "price")
    return event_flags(events)


def bronze_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every landed bronze column, one wide row in schema order."""
    return null_profile(shop_events(spark, folder))


def first_event_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's earliest event (ties to the earliest received), NULL users as one."""
    events = shop_events(spark, folder).select(
        "event_time", "event_type", "product_id", "category_id", "category_code", "brand",
        "price", "user_id", "user_session", "received_at")
    return first_per_key(events, ["user_id"], ["event_time", "received_at"])


ARRIVAL_ORDER = ("received_at", "event_time", "user_id", "product_id", "event_type", "price",
                 "user_session")
# Rows equal on the arrival order are interchangeable; these columns fix their order
# so that reruns return the same batch.
ARRIVAL_TIE_BREAK = ("category_id", "category_code", "brand")


def bronze_limit_batch(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The first ``n`` landed rows in arrival order, numbered from 1."""
    events = shop_events(spark, folder).select(
        "event_time", "event_type", "product_id", "category_id", "category_code", "brand",
        "price", "user_id", "user_session", "received_at")
    return take_batch(events, n, ARRIVAL_ORDER + ARRIVAL_TIE_BREAK)


def duplicate_event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Event keys held by more than one landed row, with row and arrival counts."""
    events = shop_events(spark, folder)
    return duplicate_keys(events, list(EVENT_KEY), distinct_of="received_at")


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze without exact repeats; return each distinct row with its copy count."""
    store = new_store(spark, "bronze")
    events = shop_events(spark, folder).select(*BRONZE_COLUMNS)
    with small_tasks(spark, events.count()):
        return store.overwrite(exact_duplicates(events), "events_bronze_distinct", replace_schema=True)


def events_per_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per source export file: rows, users, event-time range, rows from other months."""
    ev = shop_events(spark, folder)
    other = utc_month("event_time") != utc_month("received_at")
    return ev.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.count_if(other).alias("other_month_rows"))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event day: rows, rows received over an hour late, and the largest delay."""
    ev = shop_events(spark, folder).select("event_time", "received_at")
    delay = whole_seconds_between("event_time", "received_at")
    late = (F.unix_micros("received_at") - F.unix_micros("event_time")) > F.lit(3_600_000_000)
    return ev.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per committed load into bronze: each export file (loaded by the restartable
    loader, one file first and then four times as many in each step) and each delivery
    batch, with rows loaded, lines quarantined and the commit time from the load logs."""
    store = new_store(spark, "loads")
    load_exports(store, event_lines(spark, folder), files_per_step=1, growth=4)
    seed_bronze(store, shop_events(spark, folder))
    append_batches(store, event_batches(spark, folder))
    file_rows = store.read(CSV_BRONZE).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_loaded"))
    file_bad = store.read(QUARANTINE).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_quarantined"))
    files = store.committed(FILE_LOG).select(F.col("item").alias("file_name"), "committed_at") \
        .join(file_rows, "file_name", "left").join(file_bad, "file_name", "left").select(
            F.lit("export_file").alias("load_kind"), F.col("file_name").alias("load_id"),
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce("lines_quarantined", F.lit(0)).cast("bigint").alias("lines_quarantined"),
            "committed_at")
    batch_rows = store.read(BRONZE).where(F.col("batch_id").isNotNull()).groupBy(
        F.col("batch_id").cast("string").alias("load_id")).agg(
        F.count(F.lit(1)).alias("rows_loaded"))
    batches = store.committed(BATCH_LOG).groupBy(F.col("item").alias("load_id")).agg(
        F.max("committed_at").alias("committed_at")) \
        .join(batch_rows, "load_id", "left").select(
            F.lit("batch").alias("load_kind"), "load_id",
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.lit(0).cast("bigint").alias("lines_quarantined"), "committed_at")
    return files.unionByName(batches)
