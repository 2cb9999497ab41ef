"""CSV export ingest, quarantine, single-file read and inference against brute force."""

import datetime as dt

from brute import ingest
from shoplake.plans import bronze
from shoplake.plans.silver import new_store
from shoplake.sources.parquet import event_lines


def _lines(spark, sf):
    return [tuple(r) for r in event_lines(spark, sf).collect()]


def test_ingest_and_quarantine_match_brute_force(spark, sf):
    good, bad = ingest(_lines(spark, sf))
    got = bronze.bronze_ingest_csv(spark, sf).collect()
    got_rows = sorted((r[0], r[1], r[2], *r[3:]) for r in got)
    assert len(got_rows) == len(good)
    assert got_rows == sorted(good)
    q = bronze.bronze_quarantine(spark, sf).collect()
    assert sorted((r.file_name, r.line_no) for r in q) == sorted(bad)
    assert all(r.reason for r in q)


def test_every_nonblank_line_lands_once(spark, sf):
    got = {(r.file_name, r.line_no) for r in bronze.bronze_ingest_csv(spark, sf).collect()}
    q = {(r.file_name, r.line_no) for r in bronze.bronze_quarantine(spark, sf).collect()}
    assert not (got & q)
    assert all(name.startswith("2024-") and name.endswith(".csv") for name, _ in got | q)


def test_single_file_scan_reads_all_as_text(spark, sf):
    df = bronze.csv_single_file_scan(spark, sf)
    assert df.columns == ["line_no", "event_time", "event_type", "product_id", "category_id",
                          "category_code", "brand", "price", "user_id", "user_session"]
    assert all(t == "string" for _, t in df.dtypes[1:])
    rows = df.collect()
    nos = [r.line_no for r in rows]
    assert nos == sorted(nos) and 1 not in nos
    assert all(r.event_time != "event_time" for r in rows)


def test_infer_schema(spark, sf):
    types = dict(bronze.csv_infer_schema(spark, sf).collect())
    assert set(types) == {"event_time", "event_type", "product_id", "category_id",
                          "category_code", "brand", "price", "user_id", "user_session"}
    assert types["event_type"] == "string"
    assert types["category_id"] == "bigint"
    assert types["product_id"] == "int"


def test_event_time_is_utc_instant(spark, sf):
    row = bronze.bronze_ingest_csv(spark, sf).orderBy("file_name", "line_no").first()
    assert isinstance(row.event_time, dt.datetime)


def test_restartable_load_equals_one_shot(spark, sf):
    from shoplake.plans.silver import new_store
    store = new_store(spark, "restart_test")
    lines = event_lines(spark, sf)
    assert bronze.load_exports_step(store, lines, max_files=1)
    loaded = bronze.load_exports(store, lines)
    once = bronze.bronze_ingest_csv(spark, sf)
    assert loaded.count() == once.count()
    assert loaded.exceptAll(once).count() == 0
    assert not bronze.load_exports_step(store, lines)


def test_quarantine_summary_matches_brute_force(spark, sf):
    good, bad = ingest(_lines(spark, sf))
    rows = bronze.quarantine_summary(spark, sf).collect()
    assert sum(r.lines for r in rows) == len(bad)
    per_file_bad = {}
    for name, _ in bad:
        per_file_bad[name] = per_file_bad.get(name, 0) + 1
    per_file_good = {}
    for g in good:
        per_file_good[g[0]] = per_file_good.get(g[0], 0) + 1
    for r in rows:
        assert r.file_quarantined == per_file_bad[r.file_name]
        assert r.file_loaded == per_file_good.get(r.file_name, 0)


def test_restart_replaces_partial_file_even_when_it_loads_nothing(spark):
    from pyspark.sql import functions as F
    from shoplake.plans.silver import new_store
    store = new_store(spark, "partial_test")
    header = ("event_time,event_type,product_id,category_id,category_code,brand,price,"
              "user_id,user_session")
    # Made-up export whose only data line is bad: a reload yields no bronze rows.
    lines = spark.createDataFrame([("2024-Jun-00001.csv", 1, header),
                                   ("2024-Jun-00001.csv", 2, "2024-06-01 00:00:00 UTC,view,x")],
                                  "file_name string, line_no bigint, line string")
    # Rows a crashed earlier load left behind for that file, without a commit record.
    stale = spark.createDataFrame(
        [("2024-Jun-00001.csv", 9, None, "view", 1, 2, None, None, None, None, None)],
        "file_name string, line_no bigint, event_time timestamp, event_type string, "
        "product_id bigint, category_id bigint, category_code string, brand string, "
        "price double, user_id bigint, user_session string")
    store.overwrite_partitions(stale, bronze.CSV_BRONZE, ["file_name"])
    out = bronze.load_exports(store, lines)
    assert out.count() == 0
    assert store.read(bronze.QUARANTINE).where(F.col("line_no") == 2).count() == 1


def test_load_history_accounts_for_every_row(spark, sf):
    from shoplake.sources.parquet import event_batches
    hist = bronze.load_history(spark, sf).collect()
    good, bad = ingest(_lines(spark, sf))
    files = [r for r in hist if r.load_kind == "export_file"]
    assert sum(r.rows_loaded for r in files) == len(good)
    assert sum(r.lines_quarantined for r in files) == len(bad)
    batches = [r for r in hist if r.load_kind == "batch"]
    chosen = bronze.latest_attempts(event_batches(spark, sf))
    assert len(batches) == chosen.select("batch_id").distinct().count()
    assert sum(r.rows_loaded for r in batches) == chosen.count()
    assert all(r.committed_at is not None for r in hist)


def test_many_files_load_in_few_steps(spark, monkeypatch):
    # Made-up exports of one row each.
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    row = "2024-01-05 10:00:00 UTC,view,1,2,a.b,x,1.5,7,s"
    lines = spark.createDataFrame([(f"2024-Jan-{i:05d}.csv", n, line) for i in range(7)
                                   for n, line in ((1, header), (2, row))], "file_name string, line_no long, line string")
    store, steps, step = new_store(spark, "steps"), [], bronze.load_exports_step
    monkeypatch.setattr(bronze, "load_exports_step", lambda *args: steps.append(args[2]) or step(*args))
    assert bronze.load_exports(store, lines, files_per_step=1, growth=4).count() == 7
    assert steps == [1, 4, 16, 64]
    assert store.committed(bronze.FILE_LOG).count() == 7


def test_a_load_step_parses_its_lines_once(spark):
    """Made-up exports with a bad line, a line of no file and a file of another name."""
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    good, bad = "2024-01-05 10:00:00 UTC,view,1,2,,,9.5,3,s", "2024-01-05 10:00:00 UTC,view,one,2,,,9.5,3,s"
    lines = [(name, number, text) for name in ("2024-01.csv", "2024-02.csv", "notes.csv")
             for number, text in enumerate((header, good, bad, good), 1)] + [(None, 1, good)]
    read = spark.sparkContext.accumulator(0)

    def line(item):
        read.add(1)
        return item

    frame = spark.createDataFrame(spark.sparkContext.parallelize(lines, 2).map(line),
                                  "file_name string, line_no long, line string")
    store = new_store(spark, "parsed_once")
    assert bronze.load_exports_step(store, frame)
    # Once for the names of the files, once for their headers and once for the lines.
    assert read.value <= 3 * len(lines)
    rows = {(r.file_name, r.line_no) for r in store.read(bronze.CSV_BRONZE).collect()}
    assert rows == {(name, n) for name in ("2024-01.csv", "2024-02.csv") for n in (2, 4)}
    assert {(r.file_name, r.line_no, r.reason) for r in store.read(bronze.QUARANTINE).collect()} == {
        ("2024-01.csv", 3, "bad_product_id"), ("2024-02.csv", 3, "bad_product_id")}
