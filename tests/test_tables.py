"""Table upkeep: staged overwrite, schema-checked append, partitions, compaction."""

import pytest

from shoplake.operators.tables import SchemaMismatch
from shoplake.plans.silver import new_store


@pytest.fixture()
def store(spark):
    return new_store(spark, "tables_test")


def _base(spark, n=1000):
    return spark.range(n).selectExpr("id AS k", "CAST(id AS DOUBLE) / 3 AS v").coalesce(1)


def test_append_batches_then_compact_twice(spark, store):
    store.overwrite(_base(spark), "t")
    batch = _base(spark, 500)
    for _ in range(3):
        store.append(batch, "t")
    assert store.read("t").count() == 2500
    assert store.file_stats("t")[0] == 4
    before = store.read("t").collect()
    assert store.compact("t")
    assert store.file_stats("t")[0] == 1
    assert not store.compact("t")
    after = store.read("t")
    assert sorted(before) == sorted(after.collect())


def test_compact_to_target_size(spark, store):
    store.overwrite(_base(spark).repartition(16), "t")
    n, total = store.file_stats("t")
    assert n == 16
    target = -(-total // 4)
    assert store.compact("t", target)
    assert store.file_stats("t")[0] <= 5
    assert store.read("t").count() == 1000


def test_append_matches_by_name_and_widens(spark, store):
    store.overwrite(_base(spark), "t")
    store.append(spark.createDataFrame([(1.5, 100_000)], "v double, k int"), "t")
    assert [tuple(r) for r in store.read("t").where("k = 100000").collect()] == [(100_000, 1.5)]


@pytest.mark.parametrize("ddl", ["k bigint, v double, extra int", "k bigint",
                                 "k bigint, v string", "k double, v double"])
def test_append_rejects_mismatch(spark, store, ddl):
    store.overwrite(_base(spark, 10), "t")
    row = tuple([None] * len(ddl.split(",")))
    with pytest.raises(SchemaMismatch):
        store.append(spark.createDataFrame([row], ddl), "t")
    assert store.read("t").count() == 10


def test_overwrite_reading_same_table(spark, store):
    store.overwrite(_base(spark, 10), "t")
    store.overwrite(store.read("t").where("k < 5"), "t")
    assert store.read("t").count() == 5


def test_failed_overwrite_keeps_old_rows(spark, store):
    store.overwrite(_base(spark, 10), "t")
    bad = spark.range(10).selectExpr("id AS k", "CAST(1 / (id - 5) AS DOUBLE) AS v")
    bad = bad.selectExpr("k", "CAST(assert_true(k < 5) AS DOUBLE) AS v")
    with pytest.raises(Exception):
        store.overwrite(bad, "t")
    assert store.read("t").count() == 10
    tables = sorted(t.name for t in spark.catalog.listTables(store.database))
    assert tables == ["t", *store.versions("t")] and len(tables) == 2


def test_overwrite_other_schema_needs_flag(spark, store):
    store.overwrite(_base(spark, 10), "t")
    other = spark.range(3).selectExpr("CAST(id AS STRING) AS s")
    with pytest.raises(SchemaMismatch):
        store.overwrite(other, "t")
    store.overwrite(other, "t", replace_schema=True)
    assert store.read("t").columns == ["s"]


def test_empty_overwrite_keeps_schema(spark, store):
    store.overwrite(_base(spark, 10), "t")
    store.overwrite(_base(spark, 10).where("k < 0"), "t")
    store.compact("t")
    assert store.read("t").count() == 0
    assert store.read("t").columns == ["k", "v"]


def test_overwrite_partitions_touches_only_given(spark, store):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    store.overwrite(df, "pt", partition_by=["p"])
    store.overwrite_partitions(spark.createDataFrame([(9, "a")], "v int, p string"), "pt", ["p"])
    assert sorted(tuple(r) for r in store.read("pt").collect()) == [(2, "b"), (9, "a")]


def test_compact_rewrites_only_fragmented_partitions(spark, store):
    rows = spark.range(600).selectExpr("id AS k", "CAST(id % 3 AS STRING) AS p")
    store.overwrite(rows.where("p = '0'").coalesce(1), "pt", partition_by=["p"])
    for part in ("1", "2"):
        store.append(rows.where(f"p = '{part}'").coalesce(1), "pt")
    for _ in range(4):
        store.append(rows.where("p = '2'").limit(10).coalesce(1), "pt")
    files_before = {r.path for r in store.files("pt").collect()}
    before = sorted(tuple(r) for r in store.read("pt").collect())
    assert store.compact("pt", target_bytes=1 << 30)
    files_after = {r.path for r in store.files("pt").collect()}
    untouched = {f for f in files_before if "/p=2/" not in f}
    assert untouched <= files_after
    assert sum("/p=2/" in f for f in files_after) < sum("/p=2/" in f for f in files_before)
    assert sorted(tuple(r) for r in store.read("pt").collect()) == before
    assert not store.compact("pt", target_bytes=1 << 30)


class Crash(Exception):
    """Stands for the end of the job's process in the tests below."""


def crashing(store, monkeypatch, step):
    """End the job at its catalog command number ``step // 2``, before or after it takes effect."""
    spark, commands = store.spark, []

    class Session:
        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, text, *args):
            changes = text.split()[0] in ("CREATE", "ALTER", "DROP")
            commands.extend([text] * changes)
            last = changes and len(commands) == step // 2 + 1
            if last and step % 2 == 0:
                raise Crash
            out = spark.sql(text, *args)
            if last:
                raise Crash
            return out

    monkeypatch.setattr(store, "spark", Session())


@pytest.mark.parametrize("step", range(5))
def test_a_crash_at_any_step_leaves_a_whole_table(spark, store, monkeypatch, step):
    for n in (10, 20, 30):
        store.overwrite(_base(spark, n), "t")
    crashing(store, monkeypatch, step)
    try:
        store.overwrite(_base(spark, 40), "t")
    except Crash:
        pass
    assert spark.table(store.qualified("t")).count() == (30 if step == 0 else 40)
    monkeypatch.undo()
    assert store.overwrite(_base(spark, 50), "t").count() == 50


@pytest.mark.parametrize("step", range(0, 7, 2))
def test_a_crash_while_packing_keeps_all_rows(spark, store, monkeypatch, step):
    rows = spark.range(90).selectExpr("id AS k", "IF(id % 3 = 0, NULL, CONCAT('a b%', id % 3, CHR(39), '/')) AS p")
    store.overwrite(rows.limit(0), "pt", partition_by=["p"])
    for _ in range(4):
        store.append(rows.coalesce(1), "pt")
    before = sorted(map(str, store.read("pt").collect()))
    crashing(store, monkeypatch, step)
    try:
        store.compact("pt")
    except Crash:
        pass
    assert sorted(map(str, spark.table(store.qualified("pt")).collect())) == before
    monkeypatch.undo()
    store.compact("pt")
    assert sorted(map(str, store.read("pt").collect())) == before
    assert {row.files for row in store.partition_sizes("pt").collect()} == {1}
    store.append(rows, "pt")
    store.overwrite_partitions(rows.where("p IS NULL"), "pt", ["p"])
    assert store.read("pt").where("p IS NULL").count() == 30
    assert store.read("pt").count() == 30 + 5 * 60


def test_readers_of_the_last_version_finish(spark, store):
    store.overwrite(_base(spark, 10), "t")
    reader = store.read("t")
    store.overwrite(_base(spark, 20), "t")
    assert reader.count() == 10
    store.overwrite(_base(spark, 30), "t")
    assert len(store.versions("t")) == 2


def test_a_new_store_leaves_versions_of_earlier_runs(spark, store):
    from shoplake.operators.tables import TableStore

    store.overwrite(_base(spark, 10), "t")
    later = TableStore(spark, store.database, store.location)
    for n in (20, 30, 40):
        later.overwrite(_base(spark, n), "t")
    assert len(later.versions("t")) == 3 and later.read("t").count() == 40


def test_compaction_report_measures_each_partition(spark, store):
    from shoplake.plans.bronze import compaction_report

    rows = spark.range(300).selectExpr("id AS k", "CAST(id % 3 AS INT) AS p")
    store.overwrite(rows.where("p = 0").coalesce(1), "pt", partition_by=["p"])
    for part in (1, 2, 2, 2, 2):
        store.append(rows.where(f"p = {part}").coalesce(1), "pt")
    measured = lambda: {row.p: tuple(row)[1:] for row in store.partition_sizes("pt").collect()}
    before = measured()
    report = {row.p: row for row in compaction_report(store, "pt").collect()}
    after = measured()
    for part in range(3):
        assert tuple(report[part])[1:] == (*before[part], *after[part][1:])
    assert [report[p].n_rows for p in range(3)] == [100, 100, 400]
    assert [(report[p].files_before, report[p].files_after) for p in range(3)] == [(1, 1), (1, 1), (4, 1)]
    again = compaction_report(store, "pt").collect()
    assert all(r.files_before == r.files_after and r.bytes_before == r.bytes_after for r in again)


def test_rows_added_by_another_session_are_read(spark, store):
    store.overwrite(spark.sql("SELECT 1 AS v, 'a' AS p"), "pt", partition_by=["p"])
    assert store.read("pt").count() == 1
    other = spark.newSession()
    store.append(other.sql("SELECT 2 AS v, 'a' AS p"), "pt")
    assert store.read("pt").count() == 2


def test_compaction_finds_bins_without_shuffling_the_table(spark, store, monkeypatch):
    for _ in range(4):
        store.append(spark.range(10).repartition(2), "t")
    plans = []
    monkeypatch.setattr(store, "overwrite", lambda rows, name: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()))
    assert store._pack_files("t", 1 << 30)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
