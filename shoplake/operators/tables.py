"""Catalog tables on Parquet: one-step publishing, schema-checked append, compaction.

Tables live in a Spark catalog database whose LOCATION is a shared folder, so every
executor and a restarted job see the same files. The name that readers use is a view over
one stored version of the table.

* :meth:`TableStore.overwrite` writes a new version first and then points the view to it,
  which is a single catalog change: readers see all old rows or all new ones, whenever a
  job stops, and a query may overwrite the very table it reads.
* :meth:`TableStore.append` accepts a batch only when its columns match the table by
  name and each type equals, or widens without loss to, the table's type.
* :meth:`TableStore.overwrite_partitions` replaces only the partitions present in the
  new rows (dynamic partition overwrite), leaving other partitions' files untouched.
* :meth:`TableStore.compact` packs small files into files of a target size and does
  nothing where there are at most ``ceil(bytes / target) + 1`` of them already.

A store drops the versions that it has written and replaced, except the last of them, which
queries may still read. Versions and fragments from earlier runs stay until their owner
removes them; :meth:`TableStore.versions` lists the versions.

Known limits: there must be one writer per table. Replacing several partitions is not one
step: a reader may see some of them new and others old.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import materialize

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024

# Lossless widenings accepted on append: (batch type, table type).
_WIDENINGS = {
    (T.ByteType, T.ShortType), (T.ByteType, T.IntegerType), (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType), (T.ShortType, T.LongType),
    (T.IntegerType, T.LongType),
    (T.FloatType, T.DoubleType),
    (T.ByteType, T.DoubleType), (T.ShortType, T.DoubleType), (T.IntegerType, T.DoubleType),
    (T.DateType, T.TimestampType),
}


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows grouped by the partition columns before a partitioned write.

    Without it every task writes one file into every partition it holds (tasks x
    partitions small files). The rebalance hint shuffles by the partition columns and
    lets adaptive execution merge small groups and split oversized ones, so each
    partition gets a few files of sensible size. Without columns, rows are dealt evenly,
    which suits rows that all belong to one partition.
    """
    return df.hint("rebalance", *partition_by)


class SchemaMismatch(ValueError):
    """A batch does not fit the table it is written to."""


def check_compatible(batch: T.StructType, table: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``batch`` fits ``table`` by name and type."""
    have = {f.name: f.dataType for f in batch.fields}
    want = {f.name: f.dataType for f in table.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    if missing or extra:
        raise SchemaMismatch(f"columns differ: missing {missing}, unexpected {extra}")
    for name, target in want.items():
        source = have[name]
        if source == target or isinstance(source, T.NullType):
            continue
        if (type(source), type(target)) in _WIDENINGS:
            continue
        raise SchemaMismatch(f"column {name}: {source.simpleString()} does not fit "
                             f"{target.simpleString()}")


def _literal(text: str | None) -> str:
    """A string, or NULL, as a SQL literal."""
    return "NULL" if text is None else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Tables of one catalog database stored under a shared folder."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._replaced: dict[str, list[str]] = {}
        self._written: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    # -- names -------------------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _refreshed(self, name: str) -> DataFrame:
        """The table with its files listed anew: a micro-batch writes them in a session of its own."""
        self.spark.catalog.refreshTable(self.stored(name))
        return self.read(name)

    def stored(self, name: str) -> str:
        """The version that holds the current rows of ``name``, with its database."""
        text = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where(
            F.col("col_name") == "View Text").first()["data_type"]
        return self.qualified(re.search(r"`([^`]+)`$", text)[1])

    def versions(self, name: str) -> list[str]:
        """Names of all stored versions of ``name``, current or not."""
        tables = self.spark.catalog.listTables(self.database, f"{name}__v*")
        return sorted(table.name for table in tables)

    def partition_columns(self, name: str) -> list[str]:
        cols = self.spark.catalog.listColumns(self.stored(name))
        return [c.name for c in cols if c.isPartition]

    # -- writes ------------------------------------------------------------------------
    def _drop(self, version: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(version)}")

    def _publish(self, name: str, version: str) -> None:
        """Point ``name`` to a complete version: one change of one catalog entry."""
        verb = "ALTER" if self.exists(name) else "CREATE"
        self.spark.sql(f"{verb} VIEW {self.qualified(name)} AS SELECT * FROM {self.qualified(version)}")

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                  replace_schema: bool = False, cluster_by: Sequence[str] | None = None) -> DataFrame:
        """Replace table ``name`` with the rows of ``df``; create it if needed.

        Rows are grouped by ``cluster_by`` before a partitioned write, by default the
        partition columns; see :func:`clustered`.

        The rows are written as a new version, which readers get only when it is complete.
        A failure at any step leaves the old rows, or already the new ones, under the name.
        """
        old = None
        if self.exists(name):
            old = self.stored(name).split("`")[-2]
            if not replace_schema:
                check_compatible(df.schema, self.read(name).schema)
                df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.read(name).schema])
        version = f"{name}__v{uuid.uuid4().hex[:12]}"
        if partition_by:
            df = clustered(df, partition_by if cluster_by is None else cluster_by)
        try:
            writer = df.write.format("parquet").mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.saveAsTable(self.qualified(version))
        except Exception:
            self._drop(version)
            raise
        self._publish(name, version)
        self._written.add(version)
        replaced = self._replaced.setdefault(name, [])
        if old in self._written:
            replaced.append(old)
        while len(replaced) > 1:
            self._drop(replaced.pop(0))
        return self.read(name)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Add the rows of ``df`` to table ``name`` (no dedup); create it if needed.

        Columns are matched by name; a batch with missing, extra or narrowing columns
        raises :class:`SchemaMismatch` and leaves the table unchanged.
        """
        if not self.exists(name):
            return self.overwrite(df, name, partition_by=partition_by)
        target = self.read(name).schema
        check_compatible(df.schema, target)
        aligned = df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
        aligned.write.insertInto(self.stored(name), overwrite=False)
        return self._refreshed(name)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str],
                             cluster_by: Sequence[str] | None = None) -> DataFrame:
        """Replace only the partitions of ``name`` that occur in ``df``.

        Creates the table partitioned by ``partition_by`` when it does not exist.
        Partitions that ``df`` does not touch keep their files. ``cluster_by`` is as in
        :meth:`overwrite`.
        """
        if not self.exists(name):
            return self.overwrite(df, name, partition_by=partition_by, cluster_by=cluster_by)
        target = self.read(name).schema
        check_compatible(df.schema, target)
        aligned = clustered(df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields]),
                            partition_by if cluster_by is None else cluster_by)
        # The mode is read from the session that owns the rows (a streaming micro-batch
        # carries its own session), and set only for this write.
        owner = aligned.sparkSession
        previous = owner.conf.get("spark.sql.sources.partitionOverwriteMode")
        owner.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            aligned.write.insertInto(self.stored(name), overwrite=True)
        finally:
            owner.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        return self._refreshed(name)

    def drop_partitions(self, name: str, column: str, values) -> None:
        """Drop the partitions ``column = value`` of table ``name`` (those that exist)."""
        if not self.exists(name) or not values:
            return
        specs = ", ".join(f"PARTITION ({column} = {_literal(str(value))})" for value in values)
        self.spark.sql(f"ALTER TABLE {self.stored(name)} DROP IF EXISTS {specs}")

    # -- layout ------------------------------------------------------------------------
    def files(self, name: str) -> DataFrame:
        """One row per data file with rows: the partition, ``path``, ``length`` in bytes, ``n_rows``.

        The scan reads no column, so the row counts come from the files' footers.
        """
        stored = self.spark.table(self.stored(name))
        return stored.groupBy(*self.partition_columns(name), F.col("_metadata.file_path").alias("path"),
                              F.col("_metadata.file_size").alias("length")).agg(F.count("*").alias("n_rows"))

    def file_stats(self, name: str) -> tuple[int, int]:
        """(number of data files, total bytes) of the table."""
        row = self.files(name).agg(F.count(F.lit(1)).alias("n"),
                                   F.coalesce(F.sum("length"), F.lit(0)).alias("b")).first()
        return int(row["n"]), int(row["b"])

    def partition_sizes(self, name: str) -> DataFrame:
        """Rows, files and bytes of each partition; one row for a table without partitions."""
        return self.files(name).groupBy(*self.partition_columns(name)).agg(
            F.sum("n_rows").alias("n_rows"), F.count("*").alias("files"), F.sum("length").alias("bytes"))

    def compact(self, name: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> bool:
        """Pack the files of ``name`` until no partition has more than ``ceil(bytes / target) + 1``.

        Rows are unchanged (the same multiset, duplicates and NULLs included). Partitions
        that keep the bound are not touched; False if that holds for all. Packed files
        compress better than fragments, so crowded partitions are looked for again until
        there are none; each pass leaves them fewer files.
        """
        rewritten = False
        while self._pack_files(name, max(1, target_bytes)):
            rewritten = True
        return rewritten

    def _pack_files(self, name: str, target_bytes: int) -> bool:
        """Rewrite the crowded partitions with each run of neighbouring files in one file."""
        parts = self.partition_columns(name)
        files = materialize(self.files(name))
        sizes = files.groupBy(*parts).agg(F.count("*").alias("n"), F.sum("length").alias("b"))
        crowded = sizes.where(F.col("n") > F.ceil(F.col("b") / target_bytes) + 1).select(*parts, "n").collect()
        if not crowded:
            return False
        chosen = reduce(Column.__or__, [reduce(
            Column.__and__, [F.col(p).eqNullSafe(F.lit(row[p])) for p in parts], F.lit(True)) for row in crowded])
        in_order = Window.partitionBy(*(parts or [F.lit(0)])).orderBy("path")
        before = F.sum("length").over(in_order) - F.col("length")
        bins = files.where(chosen).select(*parts, "path", F.floor(before / target_bytes).alias("bin"))
        every = Window.orderBy(*parts, "bin")
        bins = materialize(bins.select("path", (F.dense_rank().over(every) - 1).alias("bin")))
        n_bins = bins.agg(F.max("bin")).first()[0] + 1
        stored = self.spark.table(self.stored(name))
        packed = stored.where(chosen).select("*", F.col("_metadata.file_path").alias("path"))
        # One short row per file: the table's own rows need no shuffle to find their bin.
        packed = packed.join(F.broadcast(bins), "path")
        packed = packed.repartitionById(n_bins, F.col("bin").cast("int")).select(*stored.columns)
        if parts:
            self._replace_partitions(packed, name, parts)
        else:
            self.overwrite(packed, name)
        return True

    def _replace_partitions(self, rows: DataFrame, name: str, parts: list[str]) -> None:
        """Write whole partitions to a folder of their own, then point the table to each of them.

        A partition changes by one catalog entry. Its old files stay where they are.
        """
        stored = self.stored(name)
        location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {stored}").where(
            F.col("col_name") == "Location").first()["data_type"]
        folder = f"{location}/_packed_{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*parts).parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder).select(
            *[F.col(p).cast("string") for p in parts], F.col("_metadata.file_path").alias("path")).distinct()
        places = {tuple(row)[:-1]: unquote(row["path"]).rsplit("/", 1)[0] for row in written.collect()}
        for values, place in places.items():
            spec = ", ".join(f"`{p}` = {_literal(v)}" for p, v in zip(parts, values))
            self.spark.sql(f"ALTER TABLE {stored} PARTITION ({spec}) SET LOCATION {_literal(place)}")
        self.spark.catalog.refreshTable(stored)

    # -- commit logs -------------------------------------------------------------------
    def committed(self, log: str) -> DataFrame:
        """Items recorded in commit log ``log`` (column ``item``); empty when absent."""
        if not self.exists(log):
            return self.spark.createDataFrame([], "item string, committed_at timestamp")
        return self.read(log)

    def record(self, log: str, items: DataFrame) -> None:
        """Append items (column ``item``) to commit log ``log`` with the commit time."""
        rows = items.select(F.col("item").cast("string").alias("item"),
                            F.current_timestamp().alias("committed_at"))
        self.append(rows, log)
