"""Shards that each match the corpus in their mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_rank(rows: DataFrame, group: list[str], slice_: str, order: list) -> DataFrame:
    """Add ``rank``, a row's 0-based place in its group, and ``n``, the group's size.

    ``slice_`` cuts a group's order into runs of neighbouring rows. Only the rows of one
    run are ever sorted together, so a group may hold any share of all rows.
    """
    sizes = rows.groupBy(*group, slice_).agg(F.count("*").alias("in_slice"))
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy(slice_).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.select(*group, slice_, F.sum("in_slice").over(whole).alias("n"),
                         (F.sum("in_slice").over(up_to) - F.col("in_slice")).alias("earlier"))
    place = F.row_number().over(Window.partitionBy(*group, slice_).orderBy(*order))
    return (rows.withColumn("place", place).join(sizes, [*group, slice_])
            .withColumn("rank", F.col("earlier") + F.col("place") - 1).drop("earlier", "place"))


def stratified_shards(docs: DataFrame, shards: int, seed: int = 0, doc_id: str = "doc_id",
                      source: str = "source", carry: list | None = None) -> DataFrame:
    """Deal documents into ``shards`` so that each holds every source in proportion.

    The rows of each source are shuffled by a seeded hash and placed at equal steps
    between 0 and 1; the sources are merged by these fractions and the result is cut into
    runs whose lengths differ by one row at most. Returns ``doc_id``, the ``carry``
    columns, ``shard`` and ``slot``, the place in the shard from 0. A null source is a
    source of its own. Repeated rows get slots of their own. An empty table gives no rows.
    """
    total = docs.count()
    # Runs and the list of runs both have about the square root of all rows.
    bits = max(1, (max(total, 1).bit_length() + 1) // 2)
    mixed = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = docs.select(
        F.col(doc_id), *(carry or []), mixed.alias("mixed"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("stratum"),
        F.shiftright(mixed, 64 - bits).alias("run"))
    ranked = _with_rank(rows, ["stratum"], "run", ["mixed", doc_id])
    fraction = (F.col("rank") + 0.5) / F.col("n")
    ranked = ranked.drop("run").withColumn("fraction", fraction).drop("n").select(
        "*", F.floor(F.col("fraction") * (1 << bits)).alias("run"), F.lit(0).alias("all"))
    placed = _with_rank(ranked.withColumnRenamed("rank", "in_source"), ["all"], "run",
                        ["fraction", "stratum", "in_source"])
    shard = F.expr(f"rank * {shards} div n")
    first = F.expr(f"(shard * n + {shards - 1}) div {shards}")
    names = [c for c in rows.columns if c not in ("mixed", "stratum", "run")]
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
            .select(*names, F.col("shard").cast("int").alias("shard"), "slot"))
