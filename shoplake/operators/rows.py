"""Row selection: ordered dedup on a key and bounded batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (ascending, NULLs first).

    Implemented as a ``min`` over a struct whose leading fields are the order columns,
    which Spark aggregates partially before the shuffle on the key. A key holding a
    large share of all rows is therefore reduced on the map side to one candidate per
    task rather than sorted whole in one task, as a row_number window would do.
    Rows tied on every order column are interchangeable; the tie goes to the smallest
    remaining values.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    payload = [F.col(c) for c in rest]
    best = F.min(F.struct(*ordered, *payload)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    cols: list[Column] = []
    for c in df.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in order_by:
            cols.append(F.col(f"_best._o{list(order_by).index(c)}").alias(c))
        else:
            cols.append(F.col(f"_best.{c}").alias(c))
    return out.select(*cols)


def take_batch(df: DataFrame, n: int, order_by: Sequence[str],
               position: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (ascending, NULLs first), numbered 1..n.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (each task keeps its best n,
    one small merge), so the whole input is never sorted. The numbering window then
    runs on at most n rows.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(position),
                      *[F.col(c) for c in df.columns])
