"""Text normalisation: brand keys and category path levels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from shoplake.session import ship_code


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (Spark has no built-in for it)."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def _squeeze(c: Column) -> Column:
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"\s+", " ")


def brand_key_map(brands: DataFrame, raw_col: str = "brand") -> DataFrame:
    """Map from each distinct raw brand spelling to its brand key.

    brand_key is the value in NFC, trimmed, lower-cased, with inner white-space runs
    made one space; NULL when that leaves nothing. The Python step runs only on the
    distinct raw values (a set that grows far slower than the events), after a
    partially aggregated distinct, so the event rows never pass through Python.
    Returns columns ``raw_brand`` and ``brand_key``.
    """
    ship_code(brands.sparkSession)
    distinct = brands.select(F.col(raw_col).alias("raw_brand")).where(
        F.col("raw_brand").isNotNull()).distinct()
    keyed = distinct.withColumn("brand_key", _squeeze(nfc(F.col("raw_brand"))))
    return keyed.select("raw_brand", F.when(F.col("brand_key") != "", F.col("brand_key"))
                        .alias("brand_key"))


def category_level(code: Column | str, depth: int) -> Column:
    """Category path up to its ``depth``-th dot (the whole code if it is shorter).

    ``category_level(code, 1)`` is the top level; NULL codes give NULL.
    """
    c = F.col(code) if isinstance(code, str) else code
    return F.substring_index(c, ".", depth)
