"""Draw the documents whose word pairs look most like those of a target text collection.

Separators become single spaces, so an overlapping regular-expression scan of the text
finds the n-grams as stretches of it. Their checksums pick buckets; how much more often a
bucket occurs in the target than in the corpus weighs the documents, and Gumbel noise on
the weights turns the best scores into a random draw without replacement.
"""

from __future__ import annotations

import math
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.arrays import LETTERS_DIGITS, with_columns
from shoplake.llm.terms import folding_table
from shoplake.session import materialize, ship_code

_FOLDED = folding_table(LETTERS_DIGITS)


def ngram_pattern(longest: int) -> regex.Pattern:
    """Matches the n-gram of up to ``longest`` words at each word of a spaced text.

    Its groups are the shorter n-grams that begin there, by falling length.
    """
    body = rb"[^ ]++"
    for _ in range(longest - 1):
        body = rb"(" + body + rb")(?: [^ ]++)?+"
    return regex.compile(rb"(?<= )" + body + rb"(?= )")


def ngram_buckets(text: bytes, pattern: regex.Pattern, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its n-grams."""
    longest = pattern.groups + 1
    spaced = b" %s " % b" ".join(text.translate(_FOLDED).split())
    found = (m.group(*range(longest)) for m in pattern.finditer(spaced, overlapped=True))
    spans = chain.from_iterable(found) if longest > 1 else found
    sums = np.fromiter(map(crc32, spans), np.uint32).reshape(-1, longest)
    words = len(sums)
    # The last words have fewer words after them than the longest n-gram needs.
    whole = np.arange(words)[:, None] + np.arange(longest, 0, -1) <= words
    return words, sums[whole] % np.uint32(buckets)


def _featured(docs: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """Replace the text by ``n_words`` and ``buckets``, four bytes for each n-gram."""

    def compute(column):
        pattern = ngram_pattern(longest)
        found = [ngram_buckets(value.as_buffer().to_pybytes() if value.is_valid else b"", pattern, buckets)
                 for value in column.cast(pa.binary())]
        return [pa.array([n for n, _ in found], pa.int64()),
                pa.array([b.astype("<u4").tobytes() for _, b in found], pa.binary())]

    return with_columns(docs, text, {"n_words": T.LongType(), "buckets": T.BinaryType()}, compute).drop(text)


def _counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams each bucket has. Tasks count on their own; a row per bucket comes here."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = featured.select("buckets").mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, floored."""
    buckets, every, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (every + buckets) / ((s + 1.0) * (wanted + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighted(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace the buckets by ``n_features`` and ``weight``, the floored mean of their gains."""

    def compute(column):
        held = [np.frombuffer(value.as_buffer(), "<u4") for value in column]
        return [pa.array([len(b) for b in held], pa.int64()),
                pa.array([int(gains[b].sum()) // max(1, len(b)) for b in held], pa.int64())]

    added = {"n_features": T.LongType(), "weight": T.LongType()}
    return with_columns(featured, "buckets", added, compute).drop("buckets")


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank`` from 1 by falling ``score``, then rising ``doc_id``.

    Only rows of one score are sorted together. Scores are whole thousandths of logarithms,
    so there are at most some hundred thousand different ones, however many rows there are,
    and the noise in them keeps equal texts apart.
    """
    counts = rows.groupBy("score").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    return (rows.withColumn("place", place).join(counts.select("score", higher.alias("higher")), "score")
            .withColumn("rank", F.col("higher") + F.col("place")).drop("higher", "place"))


def resample_like(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                  longest: int = 2, buckets: int = 10_000, seed: int = 7, doc_id: str = "doc_id",
                  text: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``least_words`` words, without
    replacement and with a chance that grows with their likeness to ``target``.

    Words are runs of letters and digits, with A-Z lower-cased; features are all runs of 1
    to ``longest`` words. Returns one row per document: ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank``, which is null for documents that aren't drawn. Null
    and empty texts have no features, weight 0 and are never drawn. Rows that share an id
    share the noise and are drawn each on their own. Without target texts all that counts
    is how rare a document's features are. An empty table gives no rows.
    """
    ship_code(docs.sparkSession)
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    featured = materialize(_featured(narrow, "text", longest, buckets))
    wanted = _featured(target.select(F.col(target_text).alias("text")), "text", longest, buckets)
    gains = bucket_gains(_counts(featured, buckets), _counts(wanted, buckets))

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = materialize(_weighted(featured, gains).withColumn("score", F.col("weight") + noise))

    long_enough = scored.where(F.col("n_words") >= least_words)
    most = long_enough.count() * percent // 100
    ranked = _ranked(long_enough).withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")
