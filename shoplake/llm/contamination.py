"""Benchmark passages in training documents, found through suffix arrays.

Every task builds suffix arrays over the words of its documents, a few megabytes of text
at a time, and looks up each passage of the benchmark in them by binary search. The
neighbouring matches of one item are joined to the longest verbatim matches.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.arrays import LETTERS_DIGITS, Words, flat_text, kept, with_columns
from shoplake.llm.links import join_with_few
from shoplake.session import materialize

_BITS = 21
_TOP = (1 << _BITS) - 1


def _prefix_keys(ids: np.ndarray, fill: int = 0) -> np.ndarray:
    """The first three word numbers of each row in one sortable number."""
    out = np.zeros(len(ids), np.int64)
    for column in range(3):
        word = ids[:, column] if column < ids.shape[1] else 0
        out = out << _BITS | np.where(word == 0, fill, word)
    return out


def _as_text(ids: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * ids.shape[1]}")[:, 0]


class Passages:
    """All passages of ``width`` words in a part of the benchmark; a shorter item is one."""

    def __init__(self, items: list[tuple[list[str], str]], width: int):
        """``items`` holds each distinct text once, with the ids of all items that have it."""
        self.names, texts = [names for names, _ in items], [text for _, text in items]
        words = Words(*flat_text(pa.array(texts, pa.string())), LETTERS_DIGITS)
        hashes = words.hashes(fold_case=True)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        if len(self.vocabulary) >= _TOP:
            raise ValueError("too many distinct words in one part of the benchmark")
        self.maybe = np.zeros(1 << 20, np.bool_)
        self.maybe[hashes & np.uint64((1 << 20) - 1)] = True
        rows, owner, at = [], [], []
        for item, (a, b) in enumerate(zip(words.first, words.first[1:])):
            for start in range(a, max(b - width, a) + 1 if b > a else a):
                row = numbers[start:min(start + width, b)] + 1
                rows.append(np.pad(row, (0, width - len(row))))
                owner.append(item)
                at.append(start - a)
        self.rows = np.array(rows, np.int64).reshape(-1, width)
        self.owner, self.at = np.array(owner, np.int64), np.array(at, np.int64)
        self.lengths = (self.rows > 0).sum(1)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the benchmark's vocabulary, 0 for all others."""
        out = np.zeros(len(hashes), np.int64)
        known = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
        if len(known):
            found = np.searchsorted(self.vocabulary, hashes[known])
            found[found == len(self.vocabulary)] = 0
            same = self.vocabulary[found] == hashes[known]
            out[known[same]] = found[same] + 1
        return out

    def search(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (passage, position) at which a passage occurs in the words ``ids``.

        ``ends`` holds for each word where its text ends.
        """
        width = self.rows.shape[1]
        padded = np.concatenate((ids, np.zeros(width, np.int64)))
        places = np.flatnonzero(ids)
        near = np.stack([np.where(places + i < ends[places], padded[places + i], 0)
                         for i in range(3)], axis=1)
        keys = _prefix_keys(near)
        order = np.argsort(keys)
        keys, places = keys[order], places[order]
        # Suffixes that share a beginning with some passage, sorted to full depth.
        low = np.searchsorted(keys, np.unique(_prefix_keys(self.rows)))
        high = np.searchsorted(keys, np.unique(_prefix_keys(self.rows, _TOP)), side="right")
        steps = np.bincount(low, minlength=len(keys) + 1) - np.bincount(high, minlength=len(keys) + 1)
        places = places[np.cumsum(steps[:-1]) > 0]
        if not len(places):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        deep = np.stack([np.where(places + i < ends[places], padded[places + i], 0)
                         for i in range(width)], axis=1)
        suffixes = _as_text(deep)
        order = np.argsort(suffixes, kind="stable")
        suffixes, places = suffixes[order], places[order]
        low = np.searchsorted(suffixes, _as_text(self.rows))
        high = np.searchsorted(suffixes, _as_text(np.where(self.rows == 0, 0xFFFFFFFF, self.rows)),
                               side="right")
        counts = high - low
        passage = np.repeat(np.arange(len(counts)), counts)
        rank = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
        return passage, places[low[passage] + rank]


def _overlaps(column, passages: Passages) -> list:
    """Words, hit runs, item names and longest match of each text of an Arrow column."""
    words = Words(*flat_text(column), LETTERS_DIGITS)
    first, n = words.first, len(column)
    counts = np.diff(first)
    runs, names, longest = [[] for _ in range(n)], [[] for _ in range(n)], np.zeros(n, np.int64)
    if len(words) and len(passages.rows):
        ends = np.repeat(first[1:], counts)
        passage, place = passages.search(passages.numbers(words.hashes(True)), ends)
        if len(place):
            length = passages.lengths[passage]
            steps = np.bincount(place, minlength=len(words) + 1)
            steps -= np.bincount(place + length, minlength=len(words) + 1)
            hit = np.append(np.cumsum(steps[:-1]) > 0, False)
            begins, stops = hit[:-1].copy(), hit[:-1] & ~hit[1:]
            begins[1:] &= ~hit[:-2]
            bounds = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(words))]
            begins[bounds], stops[bounds - 1] = hit[bounds], hit[bounds - 1]
            begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
            for doc, a, b in zip(np.searchsorted(first, begins, side="right") - 1, begins, stops):
                runs[doc].append({"first": int(a - first[doc]), "last": int(b - first[doc])})
            doc, owner = np.searchsorted(first, place, side="right") - 1, passages.owner[passage]
            for d, item in np.unique(np.stack((doc, owner), 1), axis=0):
                names[d].extend(passages.names[item])
            # Matches that go on from word to word of the same item are one long match.
            shift = place - passages.at[passage]
            order = np.lexsort((place, shift, owner))
            new = np.ones(len(order), np.bool_)
            same = ((owner[order][1:] == owner[order][:-1]) & (shift[order][1:] == shift[order][:-1])
                    & (place[order][1:] == place[order][:-1] + 1))
            new[1:] = ~same
            group = np.flatnonzero(new)
            lasts = np.append(group[1:], len(order)) - 1
            sizes = place[order][lasts] + length[order][lasts] - place[order][group]
            np.maximum.at(longest, doc[order][group], sizes)
    span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    return [pa.array(counts), pa.array(runs, span), pa.array(names, pa.list_(pa.string())),
            pa.array(longest)]


def _index(broadcast) -> Passages:
    """The passages of a broadcast part of the benchmark."""
    items, width, key = broadcast.value
    return kept(("passages", key), lambda: Passages(items, width))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, width: int = 10, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  part_bytes: int = 16 << 20) -> DataFrame:
    """What each document shares with the benchmark.

    Words are runs of letters and digits, compared without regard to the case of A-Z. A
    passage is ``width`` consecutive words of an item, or a shorter item as a whole.
    Returns one row per document: ``doc_id``, ``n_words``, ``runs`` (hit words as
    ``first`` to before ``last``), ``items`` (distinct ids, as strings, of items with an
    occurring passage) and ``longest_match`` in words. Null texts have no words, items
    without words match nothing, and items without an id hit words but are not listed.

    Documents that share an id keep a row each.

    The benchmark's distinct texts go to the tasks in parts of about ``part_bytes``. With more
    than one part, every part has its own pass over the documents, whose rows are numbered
    and stored before.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.length(item_text) > 0).groupBy(F.col(item_text).alias("body")).agg(
        F.collect_list(F.col(item_id).cast("string")).alias("names"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    if parts > 1:
        narrow = materialize(narrow.withColumn("row", F.monotonically_increasing_id()))
    passes = []
    for number in range(parts):
        part = items.where(F.pmod(F.xxhash64("body"), F.lit(parts)) == number) if parts > 1 else items
        rows = [(row["names"], row.body) for row in part.collect()]
        passages = spark.sparkContext.broadcast((rows, width, uuid.uuid4().hex))
        added = {"n_words": T.LongType(),
                 "runs": T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()),
                                                   T.StructField("last", T.IntegerType())])),
                 "items": T.ArrayType(T.StringType()), "longest_match": T.LongType()}
        passes.append(with_columns(narrow, "_text", added,
                                   lambda column, p=passages: _overlaps(column, _index(p))).drop("_text"))
    if parts == 1:
        return passes[0].withColumn("items", F.array_distinct("items"))
    every = passes[0]
    for one in passes[1:]:
        every = every.union(one)
    return every.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("runs")).alias("runs"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.max("longest_match").alias("longest_match")).drop("row")


def hit_words(runs) -> F.Column:
    """Number of words in any of the runs, which may overlap."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        F.array_sort(runs), start,
        lambda done, run: F.struct(
            F.greatest(done["until"], run["last"]).alias("until"),
            (done["total"] + F.greatest(run["last"] - F.greatest(done["until"], run["first"]), F.lit(0)))
            .alias("total")),
        lambda done: done["total"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                  **options) -> DataFrame:
    """The documents that share no passage with the benchmark, columns unchanged."""
    found = find_overlaps(docs, benchmark, doc_id=doc_id, **options)
    hit = materialize(found.where(F.size("runs") > 0).select(F.col("doc_id").alias(doc_id)))
    return join_with_few(docs, hit, doc_id, "left_anti").select(docs.columns)
