"""Remove long word sequences that an earlier document has already, by relative parsing.

Documents are factored against all earlier ones in the manner of relative Lempel-Ziv: the
longest run of words that goes on as in one place of a reference is one factor. The
references are indexed in blocks by their windows of words; the index is spread over the
cluster by hash, and every block is looked up in all of it at once. Windows that lie
across the end of a factor are looked up too, so no repeat hides between two factors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.llm.arrays import NOT_SPACE, U64, Words, flat_text, window_hashes
from shoplake.llm.repeats import (REPLY, any_columns, in_several_texts, into_blocks, picked_places, replies_of,
                                  shared_flags, whole_windows)

_SEED = 5


class _Block:
    """Words of a block's texts and the windows that may occur elsewhere."""

    def __init__(self, table, doc_id: str, text: str, width: int):
        self.width = width
        ids = table.column(doc_id).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order].astype(np.int64)
        self.data, offsets = flat_text(table.column(text).take(pa.array(self.order)))
        self.words = Words(self.data, offsets, NOT_SPACE)
        self.first = self.words.first
        self.hashes = self.words.hashes(fold_case=False)
        self.usable = whole_windows(self.first, width)[:max(0, len(self.words) - width + 1)]
        keys = window_hashes(self.hashes, _SEED)
        self.places = picked_places(keys, width - _SEED + 1, self.usable) if len(self.usable) \
            else np.zeros(0, np.int64)
        self.seeds = keys[self.places]

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, places, side="right") - 1

    def windows(self, buckets: int, replies: dict) -> None:
        """Windows around shared seeds, each distinct one with its first place."""
        used = shared_flags(self.seeds, buckets, replies) if len(self.seeds) else np.zeros(0, np.bool_)
        used |= in_several_texts(self.seeds, self.text_of(self.places))
        near = np.zeros(len(self.usable) + 1, np.int64)
        places = self.places[used]
        np.add.at(near, np.maximum(places - (self.width - _SEED), 0), 1)
        np.add.at(near, np.minimum(places + 1, len(self.usable)), -1)
        self.at = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        self.at = self.at[self.usable[self.at]]
        keys = window_hashes(self.hashes, self.width)[self.at]
        bucket = ((keys >> U64(32)) % U64(buckets)).astype(np.int64)
        order = np.lexsort((self.at, keys, bucket))
        sorted_keys = keys[order]
        new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])[:len(order)]
        self.window = np.empty(len(order), np.int64)
        self.window[order] = np.cumsum(new) - 1
        self.keys, self.bucket, self.places_of = sorted_keys[new], bucket[order][new], self.at[order][new]
        cuts = np.append(True, self.bucket[1:] != self.bucket[:-1])[:len(self.bucket)]
        self.cuts = np.append(np.flatnonzero(cuts), len(self.bucket))


def _indexed(block: _Block, number: int) -> pa.Table:
    """A block's part of the index: windows with the first document and word they start at."""
    text = block.text_of(block.places_of)
    ids, word = block.ids[text], (block.places_of - block.first[text]).astype(np.uint32)
    spans = list(zip(block.cuts, block.cuts[1:]))
    column = lambda values: pa.array([values[a:b].tobytes() for a, b in spans], pa.binary())
    return pa.table({"bucket": pa.array(block.bucket[block.cuts[:-1]], pa.int32()),
                     "_block": pa.array([number] * len(spans), pa.int64()),
                     "keys": column(block.keys), "ids": column(ids), "words": column(word)})


def _looked_up(table: pa.Table) -> pa.Table:
    """For each block, the earliest place of each of its windows where another has it first."""
    read = lambda name, kind: np.frombuffer(b"".join(v.as_py() for v in table.column(name)), kind)
    keys, ids, words = read("keys", np.uint64), read("ids", np.int64), read("words", np.uint32)
    bounds = np.concatenate(([0], np.cumsum([len(v.as_py()) // 8 for v in table.column("keys")])))
    order = np.lexsort((ids, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    source = np.empty(len(order), np.int64)
    source[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    earlier = ids[source] < ids
    payload = []
    for a, b in zip(bounds, bounds[1:]):
        found = source[a:b][earlier[a:b]]
        payload.append(np.packbits(earlier[a:b]).tobytes() + ids[found].tobytes() + words[found].tobytes())
    return pa.table({"_block": table.column("_block"), "kind": pa.array([1] * table.num_rows, pa.int32()),
                     "bucket": table.column("bucket"), "payload": pa.array(payload, pa.binary())})


def _joined_words(block: _Block, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    start, end = block.words.start[kept], block.words.end[kept]
    lengths = end - start + 1
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    source = np.repeat(start - ends + lengths, lengths)
    source += np.arange(total)
    data = np.append(block.data, np.uint8(32))[source]
    data[ends - 1] = 32
    counts = np.concatenate(([0], np.cumsum(kept)))[block.first]
    bounds = np.concatenate(([0], ends))[counts]
    return pa.array([data[a:max(a, b - 1)].tobytes() for a, b in zip(bounds, bounds[1:])],
                    pa.binary()).cast(pa.string())


@any_columns
def remove_repeated_words(docs: DataFrame, width: int = 13, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Cut every run of ``width`` words that also starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space, compared as they are. Adds
    ``n_words``, ``n_removed``, ``factors`` (words ``first`` to before ``last`` continue
    word ``source_word`` of document ``source_id``) and ``kept``, the remaining words
    joined by single blanks; all runs are judged on the texts as given. ``doc_id`` is an
    integer column. Null, empty and shorter texts lose nothing. Other columns pass
    through, but for those that have the name of an added one.

    Windows are compared by 64-bit hashes. A block sends each distinct window once, so a
    passage that many documents share adds no more rows to a task than there are blocks.
    """
    if width < _SEED + 1:
        raise ValueError(f"width must be over {_SEED} words")
    blocks = into_blocks(docs, doc_id, text)
    buckets = blocks.count
    added = ("n_words", "n_removed", "factors", "kept")
    kept_fields = [f for f in docs.schema.fields if f.name.lower() not in added]
    names = [f.name for f in kept_fields]
    factor = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
                           T.StructField("source_id", T.LongType()),
                           T.StructField("source_word", T.IntegerType())])
    factor_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()),
                                      ("source_id", pa.int64()), ("source_word", pa.int32())]))
    schema = T.StructType([*kept_fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()),
                           T.StructField("factors", T.ArrayType(factor)),
                           T.StructField("kept", T.StringType())])

    def load(table):
        return _Block(table, doc_id, text, width)

    def index(table, replies):
        if not table.num_rows:
            return pa.table({"bucket": pa.array([], pa.int32()), "_block": pa.array([], pa.int64())}
                            | {n: pa.array([], pa.binary()) for n in ("keys", "ids", "words")})
        block = load(table)
        block.windows(buckets, replies_of(replies))
        return _indexed(block, table.column("_block")[0].as_py())

    def parse(table, replies):
        if not table.num_rows:
            return pa.table({n: table.column(n) for n in names}
                            | {"n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
                               "factors": pa.array([], factor_type), "kept": pa.array([], pa.string())})
        block, replies = load(table), replies_of(replies)
        block.windows(buckets, replies)
        text_of = block.text_of(block.places_of)
        source, word = block.ids[text_of], block.places_of - block.first[text_of]
        for a, b in zip(block.cuts, block.cuts[1:]):
            packed = replies[1, int(block.bucket[a])]
            size = -(-(b - a) // 8)
            earlier = a + np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, size), count=b - a))
            source[earlier] = np.frombuffer(packed, np.int64, len(earlier), size)
            word[earlier] = np.frombuffer(packed, np.uint32, len(earlier), size + 8 * len(earlier))
        home = block.text_of(block.at)
        source, word = source[block.window], word[block.window]
        repeat = source < block.ids[home]
        at, home, source, word = block.at[repeat], home[repeat], source[repeat], word[repeat]
        steps = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + width, -1)
        gone = np.cumsum(steps[:-1]) > 0
        # A factor goes on while the next window lies one word further in the same source.
        goes_on = ((at[1:] == at[:-1] + 1) & (home[1:] == home[:-1]) & (source[1:] == source[:-1])
                   & (word[1:] == word[:-1] + 1))
        begins = np.flatnonzero(np.append(True, ~goes_on)[:len(at)])
        lasts = np.append(begins, len(at))[1:] - 1
        factors = [[] for _ in block.ids]
        for doc, a, b, where, place in zip(home[begins].tolist(), at[begins].tolist(), at[lasts].tolist(),
                                           source[begins].tolist(), word[begins].tolist()):
            start = int(block.first[doc])
            factors[doc].append({"first": a - start, "last": b - start + width,
                                 "source_id": where, "source_word": place})
        removed = np.concatenate(([0], np.cumsum(gone)))[block.first]
        ordered = table.take(pa.array(block.order))
        return pa.table({n: ordered.column(n) for n in names}
                        | {"n_words": pa.array(np.diff(block.first)), "n_removed": pa.array(np.diff(removed)),
                           "factors": pa.array(factors, factor_type), "kept": _joined_words(block, ~gone)})

    seeds = blocks.seeds_shared(lambda table: load(table).seeds)
    by_block = blocks.docs.groupBy("_block")
    entries = by_block.cogroup(seeds.groupBy("_block")).applyInArrow(
        index, "bucket int, _block long, keys binary, ids binary, words binary")
    found = entries.groupBy("bucket").applyInArrow(_looked_up, REPLY)
    return by_block.cogroup(seeds.union(found).groupBy("_block")).applyInArrow(parse, schema)
