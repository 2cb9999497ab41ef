"""Remove long byte strings that an earlier document has already, by merging suffixes.

Every block of documents sorts the suffixes at its shared seeds, each with the bytes
around it that a repeat may cover. The sorted runs travel front-coded: a suffix is sent
without the bytes it shares with the one before it. The receiving task merges the runs
with a loser tree that keeps, for each run, how far its next suffix agrees with the last
one taken, and compares only what lies beyond.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.arrays import U64, flat_text, kept
from shoplake.llm.repeats import (REPLY, any_columns, combine, distinct, in_several_texts, into_blocks, picked_places,
                                  replies_of, runs_of, shared_flags, whole_windows)

_SEED = 16
_SEGMENT = 1 << 16


def merge_runs(words: np.ndarray, agree: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of rows of 64-bit words.

    Run ``i`` is ``words[bounds[i]:bounds[i + 1]]`` and ``agree`` says how many leading
    words each row shares with the row before it in its run. Returns the rows' order and
    how many leading words each shares with the row before it in that order.
    """
    n_runs, width = len(bounds) - 1, words.shape[1]
    flat = memoryview(np.ascontiguousarray(words).reshape(-1))
    agree, places, ends = agree.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()
    leaves = 1 << max(0, (n_runs - 1).bit_length())
    loser, loser_shares = [0] * leaves, [-1] * leaves
    order, shared = [], []

    def agreement(a, b, known):
        """How many words the next rows of two runs share, given that ``known`` do."""
        x, y = places[a] * width, places[b] * width
        while known < width and flat[x + known] == flat[y + known]:
            known += 1
        return known, known == width or flat[x + known] < flat[y + known]

    def first(node):
        if node >= leaves:
            run = node - leaves
            return run, 0 if run < n_runs and places[run] < ends[run] else -1
        (a, known_a), (b, known_b) = first(2 * node), first(2 * node + 1)
        if known_a == known_b == 0:
            known, a_wins = agreement(a, b, 0)
            loser[node], loser_shares[node] = (b, known) if a_wins else (a, known)
            return (a if a_wins else b), 0
        loser[node], loser_shares[node] = (a, known_a) if known_a < known_b else (b, known_b)
        return (b, known_b) if known_a < known_b else (a, known_a)

    # ``known``: leading words that the next row of ``run`` shares with the last one taken.
    # Of two such rows the one that shares more comes first; only equal ones are compared.
    run, known = first(1)
    while known >= 0:
        place = places[run]
        order.append(place)
        shared.append(known)
        place += 1
        places[run] = place
        known = agree[place] if place < ends[run] else -1
        node = (leaves + run) >> 1
        while node:
            rest = loser_shares[node]
            if rest > known:
                loser_shares[node] = known
                loser[node], run = run, loser[node]
                known = rest
            elif rest == known >= 0:
                other = loser[node]
                rest, stays = agreement(run, other, known)
                loser_shares[node] = rest
                if not stays:
                    loser[node], run = run, other
            node >>= 1
    return np.array(order, np.int64), np.array(shared, np.int64)


class _Block:
    """Seeds of a block's texts and the suffixes at those that occur in several texts."""

    def __init__(self, table, doc_id: str, text: str, width: int):
        kept("suffixes", dict)
        self.width, self.before = width, width - _SEED
        ids = table.column(doc_id).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        self.data, self.offsets = flat_text(table.column(text).take(pa.array(self.order)))
        self.places = self._places()
        self.text = np.searchsorted(self.offsets, self.places, side="right") - 1
        loads = self._loads(0, len(self.data))
        self.seeds = combine(loads[self.places], loads[self.places + 8]) if len(self.places) else \
            np.zeros(0, np.uint64)

    def _loads(self, first: int, count: int) -> np.ndarray:
        """The eight bytes from each position on as one number."""
        if not hasattr(self, "padded"):
            self.padded = np.concatenate((self.data, np.zeros(self.width + 32, np.uint8)))
        return np.ndarray((count + 16,), "<u8", self.padded, first, (1,))

    def _places(self) -> np.ndarray:
        starts = len(self.data) - self.width + 1
        if starts <= 0:
            return np.zeros(0, np.int64)
        usable, found = whole_windows(self.offsets, self.width), []
        for first in range(0, starts, _SEGMENT):
            count = min(_SEGMENT, starts - first)
            loads = self._loads(first, count + self.before)
            keys = loads[:count + self.before] * U64(0x9E3779B97F4A7C15)
            keys ^= keys >> U64(32)
            keys += loads[8:count + self.before + 8]
            keys *= U64(0xD6E8FEB86659FD93)
            keys ^= keys >> U64(29)
            keys *= U64(0xBF58476D1CE4E5B9)
            found.append(picked_places(keys, self.before + 1, usable[first:first + count]) + first)
        return distinct(np.concatenate(found))

    def suffixes(self, buckets: int, replies: dict) -> None:
        """Sort the suffixes at shared seeds by bucket and bytes; equal ones count once."""
        used = shared_flags(self.seeds, buckets, replies) if len(self.seeds) else np.zeros(0, np.bool_)
        used |= in_several_texts(self.seeds, self.text)
        at, text, seeds = self.places[used], self.text[used], self.seeds[used]
        right = np.minimum(self.width, self.offsets[text + 1] - at)
        left = np.minimum(self.before, at - self.offsets[text])
        size = -(-(self.width + self.before + 2) // 8) * 8
        rows = np.zeros((len(at), size), np.uint8)
        for i in range(self.width):
            rows[:, i] = np.where(i < right, self.padded[at + i], 0)
        for i in range(self.before):
            rows[:, self.width + i] = np.where(i < left, self.padded[at - 1 - i], 0)
        rows[:, -2], rows[:, -1] = right, left
        bucket = ((seeds >> U64(40)) % U64(buckets)).astype(np.int64)
        words = rows.view(">u8").astype(np.uint64)
        order = np.lexsort((*words.T[:2][::-1], bucket)) if len(at) else np.zeros(0, np.int64)
        order = self._finish(order, rows, words, bucket)
        self.at, self.home, self.right, self.left = at[order], text[order], right[order], left[order]
        rows, bucket = rows[order], bucket[order]
        differs = np.ones((len(at), size), np.bool_)
        differs[1:] = rows[1:] != rows[:-1]
        agree = np.where(differs.any(1), differs.argmax(1), size)
        agree[np.append(True, bucket[1:] != bucket[:-1])[:len(agree)]] = 0
        new = agree < size
        self.string = np.cumsum(new) - 1
        self.rows, self.agree, self.bucket = rows[new], agree[new], bucket[new]
        self.first_text = self.home[new]
        cuts = np.append(True, self.bucket[1:] != self.bucket[:-1])[:len(self.bucket)]
        self.cuts = np.append(np.flatnonzero(cuts), len(self.bucket))

    @staticmethod
    def _finish(order, rows, words, bucket):
        """Order rows that agree on bucket and seed by all their bytes, then by text."""
        if not len(order):
            return order
        key = np.stack((bucket[order].astype(np.uint64), words[order, 0], words[order, 1]), 1)
        new = np.append(True, (key[1:] != key[:-1]).any(1))
        group = np.cumsum(new) - 1
        tied = np.bincount(group)[group] > 1
        places = np.flatnonzero(tied)
        if len(places):
            members = order[places]
            text = np.ascontiguousarray(rows[members, 16:]).view(f"S{rows.shape[1] - 16}")[:, 0]
            _, rank = np.unique(text, return_inverse=True)
            order[places] = members[np.lexsort((members, rank, group[places]))]
        return order


def _encoded(block: _Block, number: int) -> pa.Table:
    """Front-coded runs, one for each bucket."""
    size = block.rows.shape[1]
    rest = np.arange(size) >= block.agree[:, None]
    lengths = np.concatenate(([0], np.cumsum(size - block.agree)))
    data = block.rows[rest]
    ids = block.ids[block.first_text].astype(np.int64)
    spans = list(zip(block.cuts, block.cuts[1:]))
    return pa.table({
        "bucket": pa.array(block.bucket[block.cuts[:-1]], pa.int32()),
        "_block": pa.array([number] * len(spans), pa.int64()),
        "agree": pa.array([block.agree[a:b].astype(np.uint8).tobytes() for a, b in spans], pa.binary()),
        "rest": pa.array([data[lengths[a]:lengths[b]].tobytes() for a, b in spans], pa.binary()),
        "ids": pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())})


def _decoded(agree: np.ndarray, rest: np.ndarray, size: int) -> np.ndarray:
    """Whole rows of front-coded runs."""
    own = np.arange(size) >= agree[:, None]
    rows = np.zeros((len(agree), size), np.uint8)
    rows[own] = rest
    source = np.where(own, np.arange(len(agree))[:, None], 0)
    np.maximum.accumulate(source, axis=0, out=source)
    return np.take_along_axis(rows, source, axis=0)


def _covered_windows(rows, ids, order, shared, width: int) -> np.ndarray:
    """For each suffix, a bit for each window around it that a smaller id has as well.

    Bit ``i`` stands for the window that begins ``i`` bytes before the suffix.
    """
    before, n_words = width - _SEED, rows.shape[1] // 8
    rows, ids = rows[order], ids[order]
    new = shared < n_words
    string = np.cumsum(new) - 1
    least = np.minimum.reduceat(ids, np.flatnonzero(new))
    masks = np.where(least[string] < ids, U64((1 << (before + 1)) - 1), U64(0))
    # Different strings around one seed may still share some windows.
    group = np.cumsum(shared[new] < _SEED // 8) - 1
    several = np.bincount(group)[group] > 1
    if several.any():
        chosen = np.flatnonzero(several)
        some = rows[new][chosen]
        text = np.zeros((len(some), width + before + 8), np.uint8)
        text[:, :before] = some[:, width:width + before][:, ::-1]
        text[:, before:before + width] = some[:, :width]
        right, left = some[:, -2], some[:, -1]
        at = np.full(len(least), -1)
        at[chosen] = np.arange(len(chosen))
        member = np.flatnonzero(at[string] >= 0)
        for i in range(before + 1):
            valid = np.flatnonzero((left >= i) & (right >= width - i))
            if not len(valid):
                continue
            part = np.ascontiguousarray(text[valid, before - i:before - i + width])
            h = np.zeros(len(valid), np.uint64)
            for offset in (*range(0, width - 7, 8), width - 8):
                h = combine(h, np.ascontiguousarray(part[:, offset:offset + 8]).view("<u8")[:, 0])
            by = np.argsort(h)
            starts = np.flatnonzero(np.append(True, h[by][1:] != h[by][:-1]))
            smallest = np.minimum.reduceat(least[chosen][valid][by], starts)
            found = np.full(len(some), np.iinfo(np.int64).max)
            found[valid[by]] = np.repeat(smallest, np.diff(np.append(starts, len(by))))
            masks[member] |= (found[at[string[member]]] < ids[member]).astype(np.uint64) << U64(i)
    out = np.zeros(len(order), np.uint64)
    out[order] = masks
    return out


def _grown_to_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Marks of all bytes of each UTF-8 character that has a marked byte."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(first):
        return gone
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(data))))


@any_columns
def remove_repeats(docs: DataFrame, width: int = 50, doc_id: str = "doc_id", text: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Cut every ``width``-byte string that also starts in a document with a smaller id.

    Adds ``removed``, the cut byte ranges (``first`` to before ``last``), and ``kept``,
    the remaining bytes; all strings are judged on the texts as given. ``doc_id`` is an
    integer column. Null, empty and shorter texts lose nothing. Rows that share an id do
    not count as earlier than each other. Other columns pass through. ``width`` is 24 to
    79 bytes. With ``whole_characters`` a character that is cut in part goes whole, so
    that ``kept`` stays valid UTF-8.

    The suffixes around one seed meet in one task, each distinct one once per block.
    """
    if not 24 <= width <= 79:
        raise ValueError("width must be from 24 to 79 bytes")
    blocks = into_blocks(docs, doc_id, text)
    buckets = blocks.count

    def load(table):
        return _Block(table, doc_id, text, width)

    def send(table, replies):
        if not table.num_rows:
            return pa.table({n: pa.array([], t) for n, t in (
                ("bucket", pa.int32()), ("_block", pa.int64()), ("agree", pa.binary()),
                ("rest", pa.binary()), ("ids", pa.binary()))})
        block = load(table)
        block.suffixes(buckets, replies_of(replies))
        return _encoded(block, table.column("_block")[0].as_py())

    def merge(table):
        agree = [np.frombuffer(v.as_py(), np.uint8) for v in table.column("agree")]
        bounds = np.concatenate(([0], np.cumsum([len(a) for a in agree])))
        agree = np.concatenate(agree).astype(np.int64)
        rest = np.frombuffer(b"".join(v.as_py() for v in table.column("rest")), np.uint8)
        ids = np.frombuffer(b"".join(v.as_py() for v in table.column("ids")), np.int64)
        rows = _decoded(agree, rest, -(-(2 * width - _SEED + 2) // 8) * 8)
        order, shared = merge_runs(rows.view(">u8").astype(np.uint64), agree // 8, bounds)
        masks = _covered_windows(rows, ids, order, shared, width)
        return pa.table({"_block": table.column("_block"),
                         "kind": pa.array([1] * table.num_rows, pa.int32()),
                         "bucket": table.column("bucket"),
                         "payload": pa.array([masks[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
                                             pa.binary())})

    kept_fields = [f for f in docs.schema.fields if f.name.lower() not in ("removed", "kept")]
    span = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
    schema = T.StructType([*kept_fields, T.StructField("removed", T.ArrayType(span)),
                           T.StructField("kept", T.BinaryType())])
    names = [f.name for f in kept_fields]

    def cut(table, replies):
        span_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        if not table.num_rows:
            empty = {n: table.column(n) for n in names}
            return pa.table(empty | {"removed": pa.array([], span_type), "kept": pa.array([], pa.binary())})
        block, replies = load(table), replies_of(replies)
        block.suffixes(buckets, replies)
        masks = np.zeros(len(block.bucket), np.uint64)
        for a, b in zip(block.cuts, block.cuts[1:]):
            masks[a:b] = np.frombuffer(replies[1, int(block.bucket[a])], np.uint64)
        first = block.ids[block.first_text][block.string]
        every = U64((1 << (block.before + 1)) - 1)
        masks = np.where(first < block.ids[block.home], every, masks[block.string]) if len(first) else masks
        size = len(block.data)
        starts = np.zeros(size, np.bool_)
        for i in range(block.before + 1):
            hit = (masks >> U64(i) & U64(1) > 0) & (block.left >= i) & (block.right >= width - i)
            starts[block.at[hit] - i] = True
        # Each start counts once, so no byte is in more strings than ``width``: single bytes do.
        starts, steps = np.flatnonzero(starts), np.zeros(size + 1, np.int8)
        steps[starts] += 1
        steps[starts + width] -= 1
        gone = np.cumsum(steps[:-1], dtype=np.int8) > 0
        if whole_characters:
            gone = _grown_to_characters(gone, block.data)
        begins, ends = runs_of(gone, block.offsets)
        owner = np.searchsorted(block.offsets, begins, side="right") - 1
        removed = [[] for _ in block.ids]
        for doc, a, b in zip(owner.tolist(), begins.tolist(), ends.tolist()):
            start = int(block.offsets[doc])
            removed[doc].append({"first": a - start, "last": b - start})
        kept = []
        for doc, (a, b) in enumerate(zip(block.offsets, block.offsets[1:])):
            part = block.data[a:b]
            kept.append((part[~gone[a:b]] if removed[doc] else part).tobytes())
        ordered = table.take(pa.array(block.order))
        return pa.table({n: ordered.column(n) for n in names}
                        | {"removed": pa.array(removed, span_type), "kept": pa.array(kept, pa.binary())})

    seeds = blocks.seeds_shared(lambda table: load(table).seeds)
    by_block = blocks.docs.groupBy("_block")
    runs = by_block.cogroup(seeds.groupBy("_block")).applyInArrow(
        send, "bucket int, _block long, agree binary, rest binary, ids binary")
    masks = runs.groupBy("bucket").applyInArrow(merge, REPLY)
    return by_block.cogroup(seeds.union(masks).groupBy("_block")).applyInArrow(cut, schema)
