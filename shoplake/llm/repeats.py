"""Find out which parts of a corpus occur in more than one place, with little traffic.

Documents are dealt into blocks of a few megabytes. From every window of a text one short
seed is picked by its hash alone, so equal windows pick equal seeds. The blocks exchange
32 bits per distinct seed and learn which of their seeds other blocks have too. Only
around those does any further comparison have to look.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import U64, mix, unused_name
from shoplake.session import ship_code

REPLY = "_block long, kind int, bucket int, payload binary"


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def sliding_minimum(values: np.ndarray, count: int) -> np.ndarray:
    """Smallest of each run of ``count`` neighbouring values."""
    width = 1
    while width * 2 <= count:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = count - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def picked_places(keys: np.ndarray, choices: int, usable: np.ndarray) -> np.ndarray:
    """Where the smallest key of each usable window lies, without repeats.

    A window starts at every position of ``usable`` and chooses among ``choices`` keys,
    the first of equal ones.
    """
    most = 1 << 16
    if len(usable) > most:
        parts = [picked_places(keys[i:i + most + choices - 1], choices, usable[i:i + most]) + i
                 for i in range(0, len(usable), most)]
        return distinct(np.concatenate(parts))
    low = U64((1 << 21) - 1)
    keys = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    chosen = (sliding_minimum(keys, choices)[:len(usable)] & low).astype(np.int64)[usable]
    return chosen[np.append(True, chosen[1:] != chosen[:-1])] if len(chosen) else chosen


def whole_windows(bounds: np.ndarray, width: int) -> np.ndarray:
    """For each position, whether ``width`` positions from there lie in one text."""
    first, last = bounds[:-1], bounds[1:]
    # Sums are 0 or 1, so single bytes do, though steps of many empty texts may overflow.
    steps = np.zeros(int(bounds[-1]) + 1, np.int8)
    np.add.at(steps, np.maximum(first, last - width + 1), 1)
    np.subtract.at(steps, last, 1)
    return np.cumsum(steps[:-1], dtype=np.int8) == 0


def runs_of(marks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last positions of runs of marks, cut at the bounds of texts."""
    if not len(marks):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, ends = marks.copy(), marks.copy()
    begins[1:] &= ~marks[:-1]
    ends[:-1] &= ~marks[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(marks))]
    begins[inner] = marks[inner]
    ends[inner - 1] = marks[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


@dataclass(frozen=True)
class Blocks:
    """Documents dealt by id into blocks of about ``block_bytes`` of text."""

    docs: DataFrame     # all columns and _block
    count: int
    doc_id: str
    text: str

    def seeds_shared(self, seeds_of) -> DataFrame:
        """For each block and bucket, which of its seeds another block has as well.

        ``seeds_of`` turns an Arrow table of documents into seed hashes. Each block sends
        every seed once, however often it occurs, so no seed gathers more rows than there
        are blocks.
        """
        buckets = self.count

        def send(table):
            block = table.column("_block")[0].as_py()
            bucket, low, cuts = seed_buckets(seeds_of(table), buckets)
            return pa.table({"bucket": pa.array(bucket[cuts[:-1]], pa.int32()),
                             "_block": pa.array([block] * (len(cuts) - 1), pa.int64()),
                             "seeds": pa.array([low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                                               pa.binary())})

        def compare(table):
            parts = [np.frombuffer(s.as_py(), np.uint32) for s in table.column("seeds")]
            every = np.sort(np.concatenate(parts))
            twice = np.append(distinct(every[1:][every[1:] == every[:-1]]), np.uint32(0xFFFFFFFF))
            flags = [np.packbits(twice[np.searchsorted(twice, part)] == part).tobytes()
                     for part in parts]
            return pa.table({"_block": table.column("_block"), "kind": pa.array([0] * len(parts), pa.int32()),
                             "bucket": table.column("bucket"), "payload": pa.array(flags, pa.binary())})

        sent = self.docs.groupBy("_block").applyInArrow(send, "bucket int, _block long, seeds binary")
        return sent.groupBy("bucket").applyInArrow(compare, REPLY)


def seed_buckets(seeds: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct seeds ordered by bucket; returns buckets, 32-bit rests and the buckets' cuts."""
    keys = (seeds >> U64(40)) % U64(buckets) << U64(32) | seeds & U64(0xFFFFFFFF)
    keys = distinct(keys)
    bucket = (keys >> U64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(keys) else np.zeros(0, np.int64)
    return bucket, keys.astype(np.uint32), np.append(cuts, len(keys)).astype(np.int64)


def shared_flags(seeds: np.ndarray, buckets: int, replies: dict[tuple[int, int], bytes]) -> np.ndarray:
    """For each seed of a block, whether the replies say that another block has it."""
    bucket, low, cuts = seed_buckets(seeds, buckets)
    flags = np.zeros(len(low) + 1, np.bool_)
    for a, b in zip(cuts, cuts[1:]):
        packed = replies.get((0, int(bucket[a])))
        if packed is not None:
            flags[a:b] = np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a)
    keys = bucket.astype(np.uint64) << U64(32) | low
    wanted = (seeds >> U64(40)) % U64(buckets) << U64(32) | seeds & U64(0xFFFFFFFF)
    return flags[np.searchsorted(keys, wanted)]


def in_several_texts(seeds: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each seed, whether it occurs in two or more texts of the block."""
    order = np.argsort(seeds, kind="stable")
    seeds, text = seeds[order], text[order]
    new = np.append(True, seeds[1:] != seeds[:-1]) if len(seeds) else np.zeros(0, np.bool_)
    starts = np.flatnonzero(new)
    out = np.zeros(len(seeds), np.bool_)
    if len(starts):
        several = np.minimum.reduceat(text, starts) != np.maximum.reduceat(text, starts)
        out[order] = several[np.cumsum(new) - 1]
    return out


def replies_of(table) -> dict[tuple[int, int], bytes]:
    return {(kind.as_py(), bucket.as_py()): payload.as_py() for kind, bucket, payload in
            zip(table.column("kind"), table.column("bucket"), table.column("payload"))}


def any_columns(operator):
    """Let an operator that works in blocks take documents with a column ``_block`` of their own."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        own = [c for c in docs.columns if c.lower() == "_block"]
        if not own:
            return operator(docs, *args, **options)
        other = unused_name(docs, "_block")
        return operator(docs.withColumnRenamed(own[0], other), *args, **options).withColumnRenamed(other, own[0])

    return run


def into_blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int = 4 << 20) -> Blocks:
    """Deal documents into blocks by a hash of their id."""
    ship_code(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, -(-size // block_bytes))
    block = F.pmod(F.xxhash64(doc_id), F.lit(count))
    return Blocks(docs.withColumn("_block", block), int(count), doc_id, text)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two 64-bit values at each place."""
    h = a * U64(0x9E3779B97F4A7C15)
    h ^= h >> U64(32)
    h += b
    return mix(h)
