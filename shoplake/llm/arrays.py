"""Text columns as flat NumPy arrays: the byte and word views the text operators share."""

from __future__ import annotations

import gc
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.session import ship_code

U64 = np.uint64


_KEPT: dict = {}


def kept(key, build):
    """What ``build`` makes, kept by the Python worker from task to task.

    Only the latest key is kept: a worker that goes on to other work gives the memory back.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _POWERS.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _KEPT[key] = build()
    return _KEPT[key]


def flat_text(column) -> tuple[np.ndarray, np.ndarray]:
    """All values of an Arrow string or binary column as one byte array plus offsets.

    Value ``i`` is ``data[offsets[i]:offsets[i + 1]]``; a null counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.binary())
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    if data_buffer is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place so that every output bit depends on every input bit."""
    h ^= h >> U64(30)
    h *= U64(0xBF58476D1CE4E5B9)
    h ^= h >> U64(27)
    h *= U64(0x94D049BB133111EB)
    h ^= h >> U64(31)
    return h


@lru_cache(maxsize=4)
def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``fold_case`` A-Z share those of a-z."""
    table = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
    if fold_case:
        table[65:91] = table[97:123]
    return table


_POWERS: dict[str, np.ndarray] = {}
_BASE = 0xD6E8FEB86659FD93


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    have = _POWERS.get("up")
    if have is None or len(have) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, U64(base))
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


#: Bytes of words that are runs of characters other than space.
NOT_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of words that are runs of letters and digits; characters beyond ASCII count too.
LETTERS_DIGITS = np.array([b >= 0x80 or 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122
                           for b in range(256)])


class Words:
    """The words of many texts.

    ``start`` and ``end`` are byte positions in the flat data, ``first[i]`` the number of
    the first word of text ``i`` (``first[-1]``: all words).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray):
        """``kinds`` gives each byte a kind; a word is a run of one kind other than 0."""
        self.data = data
        kind = kinds[data].view(np.uint8)
        n = len(data)
        begins, ends = np.ones(n, np.bool_), np.ones(n, np.bool_)
        np.not_equal(kind[1:], kind[:-1], out=begins[1:])
        ends[:-1] = begins[1:]
        bounds = offsets[1:-1]
        bounds = bounds[(bounds > 0) & (bounds < n)]
        begins[bounds] = True
        ends[bounds - 1] = True
        inside = kind != 0
        begins &= inside
        ends &= inside
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, fold_case: bool) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, U64)
        up, down = _powers(len(self.data) + 1)
        sums = np.empty(len(self.data) + 1, U64)
        sums[0] = 0
        terms = byte_values(fold_case)[self.data]
        terms *= up[:len(self.data)]
        np.cumsum(terms, out=sums[1:])
        h = sums[self.end]
        h -= sums[self.start]
        h *= down[self.start]
        h += (self.end - self.start).astype(U64)
        return mix(h)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring values; one result per start."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, U64)
    h = values[:n] * U64(0x9E3779B97F4A7C15)
    for step in range(1, width):
        h ^= h >> U64(32)
        h *= U64(0xD6E8FEB86659FD93)
        h += values[step:step + n]
    return mix(h)


def row_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 2 << 20):
    """Cut an Arrow batch into parts with about ``most_bytes`` in one column, a row at least."""
    values = batch.column(column)
    if pa.types.is_string(values.type) or pa.types.is_binary(values.type):
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
    else:
        sizes = np.full(len(values), values.nbytes // max(1, len(values)) + 1)
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_columns(df: DataFrame, source: str, added: dict[str, T.DataType], compute,
                 most_bytes: int = 2 << 20) -> DataFrame:
    """Add columns that ``compute`` makes from an Arrow array of column ``source``.

    Rows go through in slices of about ``most_bytes`` of that column, one row at least,
    so memory does not depend on how many rows a partition has. Columns that have the
    name of an added one are replaced.
    """
    ship_code(df.sparkSession)
    lowered = {name.lower() for name in added}
    kept = [f for f in df.schema.fields if f.name.lower() not in lowered]
    schema = T.StructType(kept + [T.StructField(n, kind) for n, kind in added.items()])
    numbers = [df.schema.fields.index(f) for f in kept]
    at = df.schema.fieldNames().index(source)

    def run(batches):
        for batch in batches:
            for part in row_slices(batch, at, most_bytes):
                columns = [part.column(i) for i in numbers] + compute(part.column(at))
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return df.mapInArrow(run, schema)
