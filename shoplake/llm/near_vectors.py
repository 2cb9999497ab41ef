"""Links between vectors of high cosine, found by lattice hashing.

Unit vectors are projected to sixteen dimensions several times, and each half is rounded to
the nearest point of the E8 lattice. Close vectors mostly fall into the same or a neighbouring
pair of cells of some projection; the vectors of each pair are then compared exactly.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.arrays import U64, mix
from shoplake.llm.links import connected_components, join_with_few
from shoplake.session import materialize, ship_code

#: Of pairs with a cosine of 0.93, 99.5 % meet in a pair of cells, of unrelated ones 0.1 %.
TABLES, SCALE = 12, 1.5
#: Pairs of cells that a vector has in each table: its own, and those with a neighbour.
PROBES = 4
#: Larger cells are cut into chunks that are compared two at a time.
CHUNK = 1_000


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1).astype(np.int64) & 1)
    error = x[odd] - point[odd]
    worst = np.abs(error).argmax(1)
    rows = np.arange(len(odd))
    point[odd, worst] += np.where(error[rows, worst] >= 0, 1, -1)
    return point


def e8_cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 lattice point of each row, and a neighbouring one, both doubled.

    E8 has the points of whole coordinates with even sum and the same shifted by one half;
    the better candidate of one kind is the cell, that of the other kind its neighbour.
    """
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    first = np.where(nearer[:, None], whole, half)
    second = np.where(nearer[:, None], half, whole)
    return (2 * first).astype(np.int64), (2 * second).astype(np.int64)


def _unit_rows(column) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the usable values of an Arrow list column, and their row numbers."""
    column = column.cast(pa.list_(pa.float64()))
    rows, vectors = [], []
    lengths = np.array(column.value_lengths().fill_null(0))
    if column.null_count == 0 and len(column) and (lengths == lengths[0]).all() and lengths[0]:
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        rows = np.arange(len(column))
    else:
        size = int(lengths.max(initial=0))
        values = np.zeros((len(column), size))
        for i, value in enumerate(column.to_pylist()):
            if value:
                values[i, :len(value)] = [np.nan if v is None else v for v in value]
        rows = np.arange(len(column))
    largest = np.abs(values).max(axis=1, initial=0)
    usable = np.isfinite(largest) & (largest > 0)
    vectors = values[usable] / largest[usable, None]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), rows[usable]


def _cell_keys(vectors: np.ndarray, salt: np.ndarray, seed: int) -> np.ndarray:
    """``PROBES`` keys per table for each vector; equal only with equal ``salt``.

    Each coordinate has the same random numbers whatever the vectors' length, so zeros that
    fill up a vector to the length of others do not change its cells.
    """
    keys = np.empty((len(vectors), TABLES, PROBES), np.uint64)
    for table in range(TABLES):
        random = np.random.default_rng((seed, table))
        shift = random.random(16)
        projection = random.normal(0, 8 ** -0.5, (vectors.shape[1], 16))
        shifted = vectors @ projection * SCALE + shift
        firsts, seconds = e8_cells(shifted[:, :8]), e8_cells(shifted[:, 8:])
        for probe in range(PROBES):
            h = salt + U64(table)
            for cell in (firsts[probe & 1], seconds[probe >> 1]):
                for d in range(8):
                    h = mix(h * U64(0x9E3779B97F4A7C15) + cell[:, d].view(np.uint64))
            keys[:, table, probe] = h
    return keys.reshape(len(vectors), -1)


def _compare(keys: np.ndarray, vectors: np.ndarray, copies: np.ndarray, chunk: np.ndarray, here: int, least: float):
    """Links within one cell (or between its two chunks).

    Returns for each member the links that no smaller common cell key counts, with all
    ``copies`` of the other end, and the smallest member linked with it directly or through others.
    """
    n = len(vectors)
    links, linked = np.zeros(n, np.int64), np.zeros((n, n), np.bool_)
    for first in range(0, n, 256):
        part = slice(first, first + 256)
        close = vectors[part] @ vectors.T >= least
        close[np.arange(len(close)), np.arange(first, first + len(close))] = False
        if chunk[0] != chunk[-1]:
            close &= chunk[part, None] != chunk
        linked[part] = close
        if not close.any():
            continue
        a, b = np.nonzero(close)
        for at in range(0, len(a), 1 << 16):
            one, other = first + a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            earlier = np.zeros(len(one), np.bool_)
            for table in range(0, PROBES * TABLES, PROBES):
                probes = slice(table, table + PROBES)
                for i in np.flatnonzero((keys[:, probes] < here).any(axis=0)):
                    key = keys[one, table + i]
                    earlier |= (key < here) & (key[:, None] == keys[other, probes]).any(axis=1)
            np.add.at(links, one[~earlier], copies[other[~earlier]])
    root = np.arange(n)
    while True:
        best = np.minimum(root, np.array([root[row].min(initial=n) for row in linked]))
        best = best[best]
        if (best == root).all():
            return links, root
        root = best


def linked_vectors(vectors: DataFrame, least: float = 0.93, vec_id: str = "vec_id",
                   vector: str = "embedding", label: str = "label", seed: int = 0) -> DataFrame:
    """Number of links and component of each vector, comparing only equal labels.

    Two vectors are linked when they share a lattice cell in one of the tables and their
    cosine in double precision is at least ``least``. Returns ``vec_id``, ``n_links`` and
    ``component_id``, the smallest id reachable. Null labels and vectors that are null,
    empty or zero, or hold a null or non-finite number, are linked with nothing.

    Equal vectors are compared once for all of them. Every pair is counted in one cell, the
    smallest that both have in common. Large cells
    are compared chunk by chunk in separate tasks, so their memory stays bounded; only
    counts and one link per member leave a task, never all pairs.
    """
    ship_code(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).cast("string").alias("label"),
                          F.col(vector).alias("vector"))
    kind = rows.schema["id"].dataType
    fields = [T.StructField("id", kind), T.StructField("same", T.BinaryType()),
              T.StructField("unit", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))]

    def hash_rows(batches):
        for batch in batches:
            unit, used = _unit_rows(batch.column("vector"))
            salt = np.array([hash_text(v) for v in batch.column("label").take(pa.array(used)).to_pylist()],
                            np.uint64)
            keys = _cell_keys(unit, salt, seed) if len(used) else np.zeros((0, PROBES * TABLES), np.uint64)
            ends = np.arange(len(used) + 1, dtype=np.int32) * (PROBES * TABLES)
            unit = [u.tobytes() for u in unit]
            same = [blake2b(u, digest_size=16, key=s.tobytes()).digest() for u, s in zip(unit, salt)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(used)), pa.array(same, pa.binary()), pa.array(unit, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                ["id", "same", "unit", "keys"])

    hashed = materialize(rows.where(F.col("label").isNotNull()).mapInArrow(hash_rows, T.StructType(fields)))
    distinct = materialize(hashed.groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("keys").alias("keys")))
    cells = distinct.select("same", F.explode(F.array_distinct("keys")).alias("cell"))
    sizes = materialize(cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"))
    # Chunks i <= j of a cell meet in the group (i, j).
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    members = cells.join(sizes, "cell").select(
        "same", "cell", chunks.alias("chunks"), F.pmod(F.xxhash64("same"), chunks).cast("int").alias("chunk"))
    groups = members.select("same", "cell", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    groups = groups.select("same", "cell", "chunk", F.least("chunk", "other").alias("i"),
                           F.greatest("chunk", "other").alias("j"))
    located = (groups.join(distinct, "same").drop("same").repartition("cell", "i", "j")
               .sortWithinPartitions("cell", "i", "j", "chunk"))

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            group = _group_starts(held)
            if len(group) > 1:
                yield from compared(held.slice(0, group[-1]), group)
                held = held.slice(group[-1])
        if held is not None and held.num_rows:
            yield from compared(held, np.append(_group_starts(held), held.num_rows))

    def compared(table, bounds):
        table = table.combine_chunks()
        ids = table.column("id").combine_chunks()
        unit = [np.frombuffer(u.as_py()) for u in table.column("unit")]
        keys = table.column("keys").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, PROBES * TABLES)
        copies = table.column("copies").to_numpy()
        cell = table.column("cell").to_numpy().view(np.uint64)
        chunk, i, j = (table.column(c).to_numpy() for c in ("chunk", "i", "j"))
        order = ids.to_numpy(zero_copy_only=False)
        out_ids, out_links, out_roots = [], [], []
        for a, b in zip(bounds, bounds[1:]):
            if b - a < 2 or (i[a] != j[a] and chunk[a] == chunk[b - 1]):
                continue
            by_id = a + np.argsort(order[a:b], kind="stable")
            parts = chunk[by_id] if i[a] != j[a] else np.zeros(b - a, np.int64)
            if i[a] != j[a]:
                by_id = by_id[np.argsort(parts, kind="stable")]
                parts = chunk[by_id]
            size = max(len(unit[r]) for r in by_id)
            matrix = np.stack([np.pad(unit[r], (0, size - len(unit[r]))) for r in by_id])
            links, root = _compare(keys[by_id], matrix, copies[by_id], parts, cell[a], least)
            found = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
            out_ids.append(by_id[found])
            out_links.append(links[found])
            out_roots.append(by_id[root[found]])
        if out_ids:
            take = lambda parts: ids.take(pa.array(np.concatenate(parts)))
            yield pa.RecordBatch.from_arrays(
                [take(out_ids), pa.array(np.concatenate(out_links)), take(out_roots)], ["id", "links", "root"])

    found = materialize(located.mapInArrow(compare, T.StructType(
        [T.StructField("id", kind), T.StructField("links", T.LongType()), T.StructField("root", kind)])))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select("id", "root")).toDF("id", "component")
    results = counts.join(components, "id", "full")
    # Copies take the links and the component of the first one, and are linked with each other.
    repeated = materialize(distinct.where("copies > 1").select("same", "id", "copies").join(results, "id", "left").select(
        "same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("first")))
    copies = join_with_few(hashed.select("id", "same"), repeated, "same").groupBy("id").agg(
        F.max("n").alias("n"), F.min("first").alias("first"))
    return (rows.select("id").join(copies, "id", "left").join(results, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n", "n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("first", "component", "id").alias("component_id")))


def _group_starts(table: pa.Table) -> np.ndarray:
    cell, i, j = (table.column(c).to_numpy() for c in ("cell", "i", "j"))
    new = (cell[1:] != cell[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
    return np.flatnonzero(np.append(True, new))


def hash_text(value: str) -> int:
    """A stable 64-bit hash of a short text."""
    h = 0xCBF29CE484222325
    for byte in value.encode("utf-8"):
        h = (h ^ byte) * 0x100000001B3 % (1 << 64)
    return h
