"""Text quality from word vectors and a small neural network.

Words get vectors by random indexing: every word has a fixed sparse random vector, and a
word's own vector adds up those of its neighbours over the whole corpus. A document is
the mean of its words' vectors. A two-layer network turns that into a probability, which
a temperature fitted on labels it was not trained on keeps honest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.arrays import Words, flat_text, kept, mix, row_slices, unused_name, with_columns
from shoplake.session import ship_code

#: Word vectors: words share these many rows by hash.
ROWS, DIMENSIONS = 1 << 14, 32
_REPEAT = 1
#: Runs of letters and digits and runs of punctuation are both words; space separates.
_KINDS = np.array([0 if b in (0x20, *range(9, 14)) else
                   1 if b >= 0x80 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def _rows_of_words(column) -> tuple[np.ndarray, np.ndarray]:
    """Vector row of each word, and the number of the first word of each text.

    A word that repeats the last one or the last but one gets the row kept for repeats.
    """
    data, offsets = flat_text(column)
    words = Words(data, offsets, _KINDS)
    hashes = words.hashes(fold_case=False)
    rows = (hashes % np.uint64(ROWS - 2)).astype(np.int64) + 2
    again = np.zeros(len(rows), np.bool_)
    again[1:] = hashes[1:] == hashes[:-1]
    again[2:] |= hashes[2:] == hashes[:-2]
    rows[again] = _REPEAT
    return rows, words.first


def index_vectors() -> np.ndarray:
    """The fixed random vector of each row: two places, each plus or minus one."""
    random = mix(np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    for shift in (0, 16):
        place = ((random >> np.uint64(shift)) % np.uint64(DIMENSIONS)).astype(np.int64)
        vectors[np.arange(ROWS), place] += np.where(random >> np.uint64(shift + 15) & np.uint64(1), 1, -1)
    return vectors


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Random-indexing vectors from every text of ``docs``.

    Each task adds up the neighbours in its texts and sends one table of fixed size.
    """
    ship_code(docs.sparkSession)
    slabs = 16

    def gather(batches):
        index, total = kept("index vectors", index_vectors), np.zeros((ROWS, DIMENSIONS))
        counts = np.zeros(ROWS)
        for batch in batches:
            for part in row_slices(batch, 0):
                rows, first = _rows_of_words(part.column(0))
                if len(rows) < 2:
                    continue
                same_text = np.ones(len(rows) - 1, np.bool_)
                bounds = first[1:-1] - 1
                same_text[bounds[(bounds >= 0) & (bounds < len(same_text))]] = False
                left, right = rows[:-1][same_text], rows[1:][same_text]
                counts += np.bincount(rows, minlength=ROWS)
                for word, neighbour in ((left, right), (right, left)):
                    for d in range(DIMENSIONS):
                        at = index[neighbour, d]
                        used = np.flatnonzero(at)
                        total[:, d] += np.bincount(word[used], at[used], ROWS)
        table = np.concatenate((total, counts[:, None]), axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(slabs), pa.int32()),
             pa.array([part.astype(np.float32).tobytes() for part in np.split(table, slabs)])],
            ["slab", "sums"])

    def add(key, table):
        total = sum(np.frombuffer(sums.as_py(), np.float32).astype(np.float64)
                    for sums in table.column("sums"))
        return pa.table({"slab": pa.array([key[0].as_py()], pa.int32()),
                         "sums": pa.array([total.tobytes()])})

    schema = "slab int, sums binary"
    parts = docs.select(text).mapInArrow(gather, schema).groupBy("slab").applyInArrow(add, schema)
    slabs_found = sorted((row.slab, bytes(row.sums)) for row in parts.collect())
    table = np.zeros((ROWS, DIMENSIONS + 1))
    if slabs_found:
        table = np.frombuffer(b"".join(sums for _, sums in slabs_found)).reshape(ROWS, -1)
    context = table[:, :-1]
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return (context / np.maximum(length, 1e-9) + index_vectors()).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray, text: str = "text",
                     out: str = "vector") -> DataFrame:
    """Add the mean vector of each text's words; null, empty and blank texts get zeros."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(column):
        rows, first = _rows_of_words(column)
        counts = np.diff(first)
        pooled = np.zeros((len(counts), DIMENSIONS), np.float32)
        full = np.flatnonzero(counts)
        if len(full):
            table = shared.value
            for d in range(DIMENSIONS):
                pooled[full, d] = np.add.reduceat(table[:, d][rows], first[full]) / counts[full]
        return [pa.FixedSizeListArray.from_arrays(pa.array(pooled.reshape(-1)), DIMENSIONS)
                .cast(pa.list_(pa.float32()))]

    return with_columns(docs, text, {out: T.ArrayType(T.FloatType())}, pool)


@dataclass
class Network:
    """Two-layer network with a calibrated output."""

    shift: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.maximum((x - self.shift) / self.scale @ self.hidden + self.hidden_bias, 0)
        return inner @ self.output + self.output_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 3e-3,
          seed: int = 0) -> Network:
    """Fit the network by Adam; every fifth row is kept for the temperature."""
    random = np.random.default_rng(seed)
    if len(y) == 0:
        x, y = np.zeros((1, DIMENSIONS)), np.ones(1)
    fit = np.arange(len(y)) % 5 != 4
    net = Network(x.mean(0), x.std(0) + 1e-3, random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)),
                  np.zeros(hidden), random.normal(0, hidden ** -0.5, hidden), 0.0)
    xs, ys = (x[fit] - net.shift) / net.scale, y[fit]
    params = [net.hidden, net.hidden_bias, net.output, np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(ys)), max(1, len(ys) // 128)):
            a, b = xs[rows], ys[rows]
            inner = np.maximum(a @ params[0] + params[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ params[2] + params[3], -30, 30))) - b) / len(b)
            back = np.outer(error, params[2]) * (inner > 0)
            gradients = [a.T @ back + 1e-4 * params[0], back.sum(0), inner.T @ error, error.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(params, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.output_bias = float(params[3][0])
    kept = ~fit if (~fit).any() else fit
    logits, target = net.logits(x[kept]), y[kept]
    choices = np.geomspace(0.25, 8, 41)
    loss = [np.mean(np.logaddexp(0, -(2 * target - 1) * logits / t)) for t in choices]
    net.temperature = float(choices[int(np.argmin(loss))])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", out: str = "score", most_labelled: int = 30_000) -> DataFrame:
    """Add the probability that a text is of good quality, learned from ``labels``.

    ``labels`` holds ``doc_id`` and a 0/1 column; documents of ``docs`` it does not name
    are scored as well. Word vectors come from all of ``docs``. The network sees at most
    ``most_labelled`` labelled documents, chosen by a hash of their id. Null and empty
    texts are scored as texts without words. Without any label all scores are near 1.
    Other columns stay, except one named ``out``, which is replaced.
    """
    from shoplake.session import materialize

    vectors = word_vectors(docs, text)
    vector = unused_name(docs, "vector")
    pooled = materialize(document_vectors(docs, vectors, text, out=vector).drop(text))
    known = labels.where(F.col(label).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
    labelled = pooled.select(F.col(doc_id).alias("id"), F.col(vector).alias("vector")).join(known, "id")
    # About twice as many rows as needed pass the hash, however many there are.
    place, share = F.xxhash64("id"), 2 * most_labelled / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(place <= int(share * (2**64 - 1)) - 2**63)
    sample = labelled.orderBy(place, "id").limit(most_labelled).collect()
    x = np.array([row.vector for row in sample], np.float64).reshape(-1, DIMENSIONS)
    net = train(x, np.array([row.label for row in sample]))

    def score(column):
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
        return [pa.array(net.probability(values.astype(np.float64)))]

    return with_columns(pooled, vector, {out: T.DoubleType()}, score).drop(vector)
