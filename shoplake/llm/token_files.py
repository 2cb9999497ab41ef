"""Token ids of a corpus in compact files, in document order, and back.

Each row of the written Parquet files is a page: the ids of consecutive documents in
patched frame-of-reference blocks. A block stores its smallest id, the differences to it
at a bit width that fits most of them, and the few larger differences as exceptions. A
page lists where each block starts, so that one block can be read alone.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.arrays import kept, row_slices
from shoplake.llm.bpe import PieceMemo, read_vocabulary
from shoplake.session import ship_code

BLOCK = 512
#: Share of a block's values that the chosen bit width has to fit.
FITTING = 0.95
PAGE_IDS = 1 << 18

_PAGE = ("file_no int, page_no int, ids_before long, n_ids long, doc_ids array<{kind}>, "
         "doc_ends array<long>, payload binary")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values of ``width`` bits as ``width`` 64-bit words each."""
    words = np.zeros((width, len(values)), np.uint64)
    for i, column in enumerate(np.ascontiguousarray(values.T)):
        word, shift = divmod(i * width, 64)
        words[word] |= column << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(words.T)
    out = np.empty((64, words.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[i] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            out[i] |= words[word + 1] << np.uint64(64 - shift)
    out &= np.uint64((1 << width) - 1)
    return out.T


def encode_page(ids: np.ndarray) -> bytes:
    """Ids (unsigned 32-bit) as patched frame-of-reference blocks of ``BLOCK`` values."""
    n = len(ids)
    if n == 0:
        return np.zeros(2, np.uint32).tobytes()
    blocks = -(-n // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1], np.uint32)
    values[:n] = ids
    values = values.reshape(blocks, BLOCK)
    least = values.min(axis=1)
    values = values - least[:, None]
    fitting = np.partition(values, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1]
    width = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    row, place = np.nonzero(values >> width.astype(np.uint32)[:, None])
    outliers = values[row, place]
    values[row, place] = 0
    starts = np.concatenate(([0], np.cumsum(width.astype(np.int64) * (BLOCK // 64)))).astype(np.uint32)
    words = np.empty(int(starts[-1]), np.uint64)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        packed = _pack(values[same].reshape(-1, 64).astype(np.uint64), int(w))
        into = starts[same].astype(np.int64)[:, None] + np.arange(int(w) * (BLOCK // 64))
        words[into] = packed.reshape(len(same), -1)
    counts = np.bincount(row, minlength=blocks).astype(np.uint16)
    parts = (np.array([n, blocks], np.uint32), least, starts, words, outliers,
             counts, place.astype(np.uint16), width)
    return b"".join(part.tobytes() for part in parts)


class Page:
    """A written page; ``block(i)`` decodes one block, ``ids()`` all."""

    def __init__(self, payload: bytes):
        self.n, self.blocks = map(int, np.frombuffer(payload, np.uint32, 2))
        at = 8

        def take(kind, count):
            nonlocal at
            part = np.frombuffer(payload, kind, count, at)
            at += part.nbytes
            return part

        if self.blocks:
            self.least = take(np.uint32, self.blocks)
            self.starts = take(np.uint32, self.blocks + 1).astype(np.int64)
            self.words = take(np.uint64, int(self.starts[-1]))
            n_outliers = (len(payload) - at - 3 * self.blocks) // 6
            self.outliers = take(np.uint32, n_outliers)
            self.outlier_ends = np.cumsum(take(np.uint16, self.blocks), dtype=np.int64)
            self.places = take(np.uint16, n_outliers)
            self.width = take(np.uint8, self.blocks)

    def _decode(self, first: int, last: int) -> np.ndarray:
        out = np.zeros((last - first, BLOCK), np.uint32)
        width = self.width[first:last]
        for w in np.unique(width[width > 0]):
            same = np.flatnonzero(width == w)
            length = int(w) * (BLOCK // 64)
            words = self.words[self.starts[first + same][:, None] + np.arange(length)]
            out[same] = _unpack(words.reshape(-1, int(w)), int(w)).reshape(-1, BLOCK)
        begin = self.outlier_ends[first - 1] if first else 0
        end = self.outlier_ends[last - 1]
        row = np.searchsorted(self.outlier_ends, np.arange(begin, end), side="right") - first
        out[row, self.places[begin:end]] = self.outliers[begin:end]
        out += self.least[first:last, None]
        return out.reshape(-1)

    def block(self, i: int) -> np.ndarray:
        return self._decode(i, i + 1)[:self.n - i * BLOCK]

    def ids(self) -> np.ndarray:
        return self._decode(0, self.blocks)[:self.n] if self.blocks else np.zeros(0, np.uint32)


class LibraryEncoder(PieceMemo):
    """Encodes texts with the tokenizers library, each distinct piece of text once."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.encode_special_tokens = True

        def encode(new):
            found = tokenizer.encode_batch_fast([piece.decode("utf-8") for piece in new],
                                                add_special_tokens=False)
            return (encoding.ids for encoding in found)

        super().__init__(encode, most=1_000_000)


def _library_encoder(definition: bytes) -> LibraryEncoder:
    return kept(("tokenizer", zlib.crc32(definition)), lambda: LibraryEncoder(definition))


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of all texts to ``path`` in ascending order of ``doc_id``.

    ``end_id`` follows each document's ids, so that null and empty texts have one id.
    Rows that share a ``doc_id`` stay next to each other. Other columns are ignored. An
    existing ``path`` is an error.
    """
    ship_code(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    kind = docs.schema[doc_id].dataType.simpleString()

    def write(batches):
        encoder, end = _library_encoder(definition.value), np.array([end_id], np.uint32)
        file_no, page_no, before = TaskContext.get().partitionId(), 0, 0
        keys, ids, held = [], [], 0

        def page():
            nonlocal page_no, before, keys, ids, held
            values = np.concatenate(ids)
            row = {"file_no": [file_no], "page_no": [page_no], "ids_before": [before],
                   "n_ids": [len(values)], "doc_ids": [keys],
                   "doc_ends": [np.cumsum([len(i) for i in ids]).tolist()],
                   "payload": [encode_page(values)]}
            page_no, before = page_no + 1, before + len(values)
            keys, ids, held = [], [], 0
            return pa.RecordBatch.from_pydict(row, schema=arrow)

        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema([
                ("file_no", pa.int32()), ("page_no", pa.int32()), ("ids_before", pa.int64()),
                ("n_ids", pa.int64()), ("doc_ids", pa.list_(batch.schema.field(0).type)),
                ("doc_ends", pa.list_(pa.int64())), ("payload", pa.binary())])
            for part in row_slices(batch, 1):
                found, ends = encoder.encode(part.column(1))
                for key, a, b in zip(part.column(0).to_pylist(), ends, ends[1:]):
                    keys.append(key)
                    ids += [np.concatenate((found[a:b], end))]
                    held += len(ids[-1])
                    if held >= PAGE_IDS:
                        yield page()
        if ids:
            yield page()

    ordered = docs.select(F.col(doc_id).alias("k"), F.col(text).alias("t"))
    ordered = ordered.repartitionByRange(F.col("k")).sortWithinPartitions("k")
    ordered.mapInArrow(write, _PAGE.format(kind=kind)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before this one. ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    ship_code(spark)
    pages = spark.read.parquet(path)
    kind = pages.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                file_no, before, keys, ends, payload = (batch.column(i)[row] for i in range(5))
                values = Page(payload.as_py()).ids()
                ends = np.array(ends.as_py())
                starts = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file_no.as_py()] * len(ends), pa.int32()), keys.values,
                     pa.array(starts + before.as_py()),
                     pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["file_no", "doc_id", "start", "ids"])

    docs = pages.select("file_no", "ids_before", "doc_ids", "doc_ends", "payload").mapInArrow(
        read, f"file_no int, doc_id {kind}, start long, ids binary")
    # One row per file: files are as many as the partitions they were written from.
    sizes = pages.groupBy("file_no").agg(F.sum("n_ids").alias("n")).collect()
    before, entries = 0, []
    for file_no, n in sorted((row.file_no, row.n) for row in sizes):
        entries.append((file_no, before))
        before += n
    starts = spark.createDataFrame(entries, "file_no int, file_start long")
    return (docs.join(F.broadcast(starts), "file_no")
            .select("doc_id", (F.col("start") + F.col("file_start")).alias("start"), "ids"))
