"""How often each term of a corpus occurs, counted by the tasks before anything is shuffled."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import ship_code

#: Different terms that a task counts before it hands them on, and bytes of text at a time.
_HELD, _PIECE = 200_000, 1 << 20


def folding_table(term_bytes: np.ndarray) -> bytes:
    """For ``bytes.translate``: lower-cases A-Z and turns bytes that are in no term into spaces."""
    return bytes(b + 32 if 65 <= b <= 90 else b if term_bytes[b] else 32 for b in range(256))


def _terms(text: bytes, table: bytes):
    """The terms of a text, a piece of it at a time."""
    text, start = text.translate(table), 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_counts(docs: DataFrame, term_bytes: np.ndarray, groups: list[str], text: str = "text") -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each ``term`` in each group of documents.

    Terms are runs of the bytes that ``term_bytes`` marks, which all bytes beyond ASCII have
    to be, with A-Z lower-cased. ``groups`` names string columns. Null texts have no terms.
    """
    ship_code(docs.sparkSession)
    table, names = folding_table(term_bytes), [*groups, "term", "n", "docs"]

    def as_batches(counts):
        for group, (uses, holders) in counts.items():
            arrays = [pa.repeat(pa.scalar(value, pa.string()), len(uses)) for value in group]
            arrays += [pa.array(list(uses), pa.binary()).cast(pa.string()), pa.array(list(uses.values()), pa.int64()),
                       pa.array(list(map(holders.__getitem__, uses)), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names)
        counts.clear()

    def count(batches):
        counts, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for row in range(len(batch)):
                uses, holders = counts[tuple(column[row].as_py() for column in batch.columns[:-1])]
                seen, before = set(), len(uses)
                for terms in _terms(batch.columns[-1][row].as_buffer().to_pybytes(), table):
                    uses.update(terms)
                    seen.update(terms)
                holders.update(seen)
                held += len(uses) - before
                if held > _HELD:
                    yield from as_batches(counts)
                    held = 0
        yield from as_batches(counts)

    texts = docs.where(F.col(text).isNotNull()).select(*groups, F.col(text).cast("binary"))
    schema = ", ".join([f"`{name}` string" for name in groups] + ["term string, n long, docs long"])
    return texts.mapInArrow(count, schema).groupBy(*groups, "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
