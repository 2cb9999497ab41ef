"""Language of a text by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text; each filter keeps
its strongest response in the window, and a softmax layer turns those into languages. A
document's languages are averaged over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.arrays import flat_text, with_columns

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: Frequent bytes have a symbol each, all others share symbol 0.
SYMBOLS = 64


@dataclass
class Convolution:
    symbols: np.ndarray   # byte -> symbol
    weights: np.ndarray   # (place in the filter, symbol, filter)
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    languages: list[str]

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Filter responses to the first two and the last two places, by pair of symbols."""
        w = self.weights
        return tuple((w[i][:, None] + w[i + 1][None]).reshape(SYMBOLS ** 2, -1).astype(np.float32)
                     for i in (0, 2))

    def responses(self, windows: np.ndarray, tables) -> np.ndarray:
        """Response of every filter at every place of each window (windows, places, filters)."""
        padded = np.pad(windows, ((0, 0), (0, 3))).astype(np.int32)
        pairs = padded[:, :-1] * SYMBOLS + padded[:, 1:]
        out = tables[0][pairs[:, :WINDOW]]
        out += tables[1][pairs[:, 2:WINDOW + 2]]
        return out

    def logits(self, strongest: np.ndarray) -> np.ndarray:
        return np.maximum(strongest + self.bias, 0) @ self.output + self.output_bias


def windows_of(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray):
    """All texts in windows of ``WINDOW`` symbols, the last of a text filled up with 0.

    Returns the windows and the number of the first window of each text.
    """
    lengths = np.diff(offsets)
    first = np.concatenate(([0], np.cumsum(-(-lengths // WINDOW))))
    flat = np.zeros(int(first[-1]) * WINDOW, np.uint8)
    shift = np.repeat(first[:-1] * WINDOW - offsets[:-1], lengths)
    flat[np.arange(len(data)) + shift] = symbols[data]
    return flat.reshape(-1, WINDOW), first


def train(texts: list[bytes], labels: list[str], epochs: int = 12, rate: float = 0.01,
          seed: int = 0) -> Convolution:
    """Fit filters and softmax by Adam on the windows of labelled texts."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels)) or ["und"]
    counts = np.bincount(np.frombuffer(b"".join(texts), np.uint8), minlength=256)
    symbols = np.zeros(256, np.uint8)
    symbols[np.argsort(-counts, kind="stable")[:SYMBOLS - 1]] = np.arange(1, SYMBOLS)
    n_filters = FILTERS * len(WIDTHS)
    reach = np.repeat(WIDTHS, FILTERS)
    used = (np.arange(4)[:, None] < reach)[:, None, :]
    params = [random.normal(0, 0.3, (4, SYMBOLS, n_filters)) * used, np.zeros(n_filters),
              random.normal(0, 0.2, (n_filters, len(languages))), np.zeros(len(languages))]
    net = Convolution(symbols, *params, languages)
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    windows, first = windows_of(data, offsets, symbols)
    target = np.repeat([languages.index(x) for x in labels], np.diff(first)).astype(np.int64)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step, filters = 0, np.arange(n_filters)
    for _ in range(epochs if len(windows) else 0):
        for rows in np.array_split(random.permutation(len(windows)), max(1, len(windows) // 64)):
            response = net.responses(windows[rows], net.pair_tables())
            best = response.argmax(axis=1)
            strongest = np.take_along_axis(response, best[:, None], axis=1)[:, 0]
            inner = np.maximum(strongest + net.bias, 0)
            logits = inner @ net.output + net.output_bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ net.output.T * (inner > 0)
            grown = np.zeros_like(net.weights)
            padded = np.pad(windows[rows], ((0, 0), (0, 3)))
            for place in range(4):
                seen = padded[np.arange(len(rows))[:, None], best + place]
                np.add.at(grown[place], (seen, filters[None]), back)
            gradients = [grown * used, back.sum(0), inner.T @ error, error.sum(0)]
            step += 1
            for p, g, (m, v) in zip(params, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def _training_part(text: str, windows: int) -> Column:
    """The bytes of a text; of a long one ``windows`` windows, each from anywhere in it."""
    data, size = F.encode(text, "UTF-8"), F.octet_length(text)
    drawn = [F.substring(data, F.pmod(F.xxhash64(text, F.lit(i)), (size - WINDOW + 1).cast("long")).cast("int") + 1,
                         F.lit(WINDOW)) for i in range(windows)]
    return F.when(size <= windows * WINDOW, data).otherwise(F.concat(*drawn))


def predict_language(docs: DataFrame, labelled: DataFrame, text: str = "text", lang: str = "lang",
                     most_labelled: int = 4_000, sample_windows: int = 2) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every document.

    The network learns from the distinct texts of ``labelled`` with a language: at most
    ``most_labelled``, chosen by a hash of the text, of each ``sample_windows`` windows.
    Whole texts are classified. Null texts and texts without a letter are ``und`` with
    score 0. Columns of ``docs`` with the names of added ones are replaced.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    # About twice as many texts as needed pass the hash, however many there are.
    place = F.xxhash64(text)
    share = 2 * most_labelled / max(1, known.agg(F.approx_count_distinct(place)).first()[0])
    chosen = known.where(place <= int(min(1.0, share) * (2**64 - 1)) - 2**63) if share < 1 else known
    sample = (chosen.select(place.alias("h"), F.col(lang).alias("lang"), _training_part(text, sample_windows).alias("part"))
              .distinct().orderBy("h", "lang").limit(most_labelled).collect())
    net = train([bytes(row.part) for row in sample], [row.lang for row in sample])
    tables = net.pair_tables()

    def classify(column):
        windows, first = windows_of(*flat_text(column), net.symbols)
        strongest = [net.responses(windows[i:i + 64], tables).max(axis=1)
                     for i in range(0, len(windows), 64)]
        counts = np.diff(first)
        logits = np.zeros((len(counts), len(net.languages)))
        full = np.flatnonzero(counts)
        if len(full):
            each = net.logits(np.concatenate(strongest))
            logits[full] = np.add.reduceat(each, first[full], axis=0) / counts[full][:, None]
        likely = np.exp(logits - logits.max(1, keepdims=True))
        likely /= likely.sum(1, keepdims=True)
        best = likely.argmax(1)
        return [pa.array([net.languages[i] for i in best], pa.string()),
                pa.array(likely[np.arange(len(best)), best])]

    found = with_columns(docs, text, {"lang_pred": T.StringType(), "score": T.DoubleType()}, classify)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"),
                              "score": F.when(letters, F.col("score")).otherwise(0.0)})
