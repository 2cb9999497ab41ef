"""Personal data, and the terms beside it that would give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Masking them is not
enough where a name or an account number keeps turning up next to one of them: whoever
reads the term then knows the value. The corpus tells how much a term reveals, by the share
of the value's information that it holds. Terms above a threshold go as well.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.arrays import LETTERS_DIGITS, row_slices
from shoplake.llm.terms import term_counts
from shoplake.session import materialize, ship_code

#: Kinds of personal data, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term")
#: A match can only begin where a run of its first characters does, or where the one before
#: ended; a run that fails once fails from each of its characters. So no text takes longer
#: than its length.
_PATTERNS = {
    "email": regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NOT_DIGIT = regex.compile("[^0-9]+")
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++")
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
#: Bytes of rows of masked terms that are small enough to send to every executor.
_BROADCAST_BYTES = 64 << 20


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part := number.lstrip("0")) < 4 and int(part or 0) <= 255 for number in found.split("."))
    digits = _NOT_DIGIT.sub("", found)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def personal_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each piece of personal data, in code points and in order."""
    return sorted(((*match.span(), kind) for kind, pattern in _PATTERNS.items()
                   if (kind != "email" or "@" in text) and (kind != "phone" or "+" in text)
                   for match in pattern.finditer(text) if _valid(kind, match[0])),
                  key=lambda span: (span[0], KINDS.index(span[2])))


def _neighbours(text: str, spans: list, near: int):
    """Each value in a text with the terms up to ``near`` words before or after it."""
    covered = bytearray(len(text))
    for start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    words = [m.span() for m in _WORD.finditer(text) if not any(covered[m.start():m.end()])]
    starts, at = [start for start, _ in words], 0
    for start, end, kind in spans:
        while at < len(starts) and starts[at] < start:
            at += 1
        terms = [text[a:b].translate(_LOWER) for a, b in words[max(0, at - near):at + near]]
        value = text[start:end].translate(_LOWER) if kind in ("email", "ip") else _NOT_DIGIT.sub("", text[start:end])
        yield f"{kind}:{value}", terms


def _mentions(texts: DataFrame, near: int) -> DataFrame:
    """One row for each value of each text and each term near it there, and one without a term.

    ``place`` stands for the words around: it is the same in all copies of a passage.
    """

    def find(batches):
        for batch in batches:
            for part in row_slices(batch, 1):
                rows = []
                for key, text in zip(*(column.to_pylist() for column in part.columns)):
                    spans, pairs = personal_spans(text), {}
                    for entity, terms in _neighbours(text, spans, near) if spans else ():
                        for term in (None, *terms):
                            pairs.setdefault((entity, term), " ".join(terms))
                    rows += [(key, entity, term, place) for (entity, term), place in pairs.items()]
                columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns],
                                                 ["text_key", "entity", "term", "place"])

    return texts.mapInArrow(find, "text_key string, entity string, term string, place string").withColumn(
        "place", F.xxhash64("place"))


def revealing_terms(texts: DataFrame, mentions: DataFrame, least: float) -> DataFrame:
    """Pairs of ``entity`` and ``term`` where the term discloses at least ``least`` of the entity.

    A value in ``v`` of all ``N`` texts holds ``log(N / v)`` of information. Of that, a term
    leaves open ``log(t / b)`` where ``t`` texts have the term and ``b`` of these have both.
    A term must be near the value in two different passages, so that copies prove nothing.
    """
    both = mentions.where(F.col("term").isNotNull()).groupBy("entity", "term").agg(
        F.count("*").alias("both"), F.min("place").alias("first"), F.max("place").alias("last"))
    both = materialize(both.where("first <> last").drop("first", "last"))
    if both.isEmpty():
        return both.select("entity", "term")
    holders = term_counts(texts, LETTERS_DIGITS, []).select("term", F.col("docs").alias("holders"))
    known = mentions.where(F.col("term").isNull()).groupBy("entity").agg(F.count("*").alias("texts"))
    information = F.log(F.lit(float(texts.count())) / F.col("texts"))
    left_open = F.log(F.col("holders") / F.col("both"))
    pairs = both.join(holders, "term").join(known, "entity")
    return pairs.where(left_open <= (1 - least) * information).where(information > 0).select("entity", "term")


def _masked(text: str, spans: list) -> str:
    """The text with personal data named by kind; terms lose their digits, or go whole."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            found = text[start:end]
            general = regex.sub("[0-9]", "#", found)
            shown = f"[{kind.upper()}]" if kind != "term" else general if general != found else "[...]"
            parts += [text[done:start], shown]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame, least: float = 0.9, near: int = 8, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Find and mask personal data and the terms that disclose it.

    A term goes from a text that has it within ``near`` words of a value if the term alone
    gives at least the share ``least`` of that value's information; see
    :func:`revealing_terms`. Returns one row per document: ``doc_id``, ``spans`` (``kind``,
    ``start`` and ``end`` in code points, by start) and ``masked``, the text in which values
    are replaced by their kind, terms with digits by their shape, and other terms by dots.

    Texts without personal data stay as they are. A null text has no spans and stays null.
    Repeated rows are documents of their own. An empty table gives no rows.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    texts = docs.where(F.col("text").isNotNull())
    mentions = materialize(_mentions(texts.select(F.md5("text").alias("text_key"), "text"), near))
    pairs = revealing_terms(texts, mentions, least)
    hidden = materialize(mentions.join(pairs, ["entity", "term"]).groupBy("text_key").agg(
        F.collect_set("term").alias("hidden")))
    size = hidden.agg(F.sum(F.octet_length(F.array_join("hidden", " ")) + 100)).first()[0] or 0
    if size:
        few = F.broadcast(hidden) if size <= _BROADCAST_BYTES else hidden
        docs = docs.join(few, F.md5("text") == F.col("text_key"), "left")
    else:
        docs = docs.withColumn("hidden", F.lit(None).cast("array<string>"))

    def mask(batches):
        for batch in batches:
            for part in row_slices(batch, 1):
                found, masked = [], []
                for value, terms in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    spans = personal_spans(value or "")
                    if terms:
                        terms, covered = set(terms), bytearray(len(value))
                        for start, end, _ in spans:
                            covered[start:end] = b"\1" * (end - start)
                        spans = sorted(spans + [
                            (*m.span(), "term") for m in _WORD.finditer(value)
                            if m[0].translate(_LOWER) in terms and not any(covered[m.start():m.end()])],
                            key=lambda span: (span[0], KINDS.index(span[2])))
                    found.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
                    masked.append(value and _masked(value, spans))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found, span_type), pa.array(masked, pa.string())],
                    ["doc_id", "spans", "masked"])

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    schema = T.StructType([
        docs.schema["doc_id"],
        T.StructField("spans", T.ArrayType(T.StructType([
            T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType())]))),
        T.StructField("masked", T.StringType())])
    return docs.select("doc_id", "text", "hidden").mapInArrow(mask, schema)
