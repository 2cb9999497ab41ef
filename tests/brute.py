"""Brute-force Python versions of the export-line parsing, for tests.

They read the lines with Python's csv module, one file at a time, and apply the rules
of the ingest directly; no Spark is involved.
"""

from __future__ import annotations

import csv
import datetime as dt
import fnmatch
import math
import re

COLUMNS = ("event_time", "event_type", "product_id", "category_id", "category_code", "brand",
           "price", "user_id", "user_session")


def files_of(rows):
    files = {}
    for name, no, line in rows:
        files.setdefault(name, []).append((no, line))
    return {k: sorted(v) for k, v in files.items()}


def _clean(line: str) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    return line[1:] if line.startswith("\ufeff") else line


def _fields(text: str):
    return next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True))


def _ts(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", v):
        return None
    try:
        return dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _int(v):
    if v is None or not re.fullmatch(r"[+-]?\d+", v):
        return None
    x = int(v)
    return x if -2**63 <= x < 2**63 else None


def _dec(v):
    if v is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v):
        return None
    x = float(v)
    return x if math.isfinite(x) else None


def ingest(rows, pattern="2024-*.csv"):
    """(good rows, bad (file, line_no)) of the export lines, as the ingest defines them."""
    good, bad = [], []
    for name, lines in files_of(rows).items():
        if not fnmatch.fnmatchcase(name, pattern):
            continue
        header_text = _clean(lines[0][1])
        header = _fields(header_text)
        for no, raw in lines:
            text = _clean(raw)
            if text == "" or text == header_text:
                continue
            f = [x if x != "" else None for x in _fields(text)]
            val = {c: (f[header.index(c)] if c in header and header.index(c) < len(f) else None)
                   for c in COLUMNS}
            t = _ts(val["event_time"])
            ok = (len(f) == 9 and t is not None and _int(val["product_id"]) is not None
                  and _int(val["category_id"]) is not None
                  and (val["user_id"] is None or _int(val["user_id"]) is not None)
                  and (val["price"] is None or _dec(val["price"]) is not None))
            if ok:
                good.append((name, no, t, val["event_type"], _int(val["product_id"]),
                             _int(val["category_id"]), val["category_code"], val["brand"],
                             _dec(val["price"]), _int(val["user_id"]), val["user_session"]))
            else:
                bad.append((name, no))
    return good, bad
