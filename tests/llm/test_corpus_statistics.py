"""Source divergence, personal data and target resampling against brute force, on made-up texts."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.llm import disclosure, divergence, resampling

LETTERS = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_rows(n=150, seed=5):
    """Documents of uneven sources, with copies, nulls, blanks and one long text."""
    draw = random.Random(seed)
    words = ["The", "of", "año", "ÉTÉ", "x1y", "b2b", "日本", "it's", "42"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = []
    for i in range(n):
        text = " ".join(draw.choice(words[:draw.randint(1, len(words))]) for _ in range(draw.randint(0, 60)))
        rows.append((i, text, draw.choice(["en", "fr", None]), draw.choice(["a", "a", "a", "b", "c", None])))
    rows += [(n, None, "en", "only null"), (n + 1, "", "xx", "s"), (n + 2, "lonely", "xx", "t"), (n + 3, "ab " * 40_000, "fr", "b")]
    return rows + [(n + 4 + i, *rows[i][1:]) for i in range(0, n, 10)]


def table(spark, rows):
    wide = [(*row, "clash", 1.5) for row in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, lang string, source string, "
                                 "term string, rank double").repartition(3)


def expected_audit(rows, least_docs, most_terms):
    uses, holders = {}, {}
    for _, text, lang, source in rows:
        terms = Counter(LETTERS.findall(lowered(text)))
        uses.setdefault((lang or "", source or ""), Counter()).update(terms)
        holders.setdefault(lang or "", Counter()).update(terms.keys())
    out = set()
    for lang, held in holders.items():
        kept = [term for term, n in held.items() if n >= least_docs]
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept}
        whole = sum((c for (other, _), c in uses.items() if other == lang), Counter())
        shares, q_lang = {s: share(c) for (other, s), c in uses.items() if other == lang}, share(whole)
        for source, p in shares.items():
            pairs = [(other, sum((p[t] - q[t])**2 // q[t] for t in kept)) for other, q in shares.items() if other != source]
            terms = [(t, (p[t] - q_lang[t])**2 // q_lang[t]) for t in kept
                     if uses[lang, source][t] and p[t] > q_lang[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, most_terms)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ordered[:most], 1)}
    return out


@pytest.mark.parametrize("least_docs, most_terms", [(3, 200), (1, 5), (1000, 5)])
def test_sources_diverge_as_counted_by_hand(spark, least_docs, most_terms):
    rows = made_up_rows()
    found = divergence.audit_sources(table(spark, rows), least_docs, most_terms).collect()
    assert {tuple(row) for row in found} == expected_audit(rows, least_docs, most_terms)
    assert len(found) == len({tuple(row) for row in found})


def test_shares_stay_exact_for_huge_counts(spark):
    count, total = 9_000_000_000_000, 90_000_000_000_001
    found = spark.sql(f"SELECT {count} AS n, {total} AS total, 7L AS terms")
    share = found.select(divergence._share(found.n, found.total, found.terms)).first()[0]
    assert share == 1 + 10**9 * (count + 1) // (total + 7)


def expected_draw(rows, target, percent=25, least_words=20, buckets=10_000):
    def features(text):
        words = WORDS.findall(lowered(text))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in (1, 2) for i in range(len(words) - n + 1)]

    corpus, wanted = Counter(), Counter()
    for row in rows:
        corpus.update(features(row[1])[1])
    for text in target:
        wanted.update(features(text)[1])
    s_all, t_all, out = corpus.total(), wanted.total(), []
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
    for doc_id, text, *_ in rows:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, words >= least_words])
    drawn = sorted((row for row in out if row[4]), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: i for i, row in enumerate(drawn[:len(drawn) * percent // 100], 1)}
    return {(*row[:4], ranks.get(row[0])) for row in out}


def test_draw_equals_brute_force(spark):
    rows, target = made_up_rows(), ["The año of wa wb, wc!", None, "", "Wz wz"]
    benchmark = spark.createDataFrame([(text,) for text in target], "text string")
    found = resampling.resample_like(table(spark, rows), benchmark).collect()
    assert {tuple(row) for row in found} == expected_draw(rows, target)
    assert len(found) == len(rows)


@pytest.mark.parametrize("longest", [1, 2, 3])
@pytest.mark.parametrize("text", ["", " ", "One", "a b", "A,b  c\x00d", "é 1 é 1 é"])
def test_ngrams_are_runs_of_words(text, longest):
    words = WORDS.findall(lowered(text))
    expected = [crc32(" ".join(words[i:i + n]).encode()) % 97
                for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    n_words, found = resampling.ngram_buckets(text.encode(), resampling.ngram_pattern(longest), 97)
    assert n_words == len(words) and sorted(found.tolist()) == sorted(expected)


# Patterns as a reader would write them, without care for long texts.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def luhn(digits):
        return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    spans = [(m.start(), m.end(), kind) for kind, p in PLAIN.items() for m in re.finditer(p, text) if valid(kind, m[0])]
    return sorted(spans, key=lambda s: (s[0], list(PLAIN).index(s[2])))


@settings(max_examples=3000, deadline=None)
@given(st.one_of(st.text("a.@-_1 "), st.text("01. -+", min_size=12), st.text("+()5 .-", min_size=10),
                 st.lists(st.sampled_from(["4111 1111-1111 1111", "a.b@c.de", "_x@y.z-", "10.0.0.255", ".300", "+49 (0)30 123-4567",
                                           " ", "-", "1", "é"])).map("".join)))
def test_patterns_find_what_plain_ones_find(text):
    assert disclosure.personal_spans(text) == plain_spans(text)


def test_long_runs_take_no_longer_than_their_length():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1 " * 100_000, "a@" * 150_000, "1 " * 150_000):
        disclosure.personal_spans(text)


def test_terms_that_give_a_value_away_are_masked(spark):
    # Made-up people and numbers: "zorblatt" and "room77" only ever stand by one address.
    draw = random.Random(1)
    filler = lambda n: " ".join(draw.choice(["please", "write", "to", "us", "about", "orders"]) for _ in range(n))
    rows = [(i, filler(30)) for i in range(300)]
    rows += [(300 + i, f"{filler(9)} Zorblatt, room77: z@mail.example {filler(9)}") for i in range(4)]
    rows += [(304, "Zorblatt wrote this."), (305, None), (306, ""), (307, "One-off Quux q@mail.example")]
    rows += [(308, "Copied Flimm f@mail.example today")] * 5
    found = disclosure.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    by_id = {row.doc_id: row for row in found}
    for i in range(300, 304):
        assert " [...], room##: [EMAIL] " in by_id[i].masked
        assert [s.kind for s in by_id[i].spans] == ["term", "term", "email"]
    texts = dict(rows)
    for i in [*range(300), 304, 305, 306]:
        assert by_id[i].masked == texts[i] and by_id[i].spans == []
    assert by_id[307].masked == "One-off Quux [EMAIL]"
    assert by_id[308].masked == "Copied Flimm [EMAIL] today"


def test_empty_tables_give_no_rows(spark):
    docs = table(spark, []).limit(0)
    assert divergence.audit_sources(docs).count() == 0
    assert disclosure.mask_personal_data(docs).count() == 0
    assert resampling.resample_like(docs, docs).count() == 0
