"""Repeated ids, nulls, empty tables and clashing column names, and overlaps by brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplake.llm import (bpe, contamination, factors, language, near_text, near_vectors, quality, suffixes,
                          token_files)
from test_text_operators import made_up_texts, near_groups, vocabulary


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def overlaps(text, items, width=10):
    """Words of a text in passages of the items, and the ids of items with one."""
    words, hit, names = words_of(text), set(), set()
    for name, body in items:
        item = words_of(body)
        size = min(width, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("part_bytes", [1 << 24, 500])
def test_overlaps_equal_brute_force_however_large_the_benchmark(spark, part_bytes):
    """Made-up texts, two with one id; the items are cut from them, repeated, short or empty."""
    texts = made_up_texts(60)
    rows = [(i // 2 * 2, text) for i, text in enumerate(texts)]
    draw, items = random.Random(1), []
    for i in range(0, 60, 3):
        words = texts[i].split()
        at = draw.randrange(len(words) or 1)
        items.append((i, " ".join(words[at:at + draw.choice([3, 12, 30])]).replace("er", "ER")))
    items += [(100, items[0][1]), (101, None), (102, ""), (103, " , ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_overlaps(docs, benchmark, part_bytes=part_bytes).withColumn(
        "n_hit", contamination.hit_words("runs"))
    found = sorted((r.doc_id, (r.n_words, r.n_hit, sorted(r["items"]))) for r in found.collect())
    assert found == sorted((i, overlaps(text, items)) for i, text in rows)


def test_members_of_a_large_group_meet_texts_outside_it(spark):
    """Made-up words: 150 near copies of one text, and chains that lead away from some of them."""
    draw = random.Random(8)
    salad = lambda k: [f"w{draw.randrange(10**6)}" for _ in range(k)]
    text, texts = salad(200), []
    for i in range(150):
        texts.append(text[:])
        texts[-1][draw.randrange(200)] = f"own{i}"
    for i in range(0, 60, 6):
        texts.append(texts[i][:-18] + salad(18))
        texts.append(texts[-1][14:] + salad(14))
    texts = [" ".join(words) for words in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id)
             for row in near_text.near_duplicate_groups(table).collect()}
    assert found == near_groups(texts)


def test_clashing_columns_pass_through(spark):
    names = ("_block", "_labelled", "_label", "_vector", "vector", "label")
    rows = [(i, f"one two three {i} " * 20, *names) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    for found in (suffixes.remove_repeats(docs), factors.remove_repeated_words(docs), quality.score_quality(docs, labels)):
        assert [tuple(row) for row in found.select(*names).distinct().collect()] == [names]
        assert found.count() == 12


def test_nulls_and_repeated_ids_keep_their_rows(spark):
    texts = [None, "", " ", "12 !", "a text with words"] * 2
    docs = spark.createDataFrame([(i % 5, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels).collect()
    assert len(scored) == 10 and all(0 <= row.score <= 1 for row in scored)
    known = language.predict_language(docs.drop("lang"), docs).collect()
    assert sorted((row.doc_id, row.lang_pred) for row in known) == sorted(
        (i % 5, "en" if i % 5 == 4 else "und") for i in range(10))


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), str(tmp_path / "ids"), end_id=2)
    for found in (contamination.find_overlaps(docs, items), language.predict_language(docs, docs),
                  quality.score_quality(docs, labels), near_vectors.linked_vectors(vectors),
                  bpe.encode_texts(docs, vocabulary("byte_bpe_50k.tiktoken")),
                  token_files.read_token_files(spark, str(tmp_path / "ids"))):
        assert found.count() == 0
