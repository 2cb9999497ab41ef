"""Text operators against brute force and public libraries, on small made-up texts."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest

from shoplake.llm import (bpe, contamination, factors, language, near_text, near_vectors, quality,
                          repeats, sharding, suffixes, token_files)

WORDS = "the of and tion er ing año ß日 it's 12 A, b. (x) über".split()


def made_up_texts(n=120, seed=3):
    """Random word salad with copies, shared passages, nulls, blanks and one long text."""
    draw = random.Random(seed)
    salad = lambda k: " ".join(draw.choice(WORDS) + draw.choice(["", "a", "re", "\n"]) for _ in range(k))
    passage = salad(60)
    texts = [salad(draw.randint(0, 150)) for _ in range(n)]
    for i in range(0, n, 5):
        texts[i] = texts[i][:200] + passage + texts[i][200:]
    for i in range(3, n, 9):
        texts[i] = texts[i - 3]
    for i in range(4, n, 11):
        texts[i] = texts[i - 4].replace("12", "13", 1)
    return texts + [None, "", " ", "\t\n", "short", "a" * 5000, salad(4000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string").repartition(3)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_equal_the_public_library_and_decode(docs):
    import tiktoken

    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = bpe.parse_ranks(file)
    public = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode_texts(docs, path, decoded="decoded").collect():
        assert row.token_ids == public.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), path, end_id=2)
    found = {row.doc_id: row for row in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in enumerate(made_up_texts()):
        ids = public.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i].start == start
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_pages_keep_outliers_and_single_blocks(n):
    ids = np.random.default_rng(n).integers(0, 300, n).astype(np.uint32)
    ids[::37] = 2**32 - 1
    page = token_files.Page(token_files.encode_page(ids))
    assert (page.ids() == ids).all()
    for block in range(page.blocks):
        assert (page.block(block) == ids[block * 512:(block + 1) * 512]).all()


def without_earlier_windows(parts, width):
    seen, out = {}, {}
    for i, items in enumerate(parts):
        gone = [False] * len(items)
        for s in range(len(items) - width + 1):
            if seen.setdefault(tuple(items[s:s + width]), i) < i:
                gone[s:s + width] = [True] * width
        out[i] = [x for x, g in zip(items, gone) if not g]
    return out


def small_blocks(monkeypatch, module):
    whole = module.into_blocks
    monkeypatch.setattr(module, "into_blocks", lambda d, i, t: whole(d, i, t, 20_000))


def test_repeated_bytes_go(docs, monkeypatch):
    small_blocks(monkeypatch, suffixes)
    expected = without_earlier_windows([(t or "").encode() for t in made_up_texts()], 50)
    for row in suffixes.remove_repeats(docs).collect():
        assert bytes(row.kept) == bytes(expected[row.doc_id])
    for row in suffixes.remove_repeats(docs, whole_characters=True).collect():
        bytes(row.kept).decode("utf-8")


def test_repeated_words_go(docs, monkeypatch):
    small_blocks(monkeypatch, factors)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in made_up_texts()]
    expected = without_earlier_windows(words, 13)
    for row in factors.remove_repeated_words(docs).collect():
        assert row.kept == " ".join(expected[row.doc_id])
        assert row.n_words - row.n_removed == len(expected[row.doc_id])


def near_groups(texts):
    """Number of shingles and smallest reachable text of each text, comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicate_groups_equal_brute_force(docs):
    found = {row.doc_id: (row.n_shingles, row.component_id)
             for row in near_text.near_duplicate_groups(docs).collect()}
    assert found == near_groups(made_up_texts())


def test_widely_shared_text_is_linked_with_longer_texts_around_it(spark):
    """Made-up words: each passage stands alone once and with 90 more words in 60 texts."""
    draw = random.Random(5)
    salad = lambda k: " ".join(f"w{draw.randrange(10**6)}" for _ in range(k))
    texts = []
    for passage in (salad(300), salad(300)):
        texts += [passage] + [f"{passage} {salad(90)}" for _ in range(60)]
    expected = near_groups(texts)
    assert len({group for _, group in expected.values()}) == 2
    table = spark.createDataFrame(list(enumerate(texts)) + [(len(texts), None)], "doc_id long, text string")
    found = {row.doc_id: (row.n_shingles, row.component_id)
             for row in near_text.near_duplicate_groups(table).collect()}
    assert found == expected | {len(texts): (0, len(texts))}


def test_benchmark_passages_are_found(spark, docs):
    passage = made_up_texts()[0].split()[5:30]
    items = [(1, " ".join(passage).upper() if " ".join(passage).isascii() else " ".join(passage)),
             (2, "nowhere to be found in any of these made up texts at all"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row.doc_id: row for row in contamination.find_overlaps(docs, benchmark).collect()}
    assert found[0]["items"] == ["1"] and found[0].longest_match >= 10
    assert all(row["items"] in ([], ["1"]) for row in found.values())
    left = {row.doc_id for row in contamination.decontaminate(docs, benchmark).collect()}
    assert left == {i for i, row in found.items() if not row.runs}


def test_shards_are_even_and_match_the_mixture(docs):
    rows = sharding.stratified_shards(docs, 4, carry=["source"]).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    for source in ("s0", "s1", "s2", None):
        counts = [sum(r.source == source and r.shard == s for r in rows) for s in range(4)]
        assert max(counts) - min(counts) <= 2


def test_close_vectors_are_linked(spark):
    random_state = np.random.default_rng(0)
    centres = random_state.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + random_state.normal(size=16) * 0.08).tolist(), i % 2) for i in range(200)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, rows[0][1], None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    found = {row.vec_id: row for row in near_vectors.linked_vectors(vectors).collect()}
    assert sum(found[i].n_links for i in range(200)) >= 0.9 * links.sum() > 0
    assert all(found[i].n_links <= links[i] for i in range(200))
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(200, 204))


def test_copies_of_a_vector_share_its_links(spark):
    """Three copies of one vector, two of a vector close to it, and one far from both."""
    near, far = [1.0, 0.2, 0.0], [0.0, 0.0, 1.0]
    rows = [(7, near), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.0]), (9, [1.0, 0.0, 0.0]), (2, near), (1, far)]
    vectors = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, label int")
    found = {row.vec_id: (row.n_links, row.component_id) for row in near_vectors.linked_vectors(vectors).collect()}
    assert found == {1: (0, 1)} | {i: (4, 2) for i in (2, 3, 4, 7, 9)}


def test_unrelated_vectors_seldom_share_a_cell():
    random_state = np.random.default_rng(2)
    one, other = random_state.normal(size=(2, 4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = other - (other * one).sum(1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    close = 0.93 * one + (1 - 0.93 ** 2) ** 0.5 * aside
    salt = np.zeros(4000, np.uint64)
    keys = near_vectors._cell_keys(one, salt, 0)

    def meeting(vectors):
        others = near_vectors._cell_keys(vectors, salt, 0)
        return np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(keys, others)])

    assert meeting(close) >= 0.98 and meeting(aside) < 0.01


def test_a_longer_vector_does_not_part_others(spark):
    """Copies of 100 vectors in two partitions, one of which also has a longer vector."""
    values = np.random.default_rng(1).normal(size=(100, 16)).tolist()
    rows = [(i, values[i % 100], 0) for i in range(200)] + [(200, [1.0] * 20, 0)]
    vectors = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2),
                                    "vec_id long, embedding array<double>, label int")
    found = {row.vec_id: (row.n_links, row.component_id)
             for row in near_vectors.linked_vectors(vectors).collect()}
    assert found == {i: (1, i % 100) for i in range(200)} | {200: (0, 200)}


def test_empty_tables_give_no_rows(docs, spark):
    none = docs.limit(0)
    assert suffixes.remove_repeats(none).count() == 0
    assert factors.remove_repeated_words(none).count() == 0
    assert near_text.near_duplicate_groups(none).count() == 0
    assert sharding.stratified_shards(none, 4).count() == 0


def data(spark, table):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{table}.parquet"))


def test_models_hold_on_documents_they_did_not_learn_from(spark):
    documents = data(spark, "documents").where("lang is not null")
    learned, held_out = documents.where("doc_id % 4 <> 0"), documents.where("doc_id % 4 = 0")
    found = language.predict_language(held_out, learned)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    labels = data(spark, "labels")
    scored = quality.score_quality(documents.select("doc_id", "text"), labels.where("doc_id % 4 <> 0"))
    checked = scored.join(labels.where("doc_id % 4 = 0"), "doc_id")
    assert checked.where("(score >= 0.5) = (quality = 1)").count() >= 0.9 * checked.count()


def test_only_combinations_that_can_join_groups_become_rows(spark):
    # Documents 1 to 3 are one group, 4 and 5 are on their own.
    values = {1: [10, 11, 20], 2: [10, 11, 21], 3: [10, 12, 22], 4: [30, 12, 23], 5: [30, 31, 24]}
    combined = spark.createDataFrame([(i, 1, v) for i, v in values.items()], "id long, common long, values array<long>")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "id long, group long")
    left = near_text._able_to_join(combined, groups, 1, 3).collect()
    assert {row.id: row["values"] for row in left} == {1: [], 2: [], 3: [12], 4: [30, 12], 5: [30]}
    assert {row.id: row.group for row in left} == {1: 1, 2: 1, 3: 1, 4: None, 5: None}


def test_lists_are_written_out_only_if_a_member_outside_can_be_alike(spark, monkeypatch):
    # Made-up texts: 1 and 2 are one group. 5 has nothing in common with them, 6 nearly all, in spite of one list.
    common = " ".join(f"w{i}" for i in range(40))
    texts = {1: common + " a", 2: common + " b", 5: " ".join(f"v{i}" for i in range(41)), 6: common + " c"}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    known = near_text.sketches(docs).cache()
    groups = spark.createDataFrame([(1, 1), (2, 1)], "id long, group long")
    combined = spark.createDataFrame([(1, 1, [70, 80]), (2, 1, [70, 80]), (5, 1, [70]), (6, 1, [80])],
                                     "id long, common long, values array<long>")
    written = []
    monkeypatch.setattr(near_text, "_listed", lambda some, f=near_text._listed: written.append(f(some)) or written[-1])

    def pairs(*outside):
        outside = spark.createDataFrame(outside, "value long, id long, main long")
        found = near_text._leftover_pairs(outside, combined, groups, known, known, docs, 75)
        return {tuple(row) for row in found.collect()}

    assert pairs((70, 5, 1)) == set() and written[-1].count() == 0
    assert pairs((70, 5, 1), (80, 6, 1)) == {(1, 6), (2, 6)}
    assert {row.value for row in written[-1].collect()} == {80}


def test_marking_whole_windows_takes_few_bytes_for_each_position():
    bounds = np.linspace(0, 1 << 20, 300).astype(np.int64)
    tracemalloc.start()
    found = repeats.whole_windows(bounds, 50)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 8 * len(found)
    assert found.sum() == sum(max(0, b - a - 49) for a, b in zip(bounds, bounds[1:]))


def test_encoder_takes_little_memory_for_new_words():
    draw = random.Random(3)
    words = [bytes(draw.choices(b"aeinorst", k=draw.randrange(6, 14))) for _ in range(5_000)]
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as lines:
        encoder = bpe.Transducer(bpe.parse_ranks(lines))
    tracemalloc.start()
    for word in words:
        encoder.encode_piece(word)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 2_900 * len(words)
