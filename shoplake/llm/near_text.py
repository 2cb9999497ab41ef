"""Groups of near-duplicate documents by bottom-k sketches.

A document's sketch keeps the smallest hashes of its word shingles. Documents that retain
a common hash meet in that hash's inverted list. Counting shared lists and estimating the
similarity from the union of two sketches leaves few pairs, which the full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.arrays import NOT_SPACE, U64, Words, flat_text, kept, mix, window_hashes, with_columns
from shoplake.llm.links import connected_components, gathered, join_with_few
from shoplake.session import materialize

SHINGLE, SKETCH = 5, 96
#: Retained hashes with an inverted list. Two documents as similar as asked for share most.
LISTED = 48
#: Longer lists belong to passages that many documents share, or to large groups of copies.
LONG_LIST = 40
#: Documents with half their listed hashes in long lists are listed by combinations instead:
#: so many lists, each of so many hashes at once.
COMBINATIONS, COMBINED = 160, 10
#: How many combinations each round looks at. Once the first few have joined the large groups,
#: nearly all lists of the others hold members of one group, and those are not compared.
ROUNDS = (6, 34, 120)
_HUB_GROUP = 256
#: Logarithm of how many bits of a bitmap one task sets.
_PART_BITS = 21


def shingle_sets(column) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle are one."""
    kept("shingles", dict)
    words = Words(*flat_text(column), NOT_SPACE)
    hashes = words.hashes(fold_case=True)
    shingles = window_hashes(hashes, SHINGLE)
    sets = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            values = np.sort(shingles[a:b - SHINGLE + 1])
            sets.append(values[np.append(True, values[1:] != values[:-1])])
        else:
            sets.append(window_hashes(hashes[a:b], b - a) if b > a else shingles[:0])
    return sets


def _combinations(sets: list[np.ndarray]) -> list[np.ndarray]:
    """For each set, hashes of ``COMBINED`` of its values at once, drawn alike for all sets.

    Two sets draw the same value with the chance of their similarity, so only very similar
    ones have a combination in common. That holds for whole sets only: the sketches of a
    text and of a longer one around it are less alike than the texts. An empty set has none.
    """
    factors = mix(np.arange(1, COMBINATIONS * COMBINED + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    products, out = np.empty((64, len(factors)), np.uint32), []
    for values in sets:
        if not len(values):
            out.append(values)
            continue
        drawn = np.full(len(factors), 2**32 - 1, np.uint32)
        values = (values >> U64(32)).astype(np.uint32)[:, None]
        for first in range(0, len(values), len(products)):
            part = values[first:first + len(products)]
            np.minimum(drawn, np.multiply(factors, part, out=products[:len(part)]).min(axis=0), out=drawn)
        h = np.arange(1, COMBINATIONS + 1, dtype=np.uint64)
        for part in drawn.reshape(COMBINED, COMBINATIONS):
            h = mix(h * U64(0xD6E8FEB86659FD93) + part)
        out.append(h)
    return out


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def sketches(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by ``n_shingles``, ``same`` (equal for equal sets) and
    ``sketch``."""

    def compute(column):
        sets = shingle_sets(column)
        same = [np.array([s.sum(), mix(s.copy()).sum()], np.uint64).tobytes() for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()),
                _lists([s[:SKETCH] for s in sets])]

    return with_columns(docs, text, {"n_shingles": T.LongType(), "same": T.BinaryType(),
                                     "sketch": T.ArrayType(T.LongType())}, compute).drop(text)


def _candidates(one_each: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs that meet in inverted lists, and the combinations of documents that are mostly common text."""
    listed = one_each.select("id", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    long = materialize(listed.groupBy("value").agg(F.count("*").alias("n"))
                       .where(F.col("n") > LONG_LIST).select("value"))
    marked = join_with_few(listed, long.withColumn("long", F.lit(True)), "value", "left")
    common = materialize(marked.groupBy("id").agg(F.count("long").alias("common")).where("common > 0"))
    by_value = join_with_few(listed, long, "value", "left_anti")
    pairs = _pairs(by_value.groupBy("value").agg(F.collect_list("id").alias("ids")))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("shared")).where("shared > 1").select("a", "b")

    # Documents made mostly of what many others have too: lists by several hashes at once.
    mostly_common = materialize(join_with_few(one_each.select("id", "sketch"), common, "id").where(
        F.col("common") * 2 >= F.least(F.size("sketch"), F.lit(LISTED))).select("id", "common").distinct())
    combined = with_columns(join_with_few(docs, mostly_common, "id"), "text",
                            {"values": T.ArrayType(T.LongType())},
                            lambda column: [_lists(_combinations(shingle_sets(column)))])
    return pairs, materialize(combined.select("id", "common", "values"))


def _listed(combined: DataFrame) -> DataFrame:
    """One row per document and combination."""
    return combined.select("id", "common", F.explode("values").alias("value"))


def _with_values_of(combined: DataFrame, wanted: DataFrame, room: int = 16) -> DataFrame:
    """Leave each document only the combinations whose ``value`` is in ``wanted``, and a few others.

    About one in ``room`` others stays, more if the bitmap would get too large.
    """
    bits = _bitmap_bits(wanted.count(), room)
    bit = F.col("value").bitwiseAND((1 << bits) - 1) + 1
    parts = wanted.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in parts.collect():
        bitmap[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return _with_values_in(combined, bitmap.reshape(-1))


def _bitmap_bits(values: int, room: int = 16) -> int:
    """Logarithm of the size of a bitmap that has at least ``room`` bits for each value, and at most 16 MB.

    Beyond that more values pass that are not wanted; none that is wanted ever goes.
    """
    return min(27, max(15, (room * values).bit_length()))


def _with_values_in(combined: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Leave each document only the combinations whose last bits number a bit set in ``bitmap``."""
    shared, last = combined.sparkSession.sparkContext.broadcast(bitmap), 8 * len(bitmap) - 1

    def choose(column):
        at = column.flatten().to_numpy(zero_copy_only=False) & last
        found = (shared.value[at >> 3] >> (at & 7)) & 1 == 1
        ends = np.concatenate(([0], np.cumsum(found)))[np.cumsum([0, *column.value_lengths().to_pylist()])]
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), column.flatten().filter(pa.array(found)))]

    return with_columns(combined, "values", {"values": T.ArrayType(T.LongType())}, choose)


def _able_to_join(combined: DataFrame, groups: DataFrame, first: int, n: int) -> DataFrame:
    """``n`` combinations of each document, less those of one document and of the largest group alone.

    Their lists join nothing, and most combinations are of that kind. Leaving them out before
    there is a row for each spares nearly all rows. Adds each document's ``group``.
    """
    some = combined.select("id", "common", F.slice("values", first, n).alias("values"))
    grouped = gathered(some.join(groups, "id", "left"))
    largest = grouped.where("group is not null").groupBy("group").count().orderBy(F.desc("count"), "group").first()
    other = ~F.col("group").eqNullSafe(F.lit(largest["group"])) if largest else F.lit(True)
    bits = _bitmap_bits(n * grouped.count())
    part_bits = min(bits, _PART_BITS)

    def deal(batches):
        for batch in batches:
            values = batch.column("values")
            outside = np.repeat(batch.column("other").to_numpy(zero_copy_only=False),
                                values.value_lengths().to_numpy(zero_copy_only=False))
            at = values.flatten().to_numpy(zero_copy_only=False) & (1 << bits) - 1
            coded = (at << 1 | outside).astype(np.int32)
            coded.sort()
            cuts = np.searchsorted(coded, np.arange(1, 1 << bits - part_bits) << part_bits + 1)
            parts = [(k, part.tobytes()) for k, part in enumerate(np.split(coded, cuts)) if len(part)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int32()),
                                              pa.array([p for _, p in parts], pa.binary())], ["part", "coded"])

    def repeated(table):
        coded = np.concatenate([np.frombuffer(c.as_py(), np.int32) for c in table.column("coded")])
        at, size = (coded >> 1) & (1 << part_bits) - 1, 1 << part_bits
        found = (np.bincount(at, minlength=size) > 1) & (np.bincount(at[coded & 1 == 1], minlength=size) > 0)
        return pa.table({"part": table.column("part")[:1],
                         "bits": pa.array([np.packbits(found, bitorder="little").tobytes()], pa.binary())})

    parts = grouped.select("values", other.alias("other")).mapInArrow(deal, "part int, coded binary")
    bitmap = np.zeros((1 << bits - part_bits, 1 << part_bits - 3), np.uint8)
    for row in parts.groupBy("part").applyInArrow(repeated, "part int, bits binary").collect():
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return _with_values_in(grouped, bitmap.reshape(-1))


def _apart(combined: DataFrame, groups: DataFrame, first: int, n: int) -> DataFrame:
    """Members of lists that are not in the group of their list's most typical one, the ``leader``."""
    some = _able_to_join(combined, groups, first, n)
    listed = some.select("id", "common", F.coalesce("group", "id").alias("group"), F.explode("values").alias("value"))
    lists = listed.groupBy("value").agg(
        F.max(F.struct("common", "id", "group")).alias("top"), F.min("group").alias("g"), F.max("group").alias("h"))
    lists = gathered(lists.where("g <> h").select(
        "value", F.col("top.id").alias("leader"), F.col("top.group").alias("main")))
    return gathered(join_with_few(listed, lists, "value").where("group <> main").select("value", "id", "leader"))


def _pairs(lists: DataFrame) -> DataFrame:
    """Ordered pairs of lists ``ids`` that have at most ``LONG_LIST`` members."""
    sorted_ids = lists.where(F.size("ids") > 1).select(F.array_sort("ids").alias("ids"))
    first = sorted_ids.select("ids", F.posexplode("ids").alias("place", "a"))
    return first.select("a", F.explode(F.slice("ids", F.col("place") + 2, F.lit(LONG_LIST))).alias("b"))


def _likely(pairs: DataFrame, one_each: DataFrame, least: float) -> DataFrame:
    """Pairs whose estimated similarity does not rule out ``least``, with the estimate.

    The union of two sketches up to the smaller of their ends is a random sample of the
    union of both sets. Pairs more than four standard errors below ``least`` go.
    """
    sketch = one_each.select("id", "sketch", "n_shingles")
    joined = (pairs.join(sketch.toDF("a", "sketch_a", "n_a"), "a")
              .join(sketch.toDF("b", "sketch_b", "n_b"), "b")
              .where(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * least))

    def estimate(batches):
        for batch in batches:
            found = []
            for x, y in zip(batch.column("sketch_a"), batch.column("sketch_b")):
                x, y = (v.values.to_numpy().view(np.uint64) for v in (x, y))
                end = min(x[-1] if len(x) == SKETCH else U64(2**64 - 1),
                          y[-1] if len(y) == SKETCH else U64(2**64 - 1))
                both = np.sort(np.concatenate((x[x <= end], y[y <= end])))
                shared = np.count_nonzero(both[1:] == both[:-1])
                found.append(shared / (len(both) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "estimate"])

    margin = 4 * (least * (1 - least) / SKETCH) ** 0.5
    schema = T.StructType([joined.schema["a"], joined.schema["b"], T.StructField("estimate", T.DoubleType())])
    return joined.mapInArrow(estimate, schema).where(F.col("estimate") >= least - margin)


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have ``100 * common >= percent * all``.

    Each document travels to the hubs it is compared with. A hub with many partners has
    several groups, each with a copy of the hub and a bounded number of partners.
    """
    degree = pairs.groupBy("a").agg(F.ceil(F.count("*") / _HUB_GROUP).alias("groups"))
    routed = pairs.join(degree, "a").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.col("groups")).alias("part"))
    visits = gathered(routed.select(F.col("b").alias("id"), F.col("a").alias("hub"), "part").union(
        routed.select("a", "a", "part").distinct()))
    texts = join_with_few(docs, visits, "id")

    def compute(column):
        return [pa.array([s.tobytes() for s in shingle_sets(column)], pa.binary())]

    sets = with_columns(texts, "text", {"shingles": T.BinaryType()}, compute).drop("text")

    def compare(table):
        hub = table.column("hub")[0].as_py()
        ids = table.column("id").to_pylist()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
        mine, linked = sets[ids.index(hub)], []
        for other, values in zip(ids, sets):
            if other != hub:
                both = np.sort(np.concatenate((mine, values)))
                common = np.count_nonzero(both[1:] == both[:-1])
                if 100 * common >= percent * (len(both) - common):
                    linked.append(other)
        kind = table.schema.field("id").type
        return pa.table({"a": pa.array([hub] * len(linked), kind), "b": pa.array(linked, kind)})

    schema = T.StructType([T.StructField("a", docs.schema["id"].dataType),
                           T.StructField("b", docs.schema["id"].dataType)])
    return sets.groupBy("hub", "part").applyInArrow(compare, schema)


def _shingle_spread(docs: DataFrame, members: DataFrame) -> DataFrame:
    """How many shingles of each member (a stored column ``id``) are its ``own``, and how many only a ``few`` have.

    The rest are in more than ``LONG_LIST`` members. Two members can share no more than the
    smaller of their numbers of either kind, which rules out most pairs without comparing.
    """

    def compute(column):
        sets = shingle_sets(column)
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))]

    texts = join_with_few(docs, members, "id")
    sets = with_columns(texts, "text", {"shingles": T.ArrayType(T.LongType())}, compute)
    shingles = sets.select("id", F.explode("shingles").alias("shingle"))
    counted = materialize(shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
                          .where(F.col("n") <= LONG_LIST))
    own = counted.where("n = 1").groupBy("id").agg(F.count("*").alias("own"))
    few = join_with_few(shingles, materialize(counted.where("n > 1").select("shingle")), "shingle")
    return own.join(few.groupBy("id").agg(F.count("*").alias("few")), "id", "full")


def _leftover_pairs(outside: DataFrame, combined: DataFrame, groups: DataFrame, known: DataFrame,
                    one_each: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one list that are in different groups and have enough in common with
    anyone to be alike. ``outside`` has the members of each list that are not in ``main``, the
    group of its most typical one.

    What is known of a document is put together once for each, not once for each of its lists.
    Lists are only written out if a member outside can be alike to anyone.
    """
    holders = materialize(_with_values_of(combined, outside.select("value").distinct(), 1024)
                          .where(F.size("values") > 0))
    ids = materialize(holders.select("id").distinct())
    sizes = join_with_few(one_each.select("id", F.col("n_shingles").alias("n")), ids, "id")
    repeated = known.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1")
    spread = _shingle_spread(docs, ids).join(repeated, "id", "full")
    own, few = F.coalesce("own", F.lit(0)), F.coalesce("few", F.lit(0))
    traits = gathered(sizes.join(groups, "id", "left").join(spread, "id", "left").select(
        "id", F.coalesce("group", "id").alias("group"), "n",
        F.when(F.col("rows").isNull(), few).otherwise(F.col("n")).alias("few"),
        F.when(F.col("rows").isNull(), F.col("n") - own - few).otherwise(F.col("n")).alias("many")))
    # Whoever is alike to another has ``percent`` of its own shingles in common with it.
    able = traits.where((F.col("many") + F.col("few")) * 100 >= percent * F.col("n")).select("id").distinct()
    lists = gathered(outside.join(able, "id").select("value", "main").distinct())
    listed = join_with_few(_listed(_with_values_of(holders, lists.select("value"), 1024)), lists, "value")
    members = gathered(join_with_few(listed.select("value", "id", "main"), traits, "id"))
    # Sets of n and m shingles are similar enough with percent / (100 + percent) of n + m in common.
    smallest = members.groupBy("value").agg(F.min("n").alias("smallest"))
    apart = members.where("group <> main").join(smallest, "value").where(
        (F.col("many") + F.col("few")) * (100 + percent) >= percent * (F.col("n") + F.col("smallest")))
    apart = apart.select("value", *(F.col(c).alias(f"{c}_x") for c in ("id", "group", "n", "few", "many")))
    in_common = F.least("many", "many_x") + F.least("few", "few_x")
    enough = in_common * (100 + percent) >= percent * (F.col("n") + F.col("n_x"))
    alike = F.least("n", "n_x") * 100 >= F.greatest("n", "n_x") * percent
    rest = apart.join(members, "value").where((F.col("group") != F.col("group_x")) & enough & alike).select(
        F.least("id_x", "id").alias("a"), F.greatest("id_x", "id").alias("b")).distinct()
    return _likely(rest, one_each, percent / 100).select("a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Component of each document under links of at least ``percent`` % shingle overlap.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable.
    Documents with equal sets are linked; null texts and texts without words are linked
    with nothing. Rows that share an id are one node and return a row each.

    Pairs to compare are found by hashes drawn from the sets. A pair of exactly 75 % is
    missed with a chance of about one in 5,000, more similar ones more rarely.
    """
    least = percent / 100
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    known = materialize(sketches(docs))
    classes = known.where("n_shingles > 0").groupBy("n_shingles", "same").agg(F.min("id").alias("first_id"))
    classes = materialize(classes)
    copies = materialize(known.where("n_shingles > 0").select("id", "n_shingles", "same")
                         .join(classes, ["n_shingles", "same"]).where("id <> first_id").select("id"))
    one_each = join_with_few(known.where("n_shingles > 0"), copies, "id", "left_anti")

    candidates, combined = _candidates(one_each, docs)
    likely = gathered(_likely(candidates.where("a < b").distinct(), one_each, least))
    # First each document with its most similar partner, then what that leaves apart.
    best = gathered(likely.groupBy("b").agg(F.max(F.struct("estimate", "a"))["a"].alias("a")).select("a", "b"))
    links = gathered(_confirmed(best, docs, percent))
    groups = gathered(connected_components(links).toDF("id", "group"))
    rest = likely.join(best, ["a", "b"], "left_anti").select("a", "b")
    links, groups = _joined(links, groups, rest, docs, percent)
    # Each member of a combination's list meets the most typical one, unless they are together.
    apart, first = None, 1
    for n in ROUNDS:
        members = _apart(combined, groups, first, n)
        pairs = members.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
        links, groups = _joined(links, groups, _likely(pairs, one_each, least).select("a", "b"), docs, percent)
        apart, first = members if apart is None else apart.union(members), first + n
    # Members of a list that its most typical one did not bring together are compared with
    # all others that have enough in common with anyone.
    leaders = apart.join(groups.toDF("leader", "main"), "leader", "left").withColumn("main", F.coalesce("main", "leader"))
    outside = gathered(leaders.join(groups, "id", "left").where(F.coalesce("group", "id") != F.col("main"))
                       .select("value", "id", "main").distinct())
    if not outside.isEmpty():
        rest = _leftover_pairs(outside, combined, groups, known, one_each, docs, percent)
        _, groups = _joined(links, groups, rest, docs, percent)

    groups = groups.toDF("first_id", "component")
    return (known.select("id", "n_shingles", "same").join(classes, ["n_shingles", "same"], "left")
            .join(groups, "first_id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.coalesce("component", "first_id", "id").alias("component_id")))


def _joined(links: DataFrame, groups: DataFrame, pairs: DataFrame, docs: DataFrame,
            percent: int) -> tuple[DataFrame, DataFrame]:
    """Links and groups, with those of ``pairs`` added that hold and join two groups."""
    apart = (pairs.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
    apart = gathered(apart)
    if apart.isEmpty():
        return links, groups
    links = gathered(links.union(_confirmed(apart, docs, percent)))
    return links, gathered(connected_components(links).toDF("id", "group"))
