"""How the sources of each language differ in the words they use.

Terms that occur equally often in a source and equally often in its language diverge
equally. So terms are first counted by such cells, the few values at the top are found
among the cells, and only these are expanded into terms again. All arithmetic is exact:
shares are whole billionths, and divergences are whole numbers made from them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.terms import term_counts
from shoplake.session import materialize

#: Terms are runs of these bytes.
LETTERS = np.array([b >= 0x80 or 65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Billionths of all uses that a term has, each term counted once more than it occurs."""
    wide = lambda column: column.cast("decimal(20,0)")
    scaled = wide(count + 1) * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, wide(total + terms)) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_pairs(uses: DataFrame, groups: DataFrame, kept: DataFrame) -> DataFrame:
    """Divergence of each source from each other source of its language, over all kept terms.

    A term that neither source has counts ``f(0, 0)``. What each source's own terms add to
    that is summed by how often they occur, and what the terms of both add, by the cells of
    both counts. So only the terms that two sources share are ever paired.
    """
    one = lambda n: groups.select("lang", F.col("source").alias(f"source{n}"), F.col("total").alias(f"total{n}"),
                                  *(["terms"] if n == 1 else []))
    pairs = one(1).join(one(2), "lang").where("source1 <> source2")
    p = lambda count: _share(F.col(count) if count else F.lit(0), F.col("total1"), F.col("terms"))
    q = lambda count: _share(F.col(count) if count else F.lit(0), F.col("total2"), F.col("terms"))
    f = lambda first, second: _divergence(p(first), q(second)).cast("decimal(38,0)")
    times = lambda value: F.sum(F.col("cell") * value).alias("value")

    own = uses.groupBy("lang", "source", "n").agg(F.count("*").alias("cell"))
    first = pairs.join(own.withColumnsRenamed({"source": "source1", "n": "n1"}), ["lang", "source1"])
    second = pairs.join(own.withColumnsRenamed({"source": "source2", "n": "n2"}), ["lang", "source2"])
    # Rare terms occur in the same few sources equally often: one row for all such terms.
    alike = kept.groupBy("lang", F.array_sort("uses").alias("uses")).agg(F.count("*").alias("terms"))
    places = alike.select("lang", "terms", "uses", F.posexplode("uses").alias("place", "a"))
    both = places.select("lang", "terms", "a", F.explode(F.slice("uses", F.col("place") + 2, F.size("uses"))).alias("b"))
    both = both.groupBy("lang", "a", "b").agg(F.sum("terms").alias("cell"))
    both = both.select("lang", "cell", F.explode(F.array(
        F.struct(F.col("a").alias("x"), F.col("b").alias("y")),
        F.struct(F.col("b").alias("x"), F.col("a").alias("y")))).alias("both"))
    both = pairs.join(both.select("lang", "cell", F.col("both.x.source").alias("source1"), F.col("both.x.n").alias("n1"),
                                  F.col("both.y.source").alias("source2"), F.col("both.y.n").alias("n2")),
                      ["lang", "source1", "source2"])

    keys = ["lang", "source1", "source2"]
    parts = [pairs.select(*keys, F.when(F.col("terms") > 0, F.col("terms") * f(None, None))
                          .otherwise(F.lit(0)).alias("value")),
             first.groupBy(*keys).agg(times(f("n1", None) - f(None, None))),
             second.groupBy(*keys).agg(times(f(None, "n2") - f(None, None))),
             both.groupBy(*keys).agg(times(f("n1", "n2") - f("n1", None) - f(None, "n2") + f(None, None)))]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    values = every.groupBy(*keys).agg(F.sum("value").cast("long").alias("value"))
    order = Window.partitionBy("lang", "source1").orderBy(F.desc("value"), "source2")
    return values.select("lang", F.col("source1").alias("source"), F.lit("pair").alias("part"),
                         F.col("source2").alias("item"), "value", F.row_number().over(order).alias("rank"))


def overused_terms(uses: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms that each source uses most beyond its language."""
    cells = uses.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("cell")).join(groups, ["lang", "source"])
    p = _share(F.col("n"), F.col("total"), F.col("terms"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = cells.withColumns({"p": p, "q": q}).where("p > q").withColumn("value", _divergence(F.col("p"), F.col("q")))
    source = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Each value has a term at least, so no value after the first ones can be needed.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("cell").alias("cell")).withColumn(
        "place", F.row_number().over(source)).where(F.col("place") <= most)
    values = values.withColumn("higher", F.sum("cell").over(source) - F.col("cell")).where(F.col("higher") < most)
    chosen = cells.select("lang", "source", "n", "lang_n", "value").join(
        values.select("lang", "source", "value", "higher"), ["lang", "source", "value"])
    same = Window.partitionBy("lang", "source", "value").orderBy("term")
    terms = uses.join(chosen, ["lang", "source", "n", "lang_n"]).withColumn("place", F.row_number().over(same))
    rank = (F.col("higher") + F.col("place")).cast("int")
    return terms.where(F.col("place") <= most).where(rank <= most).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank"))


def audit_sources(docs: DataFrame, least_docs: int = 3, most_terms: int = 200, text: str = "text",
                  lang: str = "lang", source: str = "source") -> DataFrame:
    """How far each source of a language is from the others, and which terms set it apart.

    Terms are runs of letters with A-Z lower-cased; a language keeps those in at least
    ``least_docs`` of its documents. With shares ``p`` and ``q`` of a term, its divergence
    is ``(p - q)**2 / q``. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: with part ``pair``, each other source and the sum over all kept terms; with
    part ``term``, up to ``most_terms`` terms that the source uses more than its language.

    Null texts, languages and sources count as empty ones. Sources without terms are paired
    too; where a language keeps no term, all its pairs have the value 0. Repeated rows count
    again. An empty table gives no rows. The number of pairs is the square of a language's
    number of sources, so sources should be collections, not single sites.
    """
    empty = F.lit("")
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), empty).alias(alias)
                         for name, alias in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = term_counts(docs, LETTERS, ["lang", "source"])
    kept = materialize(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
        F.collect_list(F.struct("source", "n")).alias("uses")).where(F.col("docs") >= least_docs).drop("docs"))
    uses = kept.select("lang", "term", "lang_n", F.inline("uses"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.fillna(0, ["total", "terms", "lang_total"]))
    return source_pairs(uses, groups, kept).unionByName(overused_terms(uses, groups, most_terms))
