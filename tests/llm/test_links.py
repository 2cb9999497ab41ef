"""Components of links, however the links are split among tasks."""

import random

import pytest

from shoplake.llm import links


def components(pairs):
    """Smallest reachable node of each linked node, by plain search."""
    near = {}
    for a, b in pairs:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        reached = [] if node in found else [node]
        for other in reached:
            if other not in found:
                found[other] = node
                reached.extend(near[other])
    return found


@pytest.mark.parametrize("kind, most", [(int, 40), (str, links.TASK_LINKS)])
def test_components_equal_plain_search(spark, monkeypatch, kind, most):
    monkeypatch.setattr(links, "TASK_LINKS", most)
    draw = random.Random(5)
    pairs = [(kind(draw.randrange(200)), kind(draw.randrange(200))) for _ in range(90)]
    pairs += [(kind(n), kind(n + 1)) for n in range(300, 330)] + [(kind(7), kind(7)), pairs[0]]
    rows = links.connected_components(spark.createDataFrame(pairs, ["x", "y"])).collect()
    assert len(rows) == len({row.node for row in rows})
    assert {row.node: row.component for row in rows} == components(pairs)


def test_no_links_have_no_components(spark):
    assert links.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_long_chains_take_few_jobs(spark):
    """What Spark notes of each job stays in the memory of the process that starts them."""
    chain = spark.createDataFrame([(n, n + 1) for n in range(2_000)], ["a", "b"])
    spark.sparkContext.setJobGroup("a long chain", "components")
    try:
        assert {row.component for row in links.connected_components(chain).collect()} == {0}
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("a long chain")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 12
