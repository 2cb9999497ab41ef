"""History jobs on small made-up events, worked out by hand."""

import datetime as dt

import pytest

from shoplake.plans import history
from shoplake.plans.silver import new_store

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 30, 12, tzinfo=dt.timezone.utc)
NULLS = "event_time timestamp, received_at timestamp, user_id long, event_type string, price double"


def test_snapshots_fill_days_without_events(spark):
    rows = [(START, START, 1, "purchase", 2.5), (START + 3 * DAY, START, 1, "view", None),
            (START + DAY, START, None, "view", 1.0), (START + DAY, START, None, "purchase", 3.0)]
    found = history.feature_snapshots(spark.createDataFrame(rows, NULLS)).collect()
    first, second, last = (START.date() + n * DAY for n in (0, 1, 3))
    assert {tuple(row) for row in found} == {
        (first, 1, 1, 1, 2.5, 2.5), (second, 1, 1, 1, 2.5, 2.5), (last, 1, 2, 1, 2.5, 2.5),
        (second, None, 2, 1, 4.0, 2.0), (last, None, 2, 1, 4.0, 2.0)}


def test_a_repeated_publish_counts_no_event_twice(spark):
    store = new_store(spark, "reports_test")
    rows = [(START, START, 1, "view", None), (START, START + 5 * DAY, 1, "view", 1.0),
            (START, START + 5 * DAY, None, "view", None)]
    events = spark.createDataFrame(rows, NULLS)
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert [tuple(row) for row in history.publish_month(store, events, january).collect()] == [
        (january, 1, 0, 0, 0, 1, 1)]
    for _ in range(2):
        reports = history.publish_month(store, events, february)
        assert sorted(map(tuple, reports.collect())) == [(january, 1, 0, 0, 0, 1, 1), (february, 2, 1, 0, 0, 1, 1)]
        assert store.read("user_features_silver").where("user_id = 1").first().total_events == 2
    with pytest.raises(ValueError):
        history.publish_month(store, events, january)


def test_every_event_finds_the_product_as_it_was(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    states = [(at(0), 7, 1, "a.b", " Acme ", 5.0), (at(1), 7, 1, "a.b", "acme", 5.0), (at(1), 7, 1, "a.b", "ACME", 6.0),
              (at(30), 7, 1, "a.b", "acme", 5.0), (at(60), 7, 1, None, "acme", 5.0), (at(61), 7, 1, "a.b", None, 5.0),
              (at(2), 7, 1, "a.b", "acme", 0.0), (at(3), 7, 1, "a.b", "acme", None), (at(4), 8, 2, None, " ", 1.0)]
    columns = "event_time timestamp, product_id long, category_id long, category_code string, brand string, price double"
    events = spark.createDataFrame(states, columns)
    versions = history.product_versions(events)
    utc = lambda value: value and value.astimezone(dt.timezone.utc)
    found = {(r.product_id, r.category_code, r.brand, r.price, utc(r.valid_from), utc(r.valid_to), r.is_current)
             for r in versions.collect()}
    assert found == {(7, "a.b", "acme", 5.0, at(0), at(60), False), (7, None, "acme", 5.0, at(60), at(61), False),
                     (7, "a.b", None, 5.0, at(61), None, True), (8, None, None, 1.0, at(4), None, True)}
    asked = spark.createDataFrame([(at(h), p) for h in (-1, 0, 29, 59, 60, 61, 500) for p in (7, 9)],
                                  "event_time timestamp, product_id long")
    hour = lambda value: value and (utc(value) - START).total_seconds() / 3600
    matched = {(r.product_id, hour(r.event_time)): hour(r.version_from)
               for r in history.with_version(asked, versions).collect()}
    assert matched == {(7, -1): None, (7, 0): 0, (7, 29): 0, (7, 59): 0, (7, 60): 60, (7, 61): 61, (7, 500): 61,
                       **{(9, h): None for h in (-1, 0, 29, 59, 60, 61, 500)}}
