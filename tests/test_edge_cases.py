"""Small made-up inputs with NULLs, repeats, case variants and odd values."""

import math

import pytest

from shoplake.functions.events import clean_events
from shoplake.operators.quality import duplicate_keys
from shoplake.operators.rows import first_per_key, take_batch

# Made-up events for the tests: (event_id, user_id, event_type, price).
ROWS = [
    (1, 1, "view", 10.0), (2, 1, "purchase", 20.0), (3, 1, "purchase", None),
    (4, 2, "view", 5.0), (5, 3, "purchase", None), (6, None, "purchase", 7.0),
    (7, None, "view", 1.0), (8, 4, "Purchase", 4.0), (9, 4, None, -2.0),
    (10, 5, "purchase", 2.5), (10, 5, "purchase", 2.5), (11, 6, "view", 0.125),
]
SCHEMA = "event_id bigint, user_id bigint, event_type string, price double"


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_duplicate_keys(events):
    assert [tuple(r) for r in duplicate_keys(events, ["event_id"]).collect()] == [(10, 2)]


def test_first_per_key(events):
    kept = first_per_key(events, ["user_id"], ["event_id"]).collect()
    assert sorted(r.event_id for r in kept) == [1, 4, 5, 6, 8, 10, 11]


def test_take_batch_orders_nulls_first(spark):
    df = spark.createDataFrame([(3, None), (1, 2), (2, 1), (None, 5)], "a int, b int")
    rows = take_batch(df, 3, ["a", "b"]).collect()
    assert [(r.position, r.a) for r in rows] == [(1, None), (2, 1), (3, 2)]


def test_clean_events_keeps_first_arrival_and_normalises(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 10, 0, 0)
    r1, r2 = dt.datetime(2024, 1, 1, 10, 0, 5), dt.datetime(2024, 1, 3, 0, 0, 0)
    # Made-up copies of one event: an exact repeat and a later re-send with another price.
    rows = [(7, "s", t, " View", 1, r2, 9.0), (7, "s", t, " View", 1, r1, 1.0),
            (7, "s", t, " View", 1, r1, 1.0), (None, None, t, "remove-from-cart", 2, r1, None)]
    df = spark.createDataFrame(rows, "user_id bigint, user_session string, event_time timestamp, "
                                     "event_type string, product_id bigint, received_at timestamp, "
                                     "price double")
    out = sorted((r.user_id or 0, r.event_type, r.price) for r in
                 clean_events(df, ["price", "received_at"]).collect())
    assert out == [(0, "remove_from_cart", None), (7, "view", 1.0)]
