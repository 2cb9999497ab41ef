"""Bucketed session logic across bucket edges, against brute-force Python."""

import datetime as dt
import random

from shoplake.operators.sessions import event_transitions, sessionize_by_gap

GAP = dt.timedelta(minutes=30)


def _brute_sessions(rows):
    out = []
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    for u, times in by_user.items():
        times.sort()
        no, start, prev, n = 0, None, None, 0
        for t in times:
            if prev is None or t - prev > GAP:
                if prev is not None:
                    out.append((u, no, start, prev, n))
                no, start, n = no + 1, t, 0
            prev, n = t, n + 1
        out.append((u, no, start, prev, n))
    return sorted(out)


def test_sessionize_across_bucket_edges(spark):
    base = dt.datetime(2024, 1, 1, 0, 0, 0)
    # Made-up times: exact 30-minute gaps across hour edges, 30 min + 1 us gaps, empty
    # hours in between, repeated instants, and a second user with random activity.
    edges = [base + dt.timedelta(minutes=59, seconds=59),
             base + dt.timedelta(hours=1, minutes=29, seconds=59),
             base + dt.timedelta(hours=1, minutes=59, seconds=59, microseconds=1),
             base + dt.timedelta(hours=1, minutes=59, seconds=59, microseconds=1),
             base + dt.timedelta(hours=5),
             base + dt.timedelta(hours=5, minutes=30)]
    rng = random.Random(7)
    noise = [base + dt.timedelta(seconds=rng.randrange(0, 6 * 3600)) for _ in range(300)]
    rows = [(1, t) for t in edges] + [(2, t) for t in noise]
    df = spark.createDataFrame([(u, "s", t, "view", 1) for u, t in rows],
                               "user_id bigint, user_session string, event_time timestamp, "
                               "event_type string, product_id bigint")
    got = sorted(tuple(r) for r in sessionize_by_gap(df).collect())
    assert got == _brute_sessions(rows)


def test_transitions_across_bucket_edges(spark):
    base = dt.datetime(2024, 1, 1, 0, 59, 0)
    types = ["view", "cart", "view", "purchase", None, "view"]
    rows = [("s1", base + dt.timedelta(minutes=i * 37), t, i) for i, t in enumerate(types)]
    df = spark.createDataFrame([(1, s, t, ty, p) for s, t, ty, p in rows],
                               "user_id bigint, user_session string, event_time timestamp, "
                               "event_type string, product_id bigint")
    got = {(r.from_type, r.to_type): r.n for r in event_transitions(df).collect()}
    expected = {}
    for a, b in zip(types, types[1:]):
        expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected
