"""Approximate statistics stay inside their stated error bounds (exact values from DuckDB)."""

import math

from compare import duck
from shoplake.plans import reports


def test_daily_unique_users_within_5_percent(spark, sf):
    got = {r.event_date: r.approx_users for r in reports.approx_daily_unique_users(spark, sf).collect()}
    exact = dict(duck(sf).execute(
        "SELECT CAST(timezone('UTC', event_time) AS DATE), COUNT(DISTINCT user_id) "
        "FROM shop_events GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_users_per_category_within_5_percent(spark, sf):
    got = {r.category_id: (r.approx_users, r.approx_buyers)
           for r in reports.approx_users_per_category(spark, sf).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(sf).execute(
        "SELECT category_id, COUNT(DISTINCT user_id), COUNT(DISTINCT user_id) FILTER "
        "(WHERE lower(trim(event_type)) = 'purchase') FROM shop_events GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    for k, (u, b) in exact.items():
        assert abs(got[k][0] - u) <= 0.05 * u
        assert abs(got[k][1] - b) <= 0.05 * b


def test_price_quantiles_rank_error(spark, sf):
    got = {r.category_id: r for r in reports.approx_price_quantiles_by_category(spark, sf).collect()}
    prices = {}
    for cat, p in duck(sf).execute(
            "SELECT category_id, price FROM shop_events WHERE price > 0").fetchall():
        prices.setdefault(cat, []).append(p)
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        slack = max(1, 0.01 * n)
        for q, est in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (cat, est)
            assert min(abs(r - target) for r in ranks) <= slack


def test_heavy_hitters_bounds(spark, sf):
    got = {r.product_id: r.est_views for r in reports.heavy_hitter_products(spark, sf).collect()}
    counts = dict(duck(sf).execute(
        "SELECT product_id, COUNT(*) FROM shop_events WHERE lower(trim(event_type)) = 'view' "
        "GROUP BY 1").fetchall())
    total = sum(counts.values())
    for p, n in counts.items():
        if n >= 0.005 * total:
            assert p in got
        if n < 0.004 * total:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total
