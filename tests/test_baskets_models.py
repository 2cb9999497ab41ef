"""Frequent itemsets against brute-force enumeration; model outputs are well formed."""

from itertools import combinations

import numpy as np

from compare import duck
from shoplake.plans import reports

CLEAN = open(__file__.replace("test_baskets_models.py", "../shoplake/plans/sql/daily_metrics.sql")
             ).read().split("SELECT CAST(et AS DATE)")[0]


def test_frequent_itemsets_brute_force(spark, sf):
    got = {tuple(r.items): (r.size, r.support)
           for r in reports.frequent_cart_itemsets(spark, sf).collect()}
    txns = duck(sf).execute(CLEAN + """
        SELECT list(DISTINCT product_id) FROM ev
        WHERE event_type IN ('cart', 'purchase') AND user_session IS NOT NULL
        GROUP BY user_session""").fetchall()
    support = {}
    for (items,) in txns:
        items = sorted(set(items))
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                support[combo] = support.get(combo, 0) + 1
    expected = {k: (len(k), v) for k, v in support.items() if v >= 3}
    assert got == expected
