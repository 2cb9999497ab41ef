"""Category demand: dates, counts and forecasts over made-up purchases and the test tables."""

import datetime as dt

from shoplake.operators.forecast import category_demand

SCHEMA = "event_time timestamp, event_type string, category_id long, product_id long, user_id long, user_session string"
LAST = dt.date(2024, 5, 12)


def purchase(days_ago, category, user, kind="purchase"):
    at = dt.datetime(2024, 5, 12, 15) - dt.timedelta(days=days_ago)
    return at, kind, category, 1, user, None


def test_steady_weekdays_are_forecast(spark):
    """Category 1 sells 6 on one weekday and none on others; a NULL category begins in the last week."""
    rows = [purchase(7 * week, 1, user) for week in range(20) for user in range(6)]
    rows += rows[:3] + [purchase(2, None, 1, " Purchase "), purchase(3, 1, 1, "view"), purchase(-1, 2, 1)]
    found = {(r.category_id, (r.forecast_date - LAST).days): (r.purchases, r.forecast)
             for r in category_demand(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {(c, day) for c in (1, None) for day in range(-6, 8)}
    assert [found[1, day][0] for day in range(-6, 8)] == [0] * 6 + [6] + [None] * 7
    assert found[None, -2] == (1, 0.0) and found[None, 5][1] > 0
    for day in range(-6, 8):
        assert abs(found[1, day][1] - (6 if day % 7 == 0 else 0)) < 0.5


def test_no_events_give_no_rows(spark):
    assert category_demand(spark.createDataFrame([], SCHEMA)).count() == 0
