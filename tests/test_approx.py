"""Approximate statistics stay within their stated error of the exact answers."""

import os

import pytest

from rivulet.plans import click_rows
from tests.conftest import DATA_ROOT
from tests.oracle import duck

EXACT_DELAYS = """
SELECT arrival_ms - (((arrival_ms % 3600000) + 3600000) % 3600000) AS h, list(arrival_ms - event_ms) AS d
FROM (SELECT DISTINCT ON (click_id) * FROM click_log) WHERE event_ms IS NOT NULL GROUP BY 1
"""

EXACT_USERS = """
SELECT event_ms - (((event_ms % 3600000) + 3600000) % 3600000) AS w, count(DISTINCT user_name) AS u
FROM click_log WHERE event_ms IS NOT NULL AND user_name IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_delay_quantiles_within_one_percent_of_rank(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    exact = {h: sorted(d) for h, d in duck(base).sql(EXACT_DELAYS).fetchall()}
    got = {r.hour_start: r for r in click_rows.approx_click_delay_quantiles(spark, base).collect()}
    assert set(got) == set(exact)
    for h, delays in exact.items():
        n = len(delays)
        assert got[h].n == n
        for q, value in ((0.5, got[h].p50), (0.95, got[h].p95), (0.99, got[h].p99)):
            lo = sum(1 for d in delays if d < value)
            hi = sum(1 for d in delays if d <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_distinct_users_within_five_percent(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    exact = dict(duck(base).sql(EXACT_USERS).fetchall())
    got = {r.window_start: r.approx_users for r in click_rows.approx_distinct_users_per_window(spark, base).collect()}
    assert set(got) == set(exact)
    for w, u in exact.items():
        if u <= 100:
            assert got[w] == u
        else:
            assert abs(got[w] - u) <= 0.05 * u
