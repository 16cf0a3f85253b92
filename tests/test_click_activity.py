"""Rate limits, peaks, page ranks, paths and change histories against SQL or plain Python, over small and odd tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import types as T

from rivulet.operators.udfs import Accumulator
from rivulet.plans import click_activity, click_paths, kafka, revenue
from rivulet.sources.tables import SCHEMAS, read_table
from tests.oracle import assert_same, duck


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def clicks_by_user(spark, folder, order, *needed):
    """Each click id once, by user and in order, without rows that lack one of the needed columns."""
    once = {r.click_id: r for r in read_table(spark, folder, "click_log").collect()}
    users = defaultdict(list)
    for r in once.values():
        if all(r[name] is not None for name in needed):
            users[r.user_name].append(r)
    return {user: sorted(rows, key=lambda r: (r[order], r.click_id)) for user, rows in users.items()}


def test_jobs_equal_sql(spark, folder):
    con = duck(folder)
    assert_same(click_activity.peak_active_users(spark, folder), con, click_activity.PEAK_ACTIVE_USERS_SQL)
    assert_same(kafka.change_history_periods(spark, folder), con, kafka.CHANGE_HISTORY_PERIODS_SQL)
    assert_same(kafka.order_backlog_by_hour(spark, folder), con, kafka.ORDER_BACKLOG_BY_HOUR_SQL)
    assert_same(click_activity.page_traffic_alerts(spark, folder), con, click_activity.PAGE_TRAFFIC_ALERTS_SQL)
    assert_same(click_activity.user_retention_cohorts(spark, folder), con, click_activity.USER_RETENTION_COHORTS_SQL)
    assert_same(revenue.hourly_revenue_revisions(spark, folder), con, revenue.HOURLY_REVENUE_REVISIONS_SQL)


def test_peak_in_hours_without_a_click(spark):
    hour = click_activity.HOUR_MS
    intervals = spark.createDataFrame([(5, 3 * hour), (hour, 2 * hour), (hour, hour + 7), (hour - 9, hour)], "a long, b long")
    got = sorted(map(tuple, click_activity.peak_overlap(intervals, "a", "b").collect()))
    assert got == [(0, 2, hour - 9), (hour, 3, hour), (2 * hour, 1, 2 * hour)]


def test_rate_limit(spark, folder):
    want = set()
    for user, clicks in clicks_by_user(spark, folder, "arrival_ms").items():
        passed: list[int] = []
        for r in clicks:
            recent = sum(at > r.arrival_ms - 10_000 for at in passed)
            want.add((r.click_id, user, r.arrival_ms, recent, recent < 5))
            passed += [r.arrival_ms] * (recent < 5)
    got = click_activity.click_rate_limit(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_rate_limit_of_a_burst(spark):
    times = [0, 1, 2, 3, 4, 5, 10_000]
    clicks = spark.createDataFrame([(i, None, "/", None, at) for i, at in enumerate(times)], SCHEMAS["click_log"])
    got = sorted(click_activity.limit_rate(clicks).collect())
    assert [r.n_recent for r in got] == [0, 1, 2, 3, 4, 5, 4] and [r.passed for r in got] == [True] * 5 + [False, True]


def test_page_rank_solves_its_equation(spark, folder):
    links, pages = Counter(), set()
    for clicks in clicks_by_user(spark, folder, "event_ms", "user_name", "url", "event_ms").values():
        pages |= {r.url for r in clicks}
        for a, b in zip(clicks, clicks[1:]):
            if b.event_ms - a.event_ms <= 1_800_000 and a.url != b.url:
                links[a.url, b.url] += 1
    place = {url: i for i, url in enumerate(sorted(pages))}
    flow = np.zeros((len(pages), len(pages)))
    for (a, b), n in links.items():
        flow[place[b], place[a]] = n
    leaving = flow.sum(axis=0)
    flow = np.where(leaving > 0, flow / np.where(leaving > 0, leaving, 1), 1 / len(pages))
    want = np.linalg.solve(np.eye(len(pages)) - 0.85 * flow, np.full(len(pages), 0.15 / len(pages)))
    got = {r.url: r["rank"] for r in click_paths.page_navigation_rank(spark, folder).collect()}
    assert got.keys() == pages and sum(got.values()) == pytest.approx(1)
    assert np.allclose([got[url] for url in sorted(pages)], want, rtol=1e-6, atol=0)


def test_search_to_cart_paths(spark, folder):
    want = set()
    for user, clicks in clicks_by_user(spark, folder, "event_ms", "user_name", "url", "event_ms").items():
        steps, last = [], None
        for r in clicks:
            if last is not None and r.event_ms - last > 600_000:
                steps = []
            last = r.event_ms
            if r.url.split("?")[0] == click_paths.PAGE_PATTERN[len(steps)]:
                steps.append(r)
            if len(steps) == 3:
                a, b, c = steps
                want.add((a.click_id, b.click_id, c.click_id, user, a.url, b.url, c.event_ms - a.event_ms))
                steps = []
    got = click_paths.search_to_cart_paths(spark, folder).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


VISIT = ["/search", "/cart", "/search?q", "/prod", "/prod", "/cart", "/cart", "/prod", "/search", "/prod", "/x", "/cart"]


@pytest.mark.parametrize("part_ms", [1, 2, 3, 5, 100])
def test_paths_do_not_depend_on_parts(spark, part_ms):
    clicks = spark.createDataFrame([(i, "ann", url, i) for i, url in enumerate(VISIT)],
                                   "click_id long, user_name string, url string, event_ms long")
    found = click_paths.paths_in_visits(clicks, click_paths.PagePaths(), click_paths.PATHS, part_ms=part_ms).collect()
    assert [[step.click_id for step in r.steps] for r in found] == [[0, 3, 5], [8, 9, 11]]


class Pages(Accumulator):
    """The pages of a visit in order, as an aggregate of a caller's own."""

    def create(self):
        return []

    def add(self, acc, row):
        return [*acc, row["page"]]

    def merge(self, a, b):
        return a + b

    def result(self, acc):
        return [{"pages": " ".join(acc)}]


def test_paths_by_own_aggregate(spark):
    clicks = spark.createDataFrame([(i, "ann", url, i) for i, url in enumerate(VISIT)],
                                   "click_id long, user_name string, url string, event_ms long")
    schema = T.StructType([T.StructField("pages", T.StringType())])
    found = click_paths.paths_in_visits(clicks, Pages(), schema, part_ms=3).collect()
    assert [r.pages for r in found] == [" ".join(url.split("?")[0] for url in VISIT)]
