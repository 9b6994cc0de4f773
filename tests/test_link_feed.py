"""Link feed laws on events built here (ids and times are made up for the tests)."""

import datetime as dt
import random

from pyspark.sql import types as T

from linkrank.operators import links as L
from linkrank.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)


def ev(i, src, dst, action, minutes, arrival_minutes=None, crawler="crawler-00"):
    t = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    a = T0 + dt.timedelta(minutes=arrival_minutes if arrival_minutes is not None else (minutes or 0) + 1)
    return (i, src, dst, action, t, a, crawler, None)


EVENTS = [
    ev(1, "a", "b", "add", 0),
    ev(2, "a", "b", "remove", 5),
    ev(3, "a", "b", "add", 3, arrival_minutes=400),  # late, older than the remove
    ev(4, " a ", "c\t", " ADD", 1),
    ev(5, "a", "c", "remove", 1),  # same time, higher id wins
    ev(6, "b", "a", "add", 2),
    ev(7, None, "a", "add", 2),
    ev(8, "b", "  ", "add", 2),
    ev(9, "b", "c", "add", None),
    ev(10, "b", "c", "purge", 2),
    ev(11, "c", "c", "add", 2, arrival_minutes=200, crawler="crawler-01"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["link_events"])


def current(df):
    return sorted((r["src"], r["dst"], r["event_id"]) for r in L.current_links(df).collect())


def test_current_links_latest_event_wins(spark):
    assert current(frame(spark, EVENTS)) == [("b", "a", 6), ("c", "c", 11)]


def test_replay_and_arrival_order_change_nothing(spark):
    base = current(frame(spark, EVENTS))
    twice = EVENTS + EVENTS[::2]
    assert current(frame(spark, twice)) == base
    shuffled = EVENTS[:]
    random.Random(1).shuffle(shuffled)
    assert current(frame(spark, shuffled)) == base


def test_quarantine_reasons(spark):
    got = {r["event_id"]: r["reason"] for r in L.quarantine_events(frame(spark, EVENTS + [EVENTS[7]])).collect()}
    assert got == {7: "missing_src", 8: "missing_dst", 9: "missing_time", 10: "bad_action"}


def test_late_events_and_crawler_report(spark):
    df = frame(spark, EVENTS + [EVENTS[0]])
    late = {r["event_id"]: r["delay_seconds"] for r in L.late_events(df).collect()}
    assert late == {3: 397 * 60.0, 11: 198 * 60.0}
    rep = {r["crawler"]: tuple(r)[1:] for r in L.crawler_report(df).collect()}
    assert rep == {"crawler-00": (10, 1, 4, 1), "crawler-01": (1, 0, 0, 1)}


def test_churn_and_adjacency(spark):
    df = frame(spark, EVENTS + [EVENTS[1]])
    churn = {r["src"]: tuple(r)[1:] for r in L.link_churn(df).collect()}
    assert churn == {"a": (3, 2, 2), "b": (1, 0, 1), "c": (1, 0, 1)}
    adj = {r["id"]: r["neighbors"] for r in L.adjacency_from_links(L.current_links(df)).collect()}
    assert adj == {"b": ["a"], "c": ["c"]}
    assert tuple(L.link_set_stats(L.current_links(df)).first()) == (2, 2, 1, 1, 1.0)
