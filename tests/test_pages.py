"""Page reports on a few fetches written by hand; hosts and titles are made up for the tests."""

import datetime as dt

from linkrank.plans import pages

SCHEMA = "id string, host string, lang string, fetched_at timestamp, http_status int, title string"
DAY = [dt.datetime(2026, 11, day, 12) for day in (1, 2, 3)]
FETCHES = [
    ("a", "One.example.", "EN", DAY[0], 500, "old"),
    ("a", "One.example.", "EN", DAY[1], 200, "new"),
    ("a", "One.example.", "EN", DAY[1], 200, "new"),
    ("b", " two.example ", None, DAY[2], None, None),
    ("c", None, "de", DAY[0], 404, "gone"),
]


def test_newest_fetch_of_each_page(spark):
    frame = spark.createDataFrame(FETCHES, SCHEMA)
    rows = {r.id: (r.host, r.lang, r.http_status) for r in pages.latest_meta(frame).collect()}
    assert rows == {"a": ("one.example", "en", 200), "b": ("two.example", None, None), "c": (None, "de", 404)}
    titles = {r.id: r.title for r in pages.latest_meta(frame, ("fetched_at", "title")).collect()}
    assert titles == {"a": "new", "b": None, "c": "gone"}


def test_host_links_leave_titles_unread(spark, tmp_dir):
    spark.createDataFrame(FETCHES, SCHEMA).write.parquet(f"{tmp_dir}/pages")
    meta = pages.latest_meta(spark.read.parquet(f"{tmp_dir}/pages"))
    lines = spark.createDataFrame([("a", ["b", "b", "a", "c"]), ("b", ["a"])], "id string, neighbors array<string>")
    links = pages.host_link_counts(lines, meta)
    assert sorted(map(tuple, links.collect())) == [
        ("one.example", "two.example", 2),
        ("two.example", "one.example", 1),
    ]
    assert "title" not in links._jdf.queryExecution().executedPlan().toString()
