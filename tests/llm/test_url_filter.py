"""Captures judged by dated lists."""

import datetime as dt

from strata.llm.url_filter import judge_captures


def test_captures_meet_the_entries_in_force_at_fetch_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad.org", "spam", day(5), True), ("bad.org", "spam", day(10), False), ("bad.org", "spam", day(5), True)]
    entries += [("a.bad.org", "malware", day(8), True), (None, "spam", day(1), True), ("x.org", "spam", None, True)]
    captures = [
        (1, "http://www.BAD.org/x", day(4)), (2, "http://bad.org:80/x", day(5)), (3, "https://u@a.bad.org./", day(9)),
        (4, "http://bad.org/", day(10)), (5, None, day(6)), (6, "no url", day(6)), (7, "http://bad.org/", None), (8, "http://notbad.org", day(6)),
    ]
    lists = spark.createDataFrame(entries, "host string, category string, listed_at timestamp, blocked boolean")
    found = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), lists)
    assert {r.page_id: (r.categories, r.listed_host) for r in found.where("blocked").collect()} == {
        2: (["spam"], "bad.org"), 3: (["malware", "spam"], "a.bad.org")
    }
    assert found.count() == len(captures)
