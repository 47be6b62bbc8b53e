"""The page stream: any arrival order gives the batch result, and a restart reads nothing again."""

import datetime as dt

import pytest
from gridcast.streaming.pages import current_weather, newest, page_days


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_later_fetch_without_data_voids_what_the_page_said(spark):
    """Pages made up for the test: a seven-day page with one item, then an error page under the same address."""
    item = '<li><p class="wea">sun</p><p class="tem"><span>9</span>/<i>1℃</i></p></li>'
    rows = [(k, 1, "d7", dt.date(2021, 5, 1), dt.datetime(2021, 5, 1, k), html)
            for k, html in ((1, f'<ul id="7d"><li>today</li>{item}</ul>'), (2, "error"))]
    pages = spark.createDataFrame(rows, "page_id long, station_id long, kind string, issued_on date, fetched_at timestamp_ntz, html string")
    first = current_weather(newest(page_days(pages.where("page_id = 1")))).collect()
    assert [(r.day, r.condition, r.t_min, r.t_max) for r in first] == [(dt.date(2021, 5, 2), "sun", 1, 9)]
    assert current_weather(newest(page_days(pages))).isEmpty()
