"""Arrival lag is measured on the feed's wall clock, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from tillstar.operators.latency import feed_latency_by_day


def test_lag_ignores_daylight_saving_changes(spark):
    rows = spark.createDataFrame(
        [
            (dt.date(2019, 3, 10), dt.datetime(2019, 3, 13, 0, 0)),
            (dt.date(2019, 3, 10), dt.datetime(2019, 3, 12, 23, 30)),
            (dt.date(2019, 3, 10), dt.datetime(2019, 3, 9, 23, 0)),
        ],
        "order_date date, received_at timestamp_ntz",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = feed_latency_by_day(rows).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (r.lines, r.late_lines, r.early_lines, r.max_lag_days) == (3, 1, 1, 3)
