"""Streaming jobs on small made-up feeds written as arrival files."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal

import pytest

from tests.builders import GOLDEN_TRANSACTIONS, golden_feeds, transaction_feed
from tillstar.operators.cleaning import load_customers, load_products
from tillstar.streaming import daily_revenue, dedup, enrich, spike_alerts
from tillstar.streaming.sources import master_snapshots, read_feed_stream

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2019, 3, 1, 12, 0)


def _arrive(spark, folder, rows):
    transaction_feed(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_dedup_counts_the_horizon_from_the_previous_copy(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / n) for n in ("source", "out", "ckpt"))
    line_a = (1, "2019-03-01", 5, "2", 7, 20190301)
    line_b = (2, None, 6, " 3", None, 20190301)
    _arrive(spark, source, [(*line_a, T0), (*line_a, T0), (*line_b, T0)])
    dedup.start_dedup_stream(read_feed_stream(spark, source, 1), out, ckpt).awaitTermination()
    _arrive(spark, source, [(*line_a, T0 + 10 * DAY), (*line_b, T0 + 15 * DAY)])
    _arrive(spark, source, [(*line_a, T0 + 20 * DAY), (*line_b, T0 + 16 * DAY)])
    dedup.start_dedup_stream(read_feed_stream(spark, source, 1), out, ckpt).awaitTermination()
    rows = sorted((r.order_id, r.received_at) for r in dedup.read_emitted(spark, out).collect())
    assert rows == [(1, T0), (2, T0), (2, T0 + 15 * DAY)]


def test_enrich_stream_writes_each_row_once_across_restarts(spark, tmp_path):
    source, out, quarantine, ckpt = (str(tmp_path / n) for n in ("source", "out", "q", "ckpt"))
    feeds = golden_feeds(spark)
    products, customers = load_products(feeds.product_feed).valid, load_customers(feeds.customer_feed).valid
    rows = [(*t, T0 + i * DAY) for i, t in enumerate(GOLDEN_TRANSACTIONS)] + [(200, "2019-02-30", 1, "1", 1, 1, T0)]
    _arrive(spark, source, rows[:4])
    enrich.start_enrich_stream(read_feed_stream(spark, source, 1), products, customers, out, quarantine, ckpt).awaitTermination()
    _arrive(spark, source, rows[4:])
    enrich.start_enrich_stream(read_feed_stream(spark, source, 1), products, customers, out, quarantine, ckpt).awaitTermination()
    enriched = spark.read.parquet(out).collect()
    assert sorted(r.order_id for r in enriched) == [101, 102, 103, 104, 105, 106, 107, 108]
    assert [r.order_id for r in spark.read.parquet(quarantine).collect()] == [200]


def _purchases(day, *quantities, hours=12, arrives=None):
    """Made-up lines of product 1 on ``day``, one for each quantity."""
    at = dt.datetime.combine(arrives or day, dt.time()) + dt.timedelta(hours=hours)
    return [(int(f"{day:%m%d}{i}"), day.isoformat(), 1, str(q), 1, 1, at) for i, q in enumerate(quantities)]


def _alerts(spark, tmp_path, *batches, stop_after=None):
    """Alerts of the batches, each read as one file, with a stop after ``stop_after`` of them."""
    source, out, ckpt = (str(tmp_path / n) for n in ("source", "out", "ckpt"))
    feeds = golden_feeds(spark)
    products, customers = load_products(feeds.product_feed).valid, load_customers(feeds.customer_feed).valid
    for part in (batches[:stop_after], batches[stop_after:] if stop_after else ()):
        for rows in part:
            _arrive(spark, source, rows)
        if part:
            stream = read_feed_stream(spark, source, 1)
            spike_alerts.start_spike_alerts(stream, products, customers, out, ckpt).awaitTermination()
    found = spike_alerts.read_alerts(spark, out).orderBy("order_date").collect()
    return [(a.product_id, a.order_date, a.daily_units, a.history_days, a.mean_units, a.units_z_score) for a in found]


EIGHT_DAYS = [line for i in range(8) for line in _purchases(dt.date(2019, 3, 1) + i * DAY, 1 + i % 2)]
QUIET, SPIKE = dt.date(2019, 3, 13), dt.date(2019, 3, 14)


def test_spike_alert_is_raised_once_against_closed_history(spark, tmp_path):
    batches = [EIGHT_DAYS, _purchases(QUIET, 1), _purchases(SPIKE, 2, 2, 2), _purchases(SPIKE, 2, hours=17)]
    assert _alerts(spark, tmp_path, *batches, stop_after=3) == [(1, SPIKE, 6, 8, 1.5, 9.0)]


def test_late_rows_correct_the_history_of_alerts(spark, tmp_path):
    first, before = dt.date(2019, 3, 1), dt.date(2019, 2, 27)
    late = _purchases(first, 2, arrives=QUIET, hours=18) + _purchases(before, 1, 2, arrives=QUIET, hours=18)
    alerts = _alerts(spark, tmp_path, EIGHT_DAYS, _purchases(QUIET, 1), late, _purchases(SPIKE, 9))
    # By then the days hold 3, 2, 1, 2, 1, 2, 1, 2 and, before them, 3 units.
    units = [3, 2, 1, 2, 1, 2, 1, 2, 3]
    (product, day, sold, days, mean, score), = alerts
    assert (product, day, sold, days) == (1, SPIKE, 9, 9)
    assert mean == pytest.approx(statistics.mean(units))
    assert score == pytest.approx((9 - statistics.mean(units)) / statistics.pstdev(units))


def test_only_restated_days_are_rewritten(spark, tmp_path):
    schema = "store_id int, order_date date, revenue decimal(38,2), units long, lines long, restated boolean"

    def days(*rows):
        made = [(1, dt.date(2019, 1, d), Decimal(r), r, 1, restated) for d, r, restated in rows]
        return spark.createDataFrame(made, schema)

    table = str(tmp_path / "daily")
    daily_revenue.write_daily_table(days((1, 10, False), (2, 20, False)).drop("restated"), table)
    daily_revenue.overwrite_restated_days(spark, days((1, 11, False), (2, 25, True)), table)
    found = spark.read.parquet(table).select("order_date", "units").collect()
    assert {(r.order_date.day, r.units) for r in found} == {(1, 10), (2, 25)}


def test_each_day_of_the_daily_table_is_one_file(spark, tmp_path):
    made = [(store, dt.date(2019, 1, 1 + store % 2), Decimal(1), 1, 1) for store in range(40)]
    daily = spark.createDataFrame(made, "store_id int, order_date date, revenue decimal(38,2), units long, lines long")
    daily_revenue.write_daily_table(daily.repartition(4), str(tmp_path / "daily"))
    assert len(list(tmp_path.glob("daily/order_date=*/*.parquet"))) == 2


def _joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Join " in line]


def test_dedup_takes_earlier_copies_from_the_state_without_a_broadcast(spark):
    at = dt.datetime(2020, 1, 20)
    keys = [(1, "2020-01-01", 1, "2", 1, None), (2, "2020-01-01", 1, "2", 1, None), (3, None, 1, "2", 1, 1)]
    batch = transaction_feed(spark, [(*key, at) for key in keys])
    seen = [dt.datetime(2020, 1, 10), dt.datetime(2020, 1, 2)]
    state = spark.createDataFrame([(*key, t) for key, t in zip(keys, seen)], dedup._STATE_SCHEMA)
    emitted = dedup.emitted_copies(batch, state, 14)
    assert sorted(r.order_id for r in emitted.collect()) == [2, 3]
    assert _joins(emitted) == []


def test_stream_masters_too_large_to_broadcast_are_shuffled(spark, tmp_path):
    feeds = golden_feeds(spark)
    many = spark.range(20_000).selectExpr("id AS customer_id", "'Ann' AS customer_name", "'Female' AS gender")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "500k")
    try:
        products, customers = master_snapshots(spark, feeds.product_feed, many, str(tmp_path))
        rows = spark.createDataFrame([(1, 1)], "customer_id long, product_id long").repartition(2)
        assert "SortMergeJoin" in _joins(rows.join(customers.select("customer_id", "gender"), "customer_id", "left"))[0]
        assert "BroadcastHashJoin" in _joins(rows.join(products, "product_id", "left"))[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_daily_sums_do_not_join_the_customers(spark, tmp_path):
    feeds = golden_feeds(spark)
    masters = master_snapshots(spark, feeds.product_feed, feeds.customer_feed, str(tmp_path))
    rows = daily_revenue.classify_sales(feeds.transaction_feed, *masters, 3)
    assert len(_joins(daily_revenue.daily_sums(rows))) == 1
    assert len(_joins(spike_alerts.product_day_sums(rows))) == 1
