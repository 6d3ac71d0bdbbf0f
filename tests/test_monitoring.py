"""Panels, series jobs and alert rules over metric samples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import timeseries as ts
from marketlake.plans import monitoring as mon
from support import assert_matches_sql

NAMES = ["series_resample", "counter_increases", "histogram_quantiles", "panel_current_price",
         "panel_price_trend", "panel_move_alerts", "panel_volume", "panel_message_rate",
         "panel_send_latency_p95", "panel_batch_total", "panel_batch_duration_p95",
         "panel_feed_errors", "panel_container_cpu", "panel_container_memory", "panel_host_cpu",
         "panel_host_memory", "panel_disk_used", "panel_network_io", "alert_consumer_lag",
         "alert_extreme_move", "alert_silent_feed", "alert_container_cpu",
         "alert_container_memory"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(mon, name)(spark, folder)
    assert_matches_sql(df, folder, getattr(mon, name.upper() + "_SQL"))


T0 = dt.datetime(2025, 3, 9, 23, 0, 0)


def _samples(spark, rows):
    data = [(m, lab, T0 + dt.timedelta(seconds=s), float(v)) for m, lab, s, v in rows]
    return ts.prepare_samples(spark.createDataFrame(
        data, "metric string, labels string, ts timestamp, value double"))


def test_increase_by_hand(spark):
    lab = '{"instance":"a","job":"j"}'
    # Counter 10, 20, 5 (a reset), 15 at 5, 20, 35 and 50 s; evaluated at 60 s.
    s = _samples(spark, [("c_total", lab, 5, 10), ("c_total", lab, 20, 20),
                         ("c_total", lab, 35, 5), ("c_total", lab, 50, 15),
                         ("c_total", lab, 60, 15)])
    inc = ts.counter_increase(s, 60)
    row = inc.where(F.col("eval_ts") == F.lit(T0 + dt.timedelta(seconds=60))).collect()[0]
    assert row.raw == pytest.approx(25.0)
    assert row.increase == pytest.approx(33.333333, rel=1e-6)
    assert row.rate == pytest.approx(0.555556, rel=1e-5)


def test_quantile_by_hand(spark):
    bounds = ["0.001", "0.005", "0.01", "0.05", "0.1", "0.5", "1", "+Inf"]
    cum = [10, 50, 80, 90, 100, 100, 100, 100]
    rates = spark.createDataFrame([("h", "k", 0, le, float(r)) for le, r in zip(bounds, cum)],
                                  "metric string, group_key string, t_us long, le string, rate double")
    q = ts.bucket_quantiles(rates, [0.95, 0.5]).collect()
    got = {r.q: r.value for r in q}
    assert got[0.95] == pytest.approx(0.075)
    assert got[0.5] == pytest.approx(0.005)


def test_quantile_edges(spark):
    rows = [("h", "z", 0, "0.1", 0.0), ("h", "z", 0, "+Inf", 0.0),
            ("h", "inf", 0, "0.1", 1.0), ("h", "inf", 0, "1", 2.0), ("h", "inf", 0, "+Inf", 10.0),
            ("h", "noinf", 0, "0.1", 1.0)]
    rates = spark.createDataFrame(rows, "metric string, group_key string, t_us long, le string, rate double")
    got = {r.group_key: r.value for r in ts.bucket_quantiles(rates, [0.95]).collect()}
    assert got == {"z": None, "inf": 1.0}


def _breaches(spark, seconds):
    return spark.createDataFrame([("k", s * ts.US) for s in seconds], "group_key string, t_us long")


def test_hold_by_hand(spark):
    states = ts.alert_states(_breaches(spark, range(0, 136, 15)), 120, keys=["group_key"])
    got = {r.t_us // ts.US: r.state for r in states.collect()}
    assert got[105] == "pending" and got[120] == "firing" and got[135] == "firing"


def test_hold_interrupted(spark):
    seconds = [s for s in range(0, 211, 15) if s != 60]
    states = ts.alert_states(_breaches(spark, seconds), 120, keys=["group_key"])
    got = {r.t_us // ts.US: (r.state, r.run_start) for r in states.collect()}
    assert got[75][1] == dt.datetime(1970, 1, 1, 0, 1, 15)
    assert got[180][0] == "pending" and got[195][0] == "firing"


def test_alert_summary(spark, sf001):
    df = mon.alert_consumer_lag(spark, sf001, with_summary=True)
    rows = df.limit(5).collect()
    assert all(r.summary.startswith("Consumer group ") for r in rows)


def _simple_runs(seconds, hold_s):
    out, start, prev = {}, None, None
    for t in sorted(seconds):
        start = start if prev is not None and t - prev == 15 else t
        out[t] = (start, "firing" if t - start >= hold_s else "pending")
        prev = t
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_runs_across_small_chunks(spark, seed):
    import random
    rng = random.Random(seed)
    # Made-up breach pattern: long runs crossing many 4-instant chunks, with gaps.
    seconds, t = [], 0
    while t < 15 * 400:
        if rng.random() < 0.8:
            seconds.append(t)
        t += 15 * (1 if rng.random() < 0.9 else rng.randint(2, 6))
    states = ts.alert_states(_breaches(spark, seconds), 120, keys=["group_key"], chunk_steps=4)
    got = {r.t_us // ts.US: (int(r.run_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.state)
           for r in states.collect()}
    assert got == _simple_runs(seconds, 120)


ALERTS = ["alert_consumer_lag", "alert_extreme_move", "alert_silent_feed", "alert_container_cpu",
          "alert_container_memory"]


@pytest.mark.parametrize("name", ALERTS)
def test_alerts_at_larger_scale(spark, sf01, name):
    df = getattr(mon, name)(spark, sf01)
    assert df.where("state = 'firing'").count() > 0
    assert_matches_sql(df, sf01, getattr(mon, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ALERTS)
def test_alert_summaries(spark, sf01, name):
    df = getattr(mon, name)(spark, sf01, with_summary=True)
    rows = df.limit(20).collect()
    assert rows and all(r.summary and "{" not in r.summary for r in rows)
    assert df.count() == getattr(mon, name)(spark, sf01).count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exported_metrics_match_sql(spark, request, which):
    from marketlake.plans import market
    folder = request.getfixturevalue(which)
    assert_matches_sql(market.export_metrics(spark, folder), folder, market.EXPORT_METRICS_SQL)


def test_metrics_of_empty_logs(spark, odd, scratch):
    from marketlake.plans import market
    from marketlake.sources import tables
    for name in ("ticks", "candles", "deliveries", "feed_errors", "stream_batches"):
        tables.read_table(spark, odd, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    found = {(r.metric, r.labels): r.value for r in market.export_metrics(spark, scratch).collect()}
    assert found["spark_microbatches_total", "{}"] == found["spark_batch_duration_seconds_count", "{}"] == 0
    assert {metric.rsplit("_", 1)[0] for metric, _ in found} == {"spark_microbatches", "spark_batch_duration_seconds"}
    assert ("spark_batch_duration_seconds_bucket", '{"le":"1.0"}') in found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_alert_log_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    log = mon.run_alert_rules(spark, folder)
    assert_matches_sql(log.drop("summary"), folder, mon.RUN_ALERT_RULES_SQL)
    rows = log.collect()
    assert {r.rule for r in rows} == set(mon.alert_rules())
    for r in rows:
        assert (r.fired_at - r.run_start).total_seconds() == mon.alert_rules()[r.rule].hold_s
        labels = dict(pair.split("=", 1) for pair in r.series_key.split(","))
        assert f"{r.value:,.2f}" in r.summary
        assert all(labels[n] in r.summary for n in ("par", "tipo", "topic", "name") if n in labels)


def test_alert_log_ignores_order_and_repeats(spark, sf001, scratch):
    from marketlake.operators import timeseries as ts
    from marketlake.sources import tables
    from support import assert_same_rows, rows_of
    samples = tables.read_table(spark, sf001, "alert_samples")
    twice = samples.orderBy("value").unionAll(samples)
    logs = [mon.evaluate_rules(ts.prepare_samples(s), mon.alert_rules(), f"{scratch}/{i}")
            for i, s in enumerate((samples, twice))]
    assert_same_rows(*[rows_of([tuple(r) for r in log.collect()]) for log in logs])
