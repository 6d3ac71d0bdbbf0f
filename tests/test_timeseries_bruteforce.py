"""Time-series operators against direct Python implementations of their
definitions, on made-up series that cross hour boundaries and include
counter resets, repeated samples, gaps and several series."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketlake.operators import timeseries as ts

STEP = 15_000_000
T0 = int(dt.datetime(2025, 3, 9, 21, 50, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def _made_up_series(seed: int):
    rng = random.Random(seed)
    rows = []
    for s in range(3):
        labels = '{"instance":"i%d","job":"j"}' % s
        t, v = T0 + rng.randint(0, 20) * 1_000_000, 0.0
        while t < T0 + 3 * 3600 * 1_000_000:
            v = 0.0 if rng.random() < 0.03 else v + rng.random() * 10
            rows.append(("c_total", labels, t, v))
            if rng.random() < 0.05:
                rows.append(("c_total", labels, t, v))        # a repeated copy
            t += rng.choice([5, 10, 15, 20]) * 1_000_000 + rng.randint(0, 999_999)
            if rng.random() < 0.01:
                t += rng.randint(60, 900) * 1_000_000         # a scrape gap
    return rows


def _frame(spark, rows):
    data = [(m, lab, dt.datetime.fromtimestamp(t / 1e6, dt.timezone.utc).replace(tzinfo=None), v)
            for m, lab, t, v in rows]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return ts.prepare_samples(spark.createDataFrame(
        data, "metric string, labels string, ts timestamp, value double"))


def _series(rows):
    by = {}
    for m, lab, t, v in rows:
        by.setdefault((m, lab), {})[t] = v
    return {k: sorted(d.items()) for k, d in by.items()}


def _grid(rows):
    lo = min(r[2] for r in rows)
    hi = max(r[2] for r in rows)
    return range(-(-lo // STEP) * STEP, hi // STEP * STEP + 1, STEP)


def _brute_increase(rows, r_s):
    r = r_s * 1_000_000
    out = {}
    for key, samples in _series(rows).items():
        for t in _grid(rows):
            win = [(ts_, v) for ts_, v in samples if t - r <= ts_ < t]
            if len(win) < 2:
                continue
            raw = sum(v if v < pv else v - pv for (_, pv), (_, v) in zip(win, win[1:]))
            span = (win[-1][0] - win[0][0]) / 1e6
            gap = span / (len(win) - 1)
            head = (win[0][0] - (t - r)) / 1e6
            tail = (t - win[-1][0]) / 1e6
            if raw > 0 and win[0][1] >= 0:
                head = min(head, span * win[0][1] / raw)
            head = gap / 2 if head >= 1.1 * gap else head
            tail = gap / 2 if tail >= 1.1 * gap else tail
            out[(key[1], t)] = (raw, raw * (span + head + tail) / span)
    return out


def _brute_values(rows, lookback_s=300):
    out = {}
    for key, samples in _series(rows).items():
        for t in _grid(rows):
            win = [(ts_, v) for ts_, v in samples if t - lookback_s * 1_000_000 < ts_ <= t]
            if win:
                out[(key[1], t)] = win[-1][1]
    return out


@pytest.mark.parametrize("seed", [7, 8])
@pytest.mark.parametrize("range_s", [60, 100, 300, 10_800])
def test_increase_matches_definition(spark, seed, range_s):
    rows = _made_up_series(seed)
    got = {(r.labels_key, r.t_us): (r.raw, r.increase)
           for r in ts.counter_increase(_frame(spark, rows), range_s)
           .selectExpr("series_key AS labels_key", "t_us", "raw", "increase").collect()}
    want = {(k.replace('"', "").replace("{", "").replace("}", "").replace(":", "="), t): v
            for (k, t), v in _brute_increase(rows, range_s).items()}
    assert got.keys() == want.keys()
    for k, (raw, inc) in want.items():
        assert got[k][0] == pytest.approx(raw, rel=1e-9, abs=1e-9)
        assert got[k][1] == pytest.approx(inc, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("seed", [7])
def test_instant_values_match_definition(spark, seed):
    rows = _made_up_series(seed)
    got = {(r.series_key, r.t_us): r.value
           for r in ts.instant_values(_frame(spark, rows)).collect()}
    want = {(k.replace('"', "").replace("{", "").replace("}", "").replace(":", "="), t): v
            for (k, t), v in _brute_values(rows).items()}
    assert got == want
