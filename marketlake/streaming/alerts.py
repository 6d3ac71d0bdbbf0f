"""Alert rules on sample streams, with run state kept per series.

A rule's expression is a series' latest value within the lookback, or its
reset-aware increase or rate over a trailing range; the rule breaches where
the expression passes a threshold, and fires once it has held long enough.
An instant T is evaluated once the watermark (latest sample time minus the
allowed delay) has passed it, because no sample that could still change the
expression at T is expected after that.  Each series keeps only the samples
still inside the lookback or range of its next instant and the open run (its
start and last breaching instant), so state stays bounded however long the
stream runs.  The evaluation of a batch of instants is vectorised with numpy.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake.operators import timeseries as ts

# The state functions run in Python workers, which may not have this package
# installed: ship this module's functions by value.  Their globals hold only
# numbers, numpy and pandas, never other modules of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_US = 1_000_000

STATE_SCHEMA = ("buf_ts array<bigint>, buf_val array<double>, next_t bigint, "
                "run_start bigint, last_breach bigint")
OUTPUT_SCHEMA = "series_key string, t_us bigint, value double, run_us bigint"


def _latest_within(times: np.ndarray, values: np.ndarray, instants: np.ndarray,
                   lookback: int) -> tuple[np.ndarray, np.ndarray]:
    """Latest sample with T - lookback < ts <= T for each instant T."""
    idx = np.searchsorted(times, instants, side="right") - 1
    has = idx >= 0
    vals = np.full(len(instants), np.nan)
    vals[has] = values[idx[has]]
    fresh = np.zeros(len(instants), dtype=bool)
    fresh[has] = times[idx[has]] > instants[has] - lookback
    return vals, fresh


def _increase_over(times: np.ndarray, values: np.ndarray, instants: np.ndarray,
                   range_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Reset-aware, extrapolated increase over [T - range, T) for each T,
    with the same rules as the batch ``counter_increase``."""
    out = np.full(len(instants), np.nan)
    if len(times) < 2:
        return out, np.zeros(len(instants), dtype=bool)
    step_delta = np.where(values[1:] < values[:-1], values[1:], values[1:] - values[:-1])
    cum = np.concatenate([[0.0], np.cumsum(step_delta)])     # cum[i]: deltas up to sample i
    lo = np.searchsorted(times, instants - range_us, side="left")
    hi = np.searchsorted(times, instants, side="left")
    ok = (hi - lo) >= 2
    lo, hi, t = lo[ok], hi[ok], instants[ok]
    n = hi - lo
    raw = cum[hi - 1] - cum[lo]
    t_first, t_last, v_first = times[lo], times[hi - 1], values[lo]
    span = (t_last - t_first) / _US
    gap = span / (n - 1)
    head = (t_first - (t - range_us)) / _US
    tail = (t - t_last) / _US
    capped = (raw > 0) & (v_first >= 0)
    head = np.where(capped, np.minimum(head, span * v_first / np.where(raw > 0, raw, 1.0)), head)
    head = np.where(head >= 1.1 * gap, gap / 2, head)
    tail = np.where(tail >= 1.1 * gap, gap / 2, tail)
    out[ok] = raw * (span + head + tail) / span
    return out, ok


def run_evaluator(condition: Callable[[np.ndarray], np.ndarray],
                  expression: str = "value", range_s: int = 60, scale: float = 1.0,
                  lookback_s: int = ts.LOOKBACK_S, step_s: int = ts.STEP_S):
    """Build the per-series state function for ``applyInPandasWithState``.

    ``expression`` is 'value' (latest sample within the lookback),
    'increase' or 'rate' (over the trailing ``range_s``); the result is
    multiplied by ``scale`` before ``condition`` (array to boolean array)
    decides which instants breach.
    """
    step = step_s * ts.US
    lookback = lookback_s * ts.US
    range_us = range_s * ts.US
    keep_us = lookback if expression == "value" else range_us

    def expr_at(times, values, instants):
        if expression == "value":
            vals, valid = _latest_within(times, values, instants, lookback)
        else:
            vals, valid = _increase_over(times, values, instants, range_us)
            if expression == "rate":
                vals = vals / range_s
        return vals * scale, valid

    def evaluate(key: tuple, batches: Iterator[pd.DataFrame],
                 state: GroupState) -> Iterator[pd.DataFrame]:
        (series_key,) = key
        if state.exists:
            buf_ts, buf_val, next_t, run_start, last_breach = state.get
            times = np.asarray(buf_ts or [], dtype=np.int64)
            values = np.asarray(buf_val or [], dtype=np.float64)
        else:
            times, values = np.empty(0, np.int64), np.empty(0, np.float64)
            next_t = run_start = last_breach = None
        new = [b for b in batches if len(b)]
        if new:
            df = pd.concat(new)
            new_t = df["ts_us"].to_numpy(np.int64)
            new_v = df["value"].to_numpy(np.float64)
            if next_t is not None:
                # Instants already evaluated are final; a late sample is kept
                # only if it can still matter for a later instant.
                keep = new_t >= next_t - keep_us
                new_t, new_v = new_t[keep], new_v[keep]
            times = np.concatenate([times, new_t])
            values = np.concatenate([values, new_v])
            # Repeated samples at one instant are copies: keep one.
            times, first = np.unique(times, return_index=True)
            values = values[first]
        if next_t is None:
            if len(times) == 0:
                return
            next_t = int(-(-int(times[0]) // step) * step)

        watermark = state.getCurrentWatermarkMs() * 1000
        last_t = (watermark // step) * step
        out = []
        if last_t >= next_t:
            instants = np.arange(next_t, last_t + step, step, dtype=np.int64)
            vals, valid = expr_at(times, values, instants)
            breach = valid & condition(np.where(valid, vals, 0.0))
            b_t, b_v = instants[breach], vals[breach]
            if len(b_t):
                runs = _runs(b_t, last_breach, run_start, step)
                run_start, last_breach = int(runs[-1]), int(b_t[-1])
                out.append(pd.DataFrame({"series_key": series_key, "t_us": b_t,
                                         "value": b_v, "run_us": runs}))
            next_t = int(last_t + step)
            keep = times >= next_t - keep_us
            times, values = times[keep], values[keep]

        # An open run outlives its samples: a late one may still carry it on.
        if len(times) == 0 and last_breach != next_t - step:
            state.remove()
        else:
            state.update((times.tolist(), values.tolist(), next_t, run_start, last_breach))
            state.setTimeoutTimestamp(max(next_t // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        yield from out

    return evaluate


RATIO_STATE_SCHEMA = ("num_ts array<bigint>, num_val array<double>, den_ts array<bigint>, "
                      "den_val array<double>, next_t bigint, run_start bigint, "
                      "last_breach bigint")


def _runs(b_t: np.ndarray, last_breach, run_start, step: int) -> np.ndarray:
    """Run start of each breaching instant, continuing an open run."""
    prev = np.concatenate([[last_breach if last_breach is not None else -step * 2], b_t[:-1]])
    starts = (b_t - prev) != step
    run_id = np.cumsum(starts)
    first_of_run = b_t[starts]
    if not starts[0]:
        return np.concatenate([[run_start], first_of_run])[run_id]
    return first_of_run[run_id - 1]


def ratio_evaluator(condition: Callable[[np.ndarray], np.ndarray], numerator: str,
                    lookback_s: int = ts.LOOKBACK_S, step_s: int = ts.STEP_S):
    """State function for a rule on numerator / denominator of two series
    with identical labels (rows of metric ``numerator`` and of any other
    metric).  Both latest values must lie within the lookback; a zero
    denominator gives no value and never breaches."""
    step = step_s * ts.US
    lookback = lookback_s * ts.US

    def merge(t, v, new_t, new_v, next_t):
        if next_t is not None:
            keep = new_t > next_t - lookback
            new_t, new_v = new_t[keep], new_v[keep]
        t, first = np.unique(np.concatenate([t, new_t]), return_index=True)
        return t, np.concatenate([v, new_v])[first]

    def evaluate(key: tuple, batches: Iterator[pd.DataFrame],
                 state: GroupState) -> Iterator[pd.DataFrame]:
        (series_key,) = key
        if state.exists:
            n_t, n_v, d_t, d_v, next_t, run_start, last_breach = state.get
            n_t, d_t = np.asarray(n_t or [], np.int64), np.asarray(d_t or [], np.int64)
            n_v, d_v = np.asarray(n_v or [], np.float64), np.asarray(d_v or [], np.float64)
        else:
            n_t = d_t = np.empty(0, np.int64)
            n_v = d_v = np.empty(0, np.float64)
            next_t = run_start = last_breach = None
        new = [b for b in batches if len(b)]
        if new:
            df = pd.concat(new)
            is_num = (df["metric"] == numerator).to_numpy()
            t_all = df["ts_us"].to_numpy(np.int64)
            v_all = df["value"].to_numpy(np.float64)
            n_t, n_v = merge(n_t, n_v, t_all[is_num], v_all[is_num], next_t)
            d_t, d_v = merge(d_t, d_v, t_all[~is_num], v_all[~is_num], next_t)
        if next_t is None:
            if len(n_t) + len(d_t) == 0:
                return
            first = min(int(x[0]) for x in (n_t, d_t) if len(x))
            next_t = int(-(-first // step) * step)

        watermark = state.getCurrentWatermarkMs() * 1000
        last_t = (watermark // step) * step
        out = []
        if last_t >= next_t:
            instants = np.arange(next_t, last_t + step, step, dtype=np.int64)
            num, has_num = _latest_within(n_t, n_v, instants, lookback)
            den, has_den = _latest_within(d_t, d_v, instants, lookback)
            valid = has_num & has_den & (den != 0)
            vals = np.where(valid, num / np.where(valid, den, 1.0), np.nan)
            breach = valid & condition(np.where(valid, vals, 0.0))
            b_t, b_v = instants[breach], vals[breach]
            if len(b_t):
                runs = _runs(b_t, last_breach, run_start, step)
                run_start, last_breach = int(runs[-1]), int(b_t[-1])
                out.append(pd.DataFrame({"series_key": series_key, "t_us": b_t,
                                         "value": b_v, "run_us": runs}))
            next_t = int(last_t + step)
            n_keep, d_keep = n_t > next_t - lookback, d_t > next_t - lookback
            n_t, n_v, d_t, d_v = n_t[n_keep], n_v[n_keep], d_t[d_keep], d_v[d_keep]

        if len(n_t) + len(d_t) == 0 and last_breach != next_t - step:
            state.remove()
        else:
            state.update((n_t.tolist(), n_v.tolist(), d_t.tolist(), d_v.tolist(), next_t,
                          run_start, last_breach))
            state.setTimeoutTimestamp(max(next_t // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        yield from out

    return evaluate


def ratio_alert_stream(samples: DataFrame, numerator: str, denominator: str, op: str,
                       threshold: float, hold_s: int, severity: str,
                       numerator_equal: dict[str, str] | None = None,
                       delay_s: int = ts.LOOKBACK_S) -> DataFrame:
    """An alert rule on numerator / denominator of series with identical
    labels over a sample stream (for example memory use over its limit)."""
    prepared = ts.prepare_samples(samples)
    num = ts.select_series(prepared, numerator, equal=numerator_equal)
    den = ts.select_series(prepared, denominator)
    both = num.unionByName(den).withWatermark("ts", f"{delay_s} seconds")
    compare = _COMPARE[op]
    fn = ratio_evaluator(lambda v: compare(v, threshold), numerator)
    runs = (both.select("group_key", "metric", "ts_us", "value", "ts").groupBy("group_key")
            .applyInPandasWithState(fn, OUTPUT_SCHEMA, RATIO_STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))
    return _with_states(runs, hold_s, severity)


_COMPARE = {">": np.greater, ">=": np.greater_equal, "<": np.less, "<=": np.less_equal,
            "==": np.equal, "!=": np.not_equal}


def _with_states(runs: DataFrame, hold_s: int, severity: str) -> DataFrame:
    state = F.when(F.col("t_us") - F.col("run_us") >= F.lit(hold_s * ts.US), F.lit("firing")) \
        .otherwise(F.lit("pending"))
    return runs.select("series_key", F.timestamp_micros("t_us").alias("eval_ts"), "value",
                       F.timestamp_micros("run_us").alias("run_start"), state.alias("state"),
                       F.lit(severity).alias("severity"))


def alert_stream(samples: DataFrame, metric: str, op: str, threshold: float, hold_s: int,
                 severity: str, expression: str = "value", range_s: int = 60,
                 scale: float = 1.0, equal: dict[str, str] | None = None,
                 delay_s: int = ts.LOOKBACK_S) -> DataFrame:
    """An alert rule over a sample stream: breaching instants with run
    start, pending/firing state and severity.  Instants are evaluated once
    the watermark (latest sample minus ``delay_s``) has passed them."""
    prepared = ts.select_series(ts.prepare_samples(samples), metric, equal=equal)
    timed = prepared.withWatermark("ts", f"{delay_s} seconds")
    compare = _COMPARE[op]
    fn = run_evaluator(lambda v: compare(v, threshold), expression=expression,
                       range_s=range_s, scale=scale)
    runs = (timed.select("group_key", "ts_us", "value", "ts").groupBy("group_key")
            .applyInPandasWithState(fn, OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))
    return _with_states(runs, hold_s, severity)


def start_alerts(alerts: DataFrame, path: str, checkpoint: str,
                 trigger: str | None = "15 seconds", available_now: bool = False) -> StreamingQuery:
    """Write alert rows to ``path`` as they are decided."""
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger)
    return writer.start(path)


def lag_alert_stream(samples: DataFrame, threshold: float = 1000.0, hold_s: int = 120,
                     severity: str = "critical", metric: str = "kafka_consumergroup_lag_sum",
                     lookback_s: int = ts.LOOKBACK_S) -> DataFrame:
    """Streaming consumer-lag alert: lag value above the threshold."""
    return alert_stream(samples, metric, ">", threshold, hold_s, severity, delay_s=lookback_s)


def start_lag_alerts(samples: DataFrame, path: str, checkpoint: str,
                     trigger: str | None = "15 seconds", available_now: bool = False) -> StreamingQuery:
    """Write lag alert rows to ``path`` as they are decided."""
    return start_alerts(lag_alert_stream(samples), path, checkpoint, trigger, available_now)
