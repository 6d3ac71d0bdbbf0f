"""Time-series operators over scraped metric samples.

Input rows are ``(metric, labels, ts, value)`` with ``labels`` a JSON object
of label name to value.  A series is (metric, labels).  These operators
compute what monitoring dashboards and alert rules evaluate: the value of a
series at regular instants, reset-aware counter increases and rates,
quantiles from cumulative histogram buckets, series arithmetic and joins,
and alert states that fire once a condition has held long enough.

Evaluation instants are the multiples of ``step`` (15 s) between the
earliest and latest selected sample.  Times are handled as epoch
microseconds (``_us`` columns) so window arithmetic is exact.

Scale: nothing here sorts a whole series in one task.  Samples are put in
order within (series, chunk of time) partitions; the few samples that reach
from one chunk into the next are dealt to both, so neither lookbacks nor
previous samples need a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import step_band

US = 1_000_000
STEP_S = 15
LOOKBACK_S = 300
_HOUR_US = 3600 * US

SERIES = ["metric", "series_key"]


# ---------------------------------------------------------------------------
# Samples and selection.

def _key_of(entries: Column) -> Column:
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])),
                        ",")


def prepare_samples(samples: DataFrame) -> DataFrame:
    """Parse labels, build series keys and drop NaN values.

    Adds ``lab`` (map of labels), ``series_key`` (labels sorted by name as
    name=value joined by ','), ``group_key`` (the same without ``le``), ``le``
    and ``ts_us``.  Repeated samples of a series at one instant are exact
    copies; lookups of the latest value are unaffected by them, and the
    counter path drops them inside its ordered window, so no separate
    de-duplication shuffle is needed.  Works on streams too.
    """
    lab = F.from_json("labels", "map<string,string>")
    return (samples.where(~F.isnan("value"))
            .withColumn("lab", lab)
            .withColumn("_entries", F.array_sort(F.map_entries("lab")))
            .withColumn("series_key", _key_of(F.col("_entries")))
            .withColumn("group_key", _key_of(F.filter("_entries", lambda e: e["key"] != F.lit("le"))))
            .withColumn("le", F.col("lab")["le"])
            .withColumn("ts_us", F.unix_micros("ts"))
            .drop("_entries"))


def label(name: str) -> Column:
    """A label's value; a missing label counts as ''."""
    return F.coalesce(F.col("lab")[name], F.lit(""))


def select_series(samples: DataFrame, metrics: Sequence[str] | str,
                  equal: dict[str, str] | None = None, not_equal: dict[str, str] | None = None,
                  match: dict[str, str] | None = None,
                  not_match: dict[str, str] | None = None) -> DataFrame:
    """Keep samples of the given metrics whose labels pass every matcher.

    The metric test is on a stored column, so it is pushed to the Parquet scan.
    """
    return samples.where(in_series(metrics, equal, not_equal, match, not_match))


def in_series(metrics: Sequence[str] | str, equal: dict[str, str] | None = None,
              not_equal: dict[str, str] | None = None, match: dict[str, str] | None = None,
              not_match: dict[str, str] | None = None) -> Column:
    """Whether a sample is of one of the metrics and passes every label
    matcher.  Regex matchers are anchored to the whole value."""
    names = [metrics] if isinstance(metrics, str) else list(metrics)
    cond = F.col("metric").isin(names)
    for k, v in (equal or {}).items():
        cond = cond & (label(k) == F.lit(v))
    for k, v in (not_equal or {}).items():
        cond = cond & (label(k) != F.lit(v))
    for k, v in (match or {}).items():
        cond = cond & label(k).rlike(f"^(?:{v})$")
    for k, v in (not_match or {}).items():
        cond = cond & ~label(k).rlike(f"^(?:{v})$")
    return cond


def grid_bounds(selected: DataFrame, step_s: int = STEP_S) -> tuple[Column, Column]:
    """First and last evaluation instant (epoch microseconds): the multiples
    of the step from the earliest to the latest selected sample.

    The two numbers come from one small aggregate run before the job, so the
    job plan holds them as literals: no repeated subquery, and time filters
    built from them can reach the Parquet scan.  No samples give an empty
    grid.
    """
    step = step_s * US
    lo, hi = selected.agg(F.min("ts_us"), F.max("ts_us")).first()
    if lo is None:
        return F.lit(0).cast("long"), F.lit(-1).cast("long")
    return F.lit(-(-lo // step) * step).cast("long"), F.lit(hi // step * step).cast("long")


def _since(t_us: Column) -> Column:
    """Samples strictly after ``t_us`` (a literal), written on the stored
    timestamp so that Parquet can skip older row groups."""
    return F.col("ts") > F.timestamp_micros(t_us)


def floor_to_step(t_us: Column, step_us: int) -> Column:
    """Greatest multiple of the step not after ``t_us`` (exact integers)."""
    return t_us - F.pmod(t_us, F.lit(step_us))


def ceil_to_step(t_us: Column, step_us: int) -> Column:
    """Least multiple of the step not before ``t_us``."""
    return floor_to_step(t_us + F.lit(step_us - 1), step_us)


def _in_grid(bounds: tuple[Column, Column], t: str = "t_us") -> Column:
    return (F.col(t) >= bounds[0]) & (F.col(t) <= bounds[1])


def _as_eval(df: DataFrame) -> DataFrame:
    return df.withColumn("eval_ts", F.timestamp_micros("t_us"))


# ---------------------------------------------------------------------------
# Instant values.

def _in_chunks(selected: DataFrame, keys: Sequence[str], chunk_us: int, reach_us: int) -> DataFrame:
    """Deal samples to chunks of time, ``_from`` being the chunk's start.

    A sample less than ``reach_us`` before a chunk's start is dealt to that
    chunk too, so each (series, chunk) holds all it needs from before.
    """
    first = floor_to_step(F.col("ts_us"), chunk_us)
    last = floor_to_step(F.col("ts_us") + F.lit(reach_us - 1), chunk_us)
    return selected.select(*keys, "ts_us", "value",
                           F.explode(F.sequence(first, last, F.lit(chunk_us).cast("long"))).alias("_from"))


def instant_values(selected: DataFrame, keys: Sequence[str] = SERIES,
                   bounds: tuple[Column, Column] | None = None,
                   lookback_s: int = LOOKBACK_S, step_s: int = STEP_S) -> DataFrame:
    """Value of each series at every grid instant T: its latest sample with
    T - lookback < ts <= T; instants without one give no row.

    A sample serves the instants from its own time until the next sample or
    the end of its lookback.  Samples are put in order within (series, chunk)
    partitions, in one shuffle, and each gives only the instants it serves.
    Returns ``keys + [t_us, value, eval_ts]``.
    """
    if bounds is None:
        bounds = grid_bounds(selected, step_s)
    step, lookback = step_s * US, lookback_s * US
    chunk = max(_HOUR_US, lookback)
    # Instants start at bounds[0]: older samples cannot be the latest in any
    # lookback.
    dealt = _in_chunks(selected.where(_since(bounds[0] - F.lit(lookback))), keys, chunk, lookback)
    following = F.lead("ts_us").over(Window.partitionBy(*keys, "_from").orderBy("ts_us"))
    end = F.least(following, F.col("ts_us") + F.lit(lookback), F.col("_from") + F.lit(chunk), bounds[1] + F.lit(1))
    served = (dealt.withColumn("_end", end)
              .withColumn("_first", ceil_to_step(F.greatest("ts_us", "_from", bounds[0]), step))
              .withColumn("_last", floor_to_step(F.col("_end") - F.lit(1), step))
              .where(F.col("_first") <= F.col("_last")))
    instants = F.sequence("_first", "_last", F.lit(step).cast("long"))
    return _as_eval(served.select(*keys, F.explode(instants).alias("t_us"), "value"))


def latest_values(selected: DataFrame, keys: Sequence[str] = SERIES,
                  lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Value of each series at T_end, the latest selected sample time: its
    latest sample within the lookback.  T_end is found first; only samples
    inside its lookback are read and aggregated, so a long history is not
    reduced for one instant."""
    last = selected.agg(F.max("ts_us")).first()[0]
    t_end = F.lit(last if last is not None else 0).cast("long")
    recent = selected.where(_since(t_end - F.lit(lookback_s * US)))
    latest = (recent.groupBy(*keys)
              .agg(F.max_by("value", "ts_us").alias("value"), F.max("ts_us").alias("ts_us")))
    return (latest.withColumn("t_us", t_end)
            .select(*keys, "t_us", "value")
            .transform(_as_eval))


# ---------------------------------------------------------------------------
# Counter increases and rates.

def with_previous(selected: DataFrame, keys: Sequence[str], reach_us: int,
                  chunk_us: int = _HOUR_US) -> DataFrame:
    """Add the previous sample of the same series (prev_us, prev_value) when
    it lies less than ``reach_us`` back, and drop repeated copies of a sample.

    Partitions are (series, chunk), so no task holds more than a chunk of one
    series and what reaches into it.  ``_from`` is the chunk's start.  A row
    whose predecessor has the same time is a copy and is dropped.
    """
    w = Window.partitionBy(*keys, "_from").orderBy("ts_us")
    return (_in_chunks(selected, keys, chunk_us, reach_us)
            .withColumn("prev_us", F.lag("ts_us").over(w))
            .withColumn("prev_value", F.lag("value").over(w))
            .where((F.col("ts_us") >= F.col("_from"))
                   & ~F.coalesce(F.col("prev_us") == F.col("ts_us"), F.lit(False))))


def counter_increase(selected: DataFrame, range_s: int, keys: Sequence[str] = SERIES,
                     bounds: tuple[Column, Column] | None = None,
                     step_s: int = STEP_S) -> DataFrame:
    """Reset-aware growth of counters over the trailing range [T - r, T).

    For each series and instant T take the n >= 2 samples in range.  A step's
    delta is v - previous, or v after a drop (a counter reset); ``raw`` sums
    the deltas between samples in range.  ``increase`` extrapolates raw to
    the whole range: the gaps at either end count up to the average sample
    spacing (half of it beyond 1.1 spacings), and the start is not
    extrapolated below a zero counter.

    Samples are first summarised per slot of 15 seconds or less (count, first and last
    sample, sum of the deltas inside the slot, and the first sample's delta
    and predecessor time).  That grouping refines the (series, chunk)
    partitions of the previous-sample window, so it needs no shuffle.  Each
    slot is then offered to the r / step instants whose range holds it, and
    the slots are combined in one partial aggregate per (series, T): a
    slot's inner deltas always count, its first delta only when the
    predecessor lies in range.
    Returns ``keys + [t_us, eval_ts, n, raw, increase, rate]``.
    """
    step = step_s * US
    r = range_s * US
    bounds = bounds or grid_bounds(selected, step_s)
    # Slots fill both the range and the step; chunks are at least a range long.
    unit = math.gcd(step_s, range_s) * US
    chunk = -(-max(_HOUR_US, r) // step) * step
    # The first range begins at bounds[0] - r: older samples are in none.
    s = with_previous(selected.where(_since(bounds[0] - F.lit(r + 1))), keys, r, chunk)
    delta = F.when(F.col("value") < F.col("prev_value"), F.col("value")) \
        .otherwise(F.col("value") - F.col("prev_value"))
    slot = F.expr(f"ts_us div {unit}") * F.lit(unit)
    slots = (s.withColumn("_delta", delta).withColumn("_slot", slot)
             .groupBy(*keys, "_from", "_slot")
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.min("ts_us").alias("_t_first"), F.max("ts_us").alias("_t_last"),
                  F.min_by("value", "ts_us").alias("_v_first"),
                  F.sum(F.when(F.col("prev_us") >= F.col("_slot"), F.col("_delta")))
                  .alias("_inner"),
                  F.min_by("_delta", "ts_us").alias("_first_delta"),
                  F.min_by("prev_us", "ts_us").alias("_first_prev")))
    offered = (slots.select("*", F.explode(F.sequence(F.lit(0), F.lit(range_s // step_s))).alias("_j"))
               .withColumn("t_us", ceil_to_step(F.col("_slot") + F.lit(unit), step)
                           + F.col("_j").cast("long") * F.lit(step))
               .where(F.col("t_us") <= F.col("_slot") + F.lit(r))
               .where(_in_grid(bounds)))
    first_in_range = F.col("_first_prev") >= F.col("t_us") - F.lit(r)
    agg = (offered.groupBy(*keys, "t_us")
           .agg(F.sum("_n").alias("n"),
                F.min("_t_first").alias("t_first"), F.max("_t_last").alias("t_last"),
                F.min_by("_v_first", "_t_first").alias("v_first"),
                (F.coalesce(F.sum("_inner"), F.lit(0.0))
                 + F.coalesce(F.sum(F.when(first_in_range, F.col("_first_delta"))), F.lit(0.0)))
                .alias("raw"))
           .where(F.col("n") >= F.lit(2)))
    span = (F.col("t_last") - F.col("t_first")) / F.lit(float(US))
    gap = span / (F.col("n") - F.lit(1))
    head0 = (F.col("t_first") - (F.col("t_us") - F.lit(r))) / F.lit(float(US))
    tail0 = (F.col("t_us") - F.col("t_last")) / F.lit(float(US))
    capped = F.when((F.col("raw") > 0) & (F.col("v_first") >= 0),
                    F.least(head0, span * F.col("v_first") / F.col("raw"))).otherwise(head0)
    head = F.when(F.col("_head") >= F.lit(1.1) * F.col("_gap"), F.col("_gap") / 2).otherwise(F.col("_head"))
    tail = F.when(F.col("_tail") >= F.lit(1.1) * F.col("_gap"), F.col("_gap") / 2).otherwise(F.col("_tail"))
    out = (agg.withColumn("_span", span).withColumn("_gap", gap)
           .withColumn("_head", capped).withColumn("_tail", tail0)
           .withColumn("increase", F.col("raw") * (F.col("_span") + head + tail) / F.col("_span"))
           .withColumn("rate", F.col("increase") / F.lit(float(range_s))))
    return _as_eval(out.select(*keys, "t_us", "n", "raw", "increase", "rate"))


# ---------------------------------------------------------------------------
# Histogram quantiles.

def bucket_quantiles(bucket_rates: DataFrame, qs: Sequence[float],
                     keys: Sequence[str] = ("metric", "group_key")) -> DataFrame:
    """Quantiles interpolated from cumulative bucket rates.

    ``bucket_rates`` has ``keys``, ``t_us``, ``le`` (bound text, '+Inf' last)
    and ``rate``.  Per histogram and instant the buckets (bounded by the
    histogram's configuration, not by the data) are gathered in bound order.
    For rank = q x total, the first bucket whose rate reaches the rank is
    interpolated linearly from the previous bound (0 for the first); in the
    '+Inf' bucket the highest finite bound is returned; a zero total gives
    null; a histogram without '+Inf' gives no row.
    Returns ``keys + [t_us, eval_ts, q, value]``.
    """
    bound = F.when(F.col("le") == F.lit("+Inf"), F.lit(float("inf"))).otherwise(
        F.col("le").cast("double"))
    grouped = (bucket_rates.withColumn("_bound", bound)
               .groupBy(*keys, "t_us")
               .agg(F.array_sort(F.collect_list(F.struct(F.col("_bound").alias("b"),
                                                         F.col("rate").alias("r")))).alias("_bk")))
    last = F.element_at("_bk", -1)
    with_total = (grouped.where(last["b"] == F.lit(float("inf")))
                  .withColumn("_total", last["r"]))
    qdf = with_total.select("*", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    rank = F.col("q") * F.col("_total")
    idx = F.array_position(F.transform("_bk", lambda x: x["r"] >= rank), True)
    cur = F.element_at("_bk", F.col("_idx").cast("int"))
    prev = F.when(F.col("_idx") > 1, F.element_at("_bk", (F.col("_idx") - 1).cast("int")))
    lower = F.coalesce(prev["b"], F.lit(0.0))
    prev_rate = F.coalesce(prev["r"], F.lit(0.0))
    highest_finite = F.when(F.size("_bk") > 1, F.element_at("_bk", (F.size("_bk") - 1).cast("int"))["b"])
    interp = lower + (cur["b"] - lower) * (rank - prev_rate) / (cur["r"] - prev_rate)
    value = (F.when(F.col("_total") == F.lit(0.0), F.lit(None).cast("double"))
             .when(cur["b"] == F.lit(float("inf")), highest_finite)
             .otherwise(interp))
    return _as_eval(qdf.withColumn("_idx", idx).select(*keys, "t_us", "q", value.alias("value")))


def histogram_quantiles(selected_buckets: DataFrame, qs: Sequence[float], range_s: int = 300,
                        bounds: tuple[Column, Column] | None = None,
                        step_s: int = STEP_S) -> DataFrame:
    """Quantiles of every histogram from the per-second rates of its buckets
    over the trailing range.  A histogram is (metric, group_key)."""
    bounds = bounds or grid_bounds(selected_buckets, step_s)
    rates = counter_increase(selected_buckets, range_s, keys=["metric", "group_key", "le"],
                             bounds=bounds, step_s=step_s)
    return bucket_quantiles(rates, qs)


# ---------------------------------------------------------------------------
# Series arithmetic, aggregation and alerts.

def counter_rate(selected: DataFrame, range_s: int, keys: Sequence[str] = SERIES,
                 bounds: tuple[Column, Column] | None = None,
                 step_s: int = STEP_S) -> DataFrame:
    """Per-second rate of counters over the trailing range: the increase
    divided by the range, as column ``value``."""
    inc = counter_increase(selected, range_s, keys, bounds, step_s)
    return inc.withColumn("value", F.col("rate"))


def scale_series(df: DataFrame, factor: float = 1.0, offset: float = 0.0,
                 value: str = "value") -> DataFrame:
    """offset + factor x value: percent (factor 100), MiB or GiB (factor
    1 / 1024 ** k), or 100 - 100 x ratio (offset 100, factor -100)."""
    return df.withColumn(value, F.lit(float(offset)) + F.lit(float(factor)) * F.col(value))


_COMPARISONS = {">": lambda c, b: c > b, ">=": lambda c, b: c >= b, "<": lambda c, b: c < b,
                "<=": lambda c, b: c <= b, "==": lambda c, b: c == b, "!=": lambda c, b: c != b}


def threshold_series(df: DataFrame, op: str, bound: float, value: str = "value") -> DataFrame:
    """Keep the points whose value passes ``value op bound``, with their
    value; null values never pass."""
    return df.where(_COMPARISONS[op](F.col(value), F.lit(float(bound))))


def series_ratio(num: DataFrame, den: DataFrame, keys: Sequence[str] = ("series_key",)) -> DataFrame:
    """num / den for series with identical labels at the same instant;
    unmatched series drop out and a zero denominator gives null."""
    j = (num.select(*keys, "t_us", F.col("value").alias("_num"))
         .join(den.select(*keys, "t_us", F.col("value").alias("_den")), [*keys, "t_us"]))
    return _as_eval(j.select(*keys, "t_us", F.try_divide("_num", "_den").alias("value")))


def average_by(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Mean across series sharing the ``by`` columns, per instant."""
    return _as_eval(df.groupBy(*by, "t_us").agg(F.avg(value).alias(value)))


def value_band(value: str | Column, steps: Sequence[tuple[float, str]]) -> Column:
    """Display band: the highest step not above the value."""
    return step_band(value, steps)


def alert_states(breaches: DataFrame, hold_s: int | Column, keys: Sequence[str] = ("series_key",),
                 step_s: int = STEP_S, chunk_steps: int = 5760) -> DataFrame:
    """Pending or firing state of breaching evaluations.

    ``breaches`` holds one row per breaching (series, t_us).  A run is a
    sequence of breaching instants exactly one step apart; any missing or
    non-breaching instant ends it.  A row fires once ``t - run_start >= hold``;
    the hold may be a column, so that rows of several rules are taken together.

    Runs are found as gaps and islands (instant index minus row number is
    constant along a run) inside (series, chunk) partitions of
    ``chunk_steps`` instants (a day of 15-second steps).  A run that reaches
    the end of a chunk continues into the next one; its true start is found
    on a summary with one row per (series, chunk), where chains of chunks
    that are breaching from end to end are themselves islands.  No window
    holds more than a chunk of one series, or the chunk summaries of one.
    """
    step = step_s * US
    c = chunk_steps
    keys = list(keys)
    idx = (F.col("t_us") / F.lit(step)).cast("long")
    w = Window.partitionBy(*keys, "_chunk").orderBy("_idx")
    local = (breaches.withColumn("_idx", idx)
             .withColumn("_chunk", F.expr(f"_idx div {c}"))
             .withColumn("_grp", F.col("_idx") - F.row_number().over(w))
             .withColumn("_start", F.min("_idx").over(Window.partitionBy(*keys, "_chunk", "_grp"))))

    # One row per (series, chunk): where the run holding the chunk's last
    # instant starts, and whether that run covers the whole chunk.
    begin = F.col("_chunk") * F.lit(c)
    summary = (local.groupBy(*keys, "_chunk")
               .agg(F.max("_idx").alias("_hi"), F.max_by("_start", "_idx").alias("_tail"))
               .where(F.col("_hi") == begin + F.lit(c - 1))
               .withColumn("_full", F.col("_tail") == begin))
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    linked = (F.col("_full")
              & (F.lag("_chunk").over(ws) == F.col("_chunk") - F.lit(1)))
    chains = (summary.withColumn("_chain", F.sum(F.when(linked, 0).otherwise(1)).over(
                  ws.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_carry", F.first("_tail").over(
                  Window.partitionBy(*keys, "_chain").orderBy("_chunk")))
              .select(*keys, (F.col("_chunk") + F.lit(1)).alias("_chunk"), "_carry"))

    joined = local.join(chains, [*keys, "_chunk"], "left")
    start_idx = F.when((F.col("_start") == begin) & F.col("_carry").isNotNull(),
                       F.col("_carry")).otherwise(F.col("_start"))
    run_us = start_idx * F.lit(step)
    state = F.when(F.col("t_us") - run_us >= F.lit(hold_s * US), F.lit("firing")) \
        .otherwise(F.lit("pending"))
    return (joined.withColumn("run_start", F.timestamp_micros(run_us))
            .withColumn("state", state)
            .drop("_idx", "_chunk", "_grp", "_start", "_carry"))


def annotate(alerts: DataFrame, severity: str, summary: str) -> DataFrame:
    """Add severity and a summary text.  ``summary`` may name labels as
    ``{label}`` and the value as ``{value}``; they are filled per row."""
    parts: list[Column] = []
    rest = summary
    while "{" in rest:
        before, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        parts.append(F.lit(before))
        parts.append(F.format_number(F.col("value"), 2) if name == "value"
                     else F.coalesce(F.col("lab")[name], F.lit("")))
    parts.append(F.lit(rest))
    return alerts.withColumn("severity", F.lit(severity)).withColumn("summary", F.concat(*parts))


def series_labels(prepared: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One label map per series, for filling alert texts."""
    return prepared.groupBy(*keys).agg(F.first("lab").alias("lab"))


def fired_runs(states: DataFrame, keys: Sequence[str] = ("series_key",)) -> DataFrame:
    """One row per run that reached 'firing': when it fired, its last breaching
    instant and the value at which it fired."""
    firing = states.where(F.col("state") == F.lit("firing"))
    return (firing.groupBy(*keys, "run_start")
            .agg(F.min("eval_ts").alias("fired_at"), F.max("eval_ts").alias("last_at"),
                 F.min_by("value", "t_us").alias("value")))
