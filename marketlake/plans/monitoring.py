"""Monitoring jobs: dashboard panels and alert rules over scraped samples.

Each job reads the ``metric_samples`` table, selects its series, evaluates
its expression on the 15-second grid and returns ``(series_key, eval_ts,
value)`` rows; alert jobs add the run start, the pending/firing state and the
severity.  Beside each job is a DuckDB statement of the same result written
directly from the definitions (range joins and whole-series windows, which
are fine for checking but not how the Spark jobs run).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import timeseries as ts
from marketlake.session import new_output_dir
from marketlake.sources import tables

STEP_US = ts.STEP_S * ts.US

# Display bands: (lower bound, name) in ascending order.
FEED_ERROR_BANDS = [(0.0, "ok"), (1.0, "errors")]
HOST_CPU_BANDS = [(0.0, "ok"), (60.0, "warn"), (80.0, "high")]
DISK_BANDS = [(0.0, "ok"), (70.0, "warn"), (90.0, "high")]

# Network devices left out of the traffic panel: loopback and container bridges.
IGNORED_DEVICES = "lo|docker.*"

QUANTILES = [0.5, 0.95, 0.99]

# Compose project whose containers the container alerts watch.
PROJECT = "tickstack"
PROJECT_LABEL = "container_label_com_docker_compose_project"


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return ts.prepare_samples(tables.metric_samples(spark, folder))


def _out(df: DataFrame) -> DataFrame:
    # Panels show each series by its labels without the bucket bound.
    return df.select(F.col("group_key").alias("series_key"), "eval_ts", "value")


def _gauge_panel(spark, folder, metric, scale: float = 1.0, **matchers) -> DataFrame:
    sel = ts.select_series(_samples(spark, folder), metric, **matchers)
    v = ts.instant_values(sel, keys=["metric", "group_key"])
    return _out(ts.scale_series(v, factor=1.0 / scale))


def _latest_panel(spark, folder, metric, **matchers) -> DataFrame:
    sel = ts.select_series(_samples(spark, folder), metric, **matchers)
    return _out(ts.latest_values(sel, keys=["metric", "group_key"]))


def _counter_panel(spark, folder, metric, range_s: int, column: str, scale: float = 1.0,
                   **matchers) -> DataFrame:
    sel = ts.select_series(_samples(spark, folder), metric, **matchers)
    inc = ts.counter_increase(sel, range_s, keys=["metric", "group_key"])
    return _out(ts.scale_series(inc.withColumn("value", F.col(column)), factor=scale))


def _quantile_panel(spark, folder, metric, q: float) -> DataFrame:
    sel = ts.select_series(_samples(spark, folder), metric)
    qs = ts.histogram_quantiles(sel, [q])
    return _out(qs)


# ---------------------------------------------------------------------------
# Whole-table series jobs.

def series_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Every series' value at every 15-second instant (5-minute lookback)."""
    v = ts.instant_values(_samples(spark, folder), keys=["metric", "series_key"])
    return v.select("metric", "series_key", "eval_ts", "value")


def counter_increases(spark: SparkSession, folder: str) -> DataFrame:
    """Reset-aware one-minute growth of every counter series."""
    sel = _samples(spark, folder).where(F.col("metric").rlike("(_total|_bucket|_sum|_count)$"))
    inc = ts.counter_increase(sel, 60, keys=["metric", "series_key"])
    return inc.select("metric", "series_key", "eval_ts", "raw", "increase")


def histogram_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, p95 and p99 of every histogram from five-minute bucket rates."""
    sel = _samples(spark, folder).where(F.col("metric").endswith("_bucket"))
    qs = ts.histogram_quantiles(sel, QUANTILES)
    return qs.select("metric", F.col("group_key").alias("series_key"), "eval_ts", "q", "value")


# ---------------------------------------------------------------------------
# Market dashboard.

def panel_current_price(spark: SparkSession, folder: str,
                        pairs: Sequence[str] = ("QUVAUSD",)) -> DataFrame:
    """Price tiles: latest price of the chosen pairs."""
    sel = ts.select_series(_samples(spark, folder), "market_precio_actual").where(
        ts.label("par").isin(list(pairs)))
    return _out(ts.latest_values(sel, keys=["metric", "group_key"]))


def panel_price_trend(spark: SparkSession, folder: str,
                      pairs: Sequence[str] = ("QUVAUSD",), minutes: int = 30) -> DataFrame:
    """Price of the chosen pairs over the last 30 minutes."""
    sel = ts.select_series(_samples(spark, folder), "market_precio_actual").where(
        ts.label("par").isin(list(pairs)))
    last = sel.agg(F.max("ts_us")).first()[0]
    if last is None:
        return _out(ts.instant_values(sel, keys=["metric", "group_key"]))
    start = last - minutes * 60 * ts.US
    bounds = (F.lit(-(-start // STEP_US) * STEP_US).cast("long"),
              F.lit(last // STEP_US * STEP_US).cast("long"))
    return _out(ts.instant_values(sel, keys=["metric", "group_key"], bounds=bounds))


def panel_move_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute growth of the pump/dump alert counters."""
    return _counter_panel(spark, folder, "spark_pump_dump_alertas_total", 60, "increase")


def panel_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Latest rolling 24-hour volume per pair series."""
    return _latest_panel(spark, folder, "market_volumen_24h")


def panel_message_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per second by topic and pair over one minute."""
    return _counter_panel(spark, folder, "producer_mensajes_total", 60, "rate")


def panel_send_latency_p95(spark: SparkSession, folder: str) -> DataFrame:
    """p95 send latency per topic from five-minute bucket rates."""
    return _quantile_panel(spark, folder, "producer_kafka_latency_seconds_bucket", 0.95)


# ---------------------------------------------------------------------------
# Infrastructure dashboard.

def panel_batch_total(spark: SparkSession, folder: str) -> DataFrame:
    """Latest micro-batch counter per processing instance."""
    return _latest_panel(spark, folder, "spark_microbatches_total")


def panel_batch_duration_p95(spark: SparkSession, folder: str) -> DataFrame:
    """p95 micro-batch duration from five-minute bucket rates."""
    return _quantile_panel(spark, folder, "spark_batch_duration_seconds_bucket", 0.95)


def panel_feed_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Latest feed error counter per connection label, banded."""
    df = _latest_panel(spark, folder, "producer_errores_ws_total")
    return df.withColumn("band", ts.value_band("value", FEED_ERROR_BANDS))


def panel_container_cpu(spark: SparkSession, folder: str) -> DataFrame:
    """Container CPU percent over one minute, containers with an image label."""
    return _counter_panel(spark, folder, "container_cpu_usage_seconds_total", 60, "rate",
                          scale=100.0, not_equal={"image": ""})


def panel_container_memory(spark: SparkSession, folder: str) -> DataFrame:
    """Container memory in MiB, containers with an image label."""
    return _gauge_panel(spark, folder, "container_memory_usage_bytes", scale=1024.0 * 1024.0,
                        not_equal={"image": ""})


def panel_host_cpu(spark: SparkSession, folder: str) -> DataFrame:
    """Host CPU busy percent per instance from the mean idle rate, banded."""
    sel = (ts.select_series(_samples(spark, folder), "node_cpu_seconds_total",
                            equal={"mode": "idle"})
           .withColumn("instance", ts.label("instance")))
    rates = ts.counter_increase(sel, 60, keys=["metric", "group_key", "instance"])
    busy = ts.average_by(rates, ["instance"], value="rate")
    busy = ts.scale_series(busy.withColumn("value", F.col("rate")), factor=-100.0, offset=100.0)
    return (busy.select(F.concat(F.lit("instance="), F.col("instance")).alias("series_key"),
                        "eval_ts", "value")
            .withColumn("band", ts.value_band("value", HOST_CPU_BANDS)))


def panel_host_memory(spark: SparkSession, folder: str) -> DataFrame:
    """Available host memory in GiB."""
    return _gauge_panel(spark, folder, "node_memory_MemAvailable_bytes",
                        scale=1024.0 * 1024.0 * 1024.0)


def panel_disk_used(spark: SparkSession, folder: str) -> DataFrame:
    """Used percent of the root filesystem, from available over size, banded."""
    sel = ts.select_series(_samples(spark, folder),
                           ["node_filesystem_avail_bytes", "node_filesystem_size_bytes"],
                           equal={"mountpoint": "/"})
    bounds = ts.grid_bounds(sel)
    v = ts.instant_values(sel, keys=["metric", "group_key"], bounds=bounds)
    avail = v.where(F.col("metric") == "node_filesystem_avail_bytes")
    size = v.where(F.col("metric") == "node_filesystem_size_bytes")
    used = ts.scale_series(ts.series_ratio(avail, size, keys=["group_key"]),
                           factor=-100.0, offset=100.0)
    return (used.select(F.col("group_key").alias("series_key"), "eval_ts", "value")
            .withColumn("band", ts.value_band("value", DISK_BANDS)))


def panel_network_io(spark: SparkSession, folder: str) -> DataFrame:
    """Receive and transmit byte rates per interface over one minute."""
    names = {"node_network_receive_bytes_total": "receive",
             "node_network_transmit_bytes_total": "transmit"}
    sel = ts.select_series(_samples(spark, folder), list(names),
                           not_match={"device": IGNORED_DEVICES})
    inc = ts.counter_increase(sel, 60, keys=["metric", "group_key"])
    direction = F.when(F.col("metric") == "node_network_receive_bytes_total",
                       F.lit("receive")).otherwise(F.lit("transmit"))
    return inc.select(direction.alias("direction"), F.col("group_key").alias("series_key"),
                      "eval_ts", F.col("rate").alias("value"))


# ---------------------------------------------------------------------------
# Alert rules.

ALERT_COLUMNS = ["series_key", "eval_ts", "value", "run_start", "state", "severity"]


def _alert(expr: DataFrame, condition: tuple[str, float], hold_s: int, severity: str,
           summary: str, prepared: DataFrame, with_summary: bool) -> DataFrame:
    path = new_output_dir(prepared.sparkSession, "alerts")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return prepared.sparkSession.read.schema(rows.schema).parquet(f"{path}/{name}")

    # Alert states read the few breaches twice; the samples are worked through once.
    breaches = stored(ts.threshold_series(expr, *condition).select("group_key", "t_us", "eval_ts", "value"), "breaches")
    states = ts.alert_states(breaches, hold_s, keys=["group_key"])
    labels = ts.series_labels(prepared, keys=["group_key"])
    annotated = ts.annotate(states.join(labels, ["group_key"], "left"), severity, summary)
    annotated = annotated.select(F.col("group_key").alias("series_key"), *ALERT_COLUMNS[1:], "summary")
    # The annotated alerts are what a notifier picks up; reports need no text.
    alerts = stored(annotated, "annotated")
    return alerts if with_summary else alerts.drop("summary")


@dataclass(frozen=True)
class AlertRule:
    """What a rule watches, the expression over it, and when and how it fires."""

    selected: Callable[[], Column]
    expression: Callable[[DataFrame], DataFrame]
    condition: tuple[str, float]
    hold_s: int
    severity: str
    summary: str


def _instant(selected: DataFrame) -> DataFrame:
    return ts.instant_values(selected, keys=["metric", "group_key"])


def _growth(range_s: int) -> Callable[[DataFrame], DataFrame]:
    return lambda selected: ts.counter_increase(selected, range_s, keys=["metric", "group_key"]).withColumn(
        "value", F.col("increase"))


def _cpu_percent(selected: DataFrame) -> DataFrame:
    return ts.scale_series(ts.counter_rate(selected, 60, keys=["metric", "group_key"]), factor=100.0)


def _memory_share(selected: DataFrame) -> DataFrame:
    bounds = ts.grid_bounds(selected)
    used, limit = (ts.instant_values(selected.where(F.col("metric") == F.lit(metric)), keys=["metric", "group_key"],
                                     bounds=bounds) for metric in (MEMORY_USED, MEMORY_LIMIT))
    return ts.series_ratio(used, limit, keys=["group_key"])


MEMORY_USED, MEMORY_LIMIT = "container_memory_usage_bytes", "container_spec_memory_limit_bytes"


def alert_rules(project: str = PROJECT) -> dict[str, AlertRule]:
    """The alert rules by name; the container rules watch one compose project."""
    own = {PROJECT_LABEL: project}
    return {
        "alert_consumer_lag": AlertRule(
            lambda: ts.in_series("kafka_consumergroup_lag_sum"), _instant, (">", 1000), 120, "critical",
            "Consumer group {consumergroup} is {value} messages behind"),
        "alert_extreme_move": AlertRule(
            lambda: ts.in_series("spark_pump_dump_alertas_total"), _growth(300), (">", 0), 0, "warning",
            "{par}: {value} new {tipo} alerts in the last five minutes"),
        "alert_silent_feed": AlertRule(
            lambda: ts.in_series("producer_mensajes_total"), _growth(120), ("==", 0), 120, "critical",
            "{topic}: {value} messages about {par} in the last two minutes"),
        "alert_container_cpu": AlertRule(
            lambda: ts.in_series("container_cpu_usage_seconds_total", equal=own), _cpu_percent, (">", 80), 300,
            "warning", "High CPU in container {name}: {value}%"),
        "alert_container_memory": AlertRule(
            lambda: ts.in_series(MEMORY_USED, equal=own) | ts.in_series(MEMORY_LIMIT), _memory_share, (">", 0.9), 180,
            "warning", "{name}: memory use is {value} of the limit"),
    }


def _run_rule(rule: AlertRule, samples: DataFrame, with_summary: bool) -> DataFrame:
    selected = samples.where(rule.selected())
    return _alert(rule.expression(selected), rule.condition, rule.hold_s, rule.severity, rule.summary, selected,
                  with_summary)


def alert_consumer_lag(spark: SparkSession, folder: str, with_summary: bool = False) -> DataFrame:
    """Critical: consumer-group lag above 1000 messages for two minutes."""
    return _run_rule(alert_rules()["alert_consumer_lag"], _samples(spark, folder), with_summary)


def alert_extreme_move(spark: SparkSession, folder: str, with_summary: bool = False) -> DataFrame:
    """Warning: a pump/dump alert counter grew within five minutes."""
    return _run_rule(alert_rules()["alert_extreme_move"], _samples(spark, folder), with_summary)


def alert_silent_feed(spark: SparkSession, folder: str, with_summary: bool = False) -> DataFrame:
    """Critical: a message counter has not grown over two minutes, for two
    minutes.  A series that stops reporting has no value and does not fire."""
    return _run_rule(alert_rules()["alert_silent_feed"], _samples(spark, folder), with_summary)


def alert_container_cpu(spark: SparkSession, folder: str, project: str = PROJECT,
                        with_summary: bool = False) -> DataFrame:
    """Warning: a project container above 80% CPU (one-minute rate) for five minutes."""
    return _run_rule(alert_rules(project)["alert_container_cpu"], _samples(spark, folder), with_summary)


def alert_container_memory(spark: SparkSession, folder: str, project: str = PROJECT,
                           with_summary: bool = False) -> DataFrame:
    """Warning: a project container's memory use above 90% of its limit for
    three minutes.  An unset limit (0) gives no value and never fires."""
    return _run_rule(alert_rules(project)["alert_container_memory"], _samples(spark, folder), with_summary)


def evaluate_rules(samples: DataFrame, rules: dict[str, AlertRule], path: str) -> DataFrame:
    """Append every alert that fired to the log under ``path`` and return the log.

    ``samples`` are prepared samples.  They are read once: each is filed under
    the rule that watches it, and a rule then reads its own part.  The breaches
    of all rules, few rows, are followed through their runs together.
    """
    spark = samples.sparkSession
    watched = None
    for name, rule in rules.items():
        own = rule.selected()
        watched = F.when(own, F.lit(name)) if watched is None else watched.when(own, F.lit(name))
    (samples.withColumn("rule", watched).where(F.col("rule").isNotNull())
     .select("rule", "metric", "group_key", "ts", "ts_us", "value", "lab")
     .write.partitionBy("rule").parquet(f"{path}/samples"))
    filed = spark.read.schema("metric string, group_key string, ts timestamp, ts_us long, value double, "
                              "lab map<string,string>, rule string").parquet(f"{path}/samples")

    breaches = None
    for name, rule in rules.items():
        found = ts.threshold_series(rule.expression(filed.where(F.col("rule") == F.lit(name))), *rule.condition)
        found = found.select(F.lit(name).alias("rule"), F.lit(rule.hold_s * ts.US).alias("hold_us"), "group_key",
                             "t_us", "eval_ts", "value")
        breaches = found if breaches is None else breaches.unionByName(found)
    breaches.write.parquet(f"{path}/breaches")
    breaches = spark.read.schema(breaches.schema).parquet(f"{path}/breaches")

    runs = ts.fired_runs(ts.alert_states(breaches, F.col("hold_us") / F.lit(ts.US), keys=["rule", "group_key"]),
                         ["rule", "group_key"])
    labelled = runs.join(ts.series_labels(filed, ["rule", "group_key"]), ["rule", "group_key"], "left")
    log = None
    for name, rule in rules.items():
        own = ts.annotate(labelled.where(F.col("rule") == F.lit(name)), rule.severity, rule.summary)
        log = own if log is None else log.unionByName(own)
    # Whichever of these labels the text leaves out is added to it.
    rest = F.concat_ws(", ", *[F.when(~F.contains("summary", F.col("lab")[n]), F.concat(F.lit(f"{n} "), F.col("lab")[n]))
                               for n in ("par", "tipo", "topic", "name")])
    log = (log.withColumn("summary", F.when(rest != F.lit(""), F.concat("summary", F.lit(" ("), rest, F.lit(")")))
                          .otherwise(F.col("summary")))
           .select("rule", F.col("group_key").alias("series_key"), "run_start", "fired_at", "last_at", "value",
                   "severity", "summary"))
    log.write.mode("append").parquet(f"{path}/log")
    return spark.read.schema(log.schema).parquet(f"{path}/log")


def run_alert_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All alert rules over the samples they watch: one row per alert that
    fired, with its text, as kept in the alert log."""
    samples = ts.prepare_samples(tables.read_table(spark, folder, "alert_samples"))
    return evaluate_rules(samples, alert_rules(), new_output_dir(spark, "alert-rules"))


# ---------------------------------------------------------------------------
# DuckDB statements.  Fragments: prepared samples with keys, the grid, the
# value at an instant, and the counter increase over a range.

_PREP = """
s0 AS (
  SELECT DISTINCT metric, labels, epoch_us(ts) AS ts_us, value,
         CAST(labels::JSON AS MAP(VARCHAR, VARCHAR)) AS lab
  FROM metric_samples
  -- NaN tested on its text: DuckDB folds isnan() to false in a Parquet scan
  -- filter when the file statistics leave NaN out.
  WHERE NOT (value::VARCHAR ILIKE '%nan%')),
s AS (
  SELECT *, array_to_string(list_transform(list_sort(map_entries(lab)),
                lambda x: x.key || '=' || x.value), ',') AS series_key,
            array_to_string(list_transform(list_filter(list_sort(map_entries(lab)),
                lambda x: x.key <> 'le'), lambda x: x.key || '=' || x.value), ',') AS group_key
  FROM s0)"""


def _grid(sel: str, key: str) -> str:
    return f"""
b AS (SELECT (min(ts_us) + {STEP_US - 1}) // {STEP_US} * {STEP_US} AS lo,
             max(ts_us) // {STEP_US} * {STEP_US} AS hi FROM {sel}),
t AS (SELECT unnest(generate_series(lo, hi, {STEP_US})) AS t_us FROM b),
g AS (SELECT DISTINCT metric, {key} AS k FROM {sel})"""


def _values(sel: str, key: str) -> str:
    return f"""
v AS (SELECT g.metric, g.k, t.t_us, arg_max(x.value, x.ts_us) AS value
      FROM g CROSS JOIN t JOIN {sel} x ON x.metric = g.metric AND x.{key} = g.k
        AND x.ts_us <= t.t_us AND x.ts_us > t.t_us - 300000000
      GROUP BY ALL)"""


def _increase(sel: str, key: str, range_s: int) -> str:
    r = range_s * 1_000_000
    return f"""
lg AS (SELECT *, lag(ts_us) OVER w AS prev_us, lag(value) OVER w AS prev_v FROM {sel}
       WINDOW w AS (PARTITION BY metric, {key} ORDER BY ts_us)),
a AS (SELECT g.metric, g.k, t.t_us, count(*) AS n, min(x.ts_us) AS t_first,
             max(x.ts_us) AS t_last, arg_min(x.value, x.ts_us) AS v_first,
             coalesce(sum(CASE WHEN x.prev_us >= t.t_us - {r}
                          THEN CASE WHEN x.value < x.prev_v THEN x.value
                                    ELSE x.value - x.prev_v END END), 0) AS raw
      FROM g CROSS JOIN t JOIN lg x ON x.metric = g.metric AND x.{key} = g.k
        AND x.ts_us >= t.t_us - {r} AND x.ts_us < t.t_us
      GROUP BY ALL HAVING count(*) >= 2),
e AS (SELECT *, (t_last - t_first) / 1e6 AS span, (t_last - t_first) / 1e6 / (n - 1) AS gap,
             CASE WHEN raw > 0 AND v_first >= 0
                  THEN least((t_first - (t_us - {r})) / 1e6, (t_last - t_first) / 1e6 * v_first / raw)
                  ELSE (t_first - (t_us - {r})) / 1e6 END AS head0,
             (t_us - t_last) / 1e6 AS tail0 FROM a),
i AS (SELECT metric, k, t_us, raw,
             raw * (span + CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END
                         + CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END) / span AS increase,
             raw * (span + CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END
                         + CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END) / span
               / {range_s} AS rate
      FROM e)"""


def _label(name: str) -> str:
    return f"coalesce(lab['{name}'], '')"


def _sql(selection: str, body: str, final: str) -> str:
    return f"WITH {_PREP},\nsel AS (SELECT * FROM s WHERE {selection}),{body}\n{final}"


_TS = "make_timestamp(t_us)"

SERIES_RESAMPLE_SQL = _sql("true", _grid("sel", "series_key") + "," + _values("sel", "series_key"),
                           f"SELECT metric, k AS series_key, {_TS} AS eval_ts, value FROM v")

COUNTER_INCREASES_SQL = _sql(
    "regexp_matches(metric, '(_total|_bucket|_sum|_count)$')",
    _grid("sel", "series_key") + "," + _increase("sel", "series_key", 60),
    f"SELECT metric, k AS series_key, {_TS} AS eval_ts, raw, increase FROM i")


def _quantile_sql(selection: str, qs: Sequence[float]) -> str:
    qlist = ", ".join(str(q) for q in qs)
    body = _grid("sel", "series_key") + "," + _increase("sel", "series_key", 300) + f""",
bk AS (SELECT i.metric, x.group_key AS hk, x.le, i.t_us,
              CASE WHEN x.le = '+Inf' THEN 'inf'::DOUBLE ELSE x.le::DOUBLE END AS bnd, i.rate
       FROM i JOIN (SELECT DISTINCT metric, series_key, group_key, lab['le'] AS le FROM sel) x
         ON x.metric = i.metric AND x.series_key = i.k),
o AS (SELECT *, lag(bnd) OVER w AS prev_b, lag(rate) OVER w AS prev_r, row_number() OVER w AS pos
      FROM bk WINDOW w AS (PARTITION BY metric, hk, t_us ORDER BY bnd)),
tot AS (SELECT metric, hk, t_us, rate AS total FROM bk WHERE le = '+Inf'),
hf AS (SELECT metric, hk, t_us, max(bnd) FILTER (WHERE bnd <> 'inf'::DOUBLE) AS hfin
       FROM bk GROUP BY ALL),
qq AS (SELECT unnest([{qlist}]::DOUBLE[]) AS q),
c AS (SELECT o.*, tot.total, qq.q, qq.q * tot.total AS rnk FROM o JOIN tot USING (metric, hk, t_us)
      CROSS JOIN qq),
f AS (SELECT metric, hk, t_us, q, total, rnk, min(pos) FILTER (WHERE rate >= rnk) AS fpos
      FROM c GROUP BY ALL),
res AS (SELECT f.metric, f.hk, f.t_us, f.q,
          CASE WHEN f.total = 0 THEN NULL
               WHEN c.bnd = 'inf'::DOUBLE THEN hf.hfin
               ELSE coalesce(c.prev_b, 0) + (c.bnd - coalesce(c.prev_b, 0))
                    * (f.rnk - coalesce(c.prev_r, 0)) / (c.rate - coalesce(c.prev_r, 0)) END AS value
        FROM f JOIN c ON c.metric = f.metric AND c.hk = f.hk AND c.t_us = f.t_us AND c.q = f.q
                     AND c.pos = f.fpos
        JOIN hf ON hf.metric = f.metric AND hf.hk = f.hk AND hf.t_us = f.t_us)"""
    return _sql(selection, body, "")


HISTOGRAM_QUANTILES_SQL = _quantile_sql("ends_with(metric, '_bucket')", QUANTILES) + f"""
SELECT metric, hk AS series_key, {_TS} AS eval_ts, q, value FROM res"""


def _p95_sql(metric: str) -> str:
    return _quantile_sql(f"metric = '{metric}'", [0.95]) + f"""
SELECT hk AS series_key, {_TS} AS eval_ts, value FROM res"""


PANEL_SEND_LATENCY_P95_SQL = _p95_sql("producer_kafka_latency_seconds_bucket")
PANEL_BATCH_DURATION_P95_SQL = _p95_sql("spark_batch_duration_seconds_bucket")


def _latest_sql(selection: str) -> str:
    return _sql(selection, f"""
te AS (SELECT max(ts_us) AS t_end FROM sel),
l AS (SELECT group_key, arg_max(value, ts_us) AS value, max(ts_us) AS last_us FROM sel GROUP BY 1)""",
                f"""SELECT group_key AS series_key, make_timestamp(t_end) AS eval_ts, value
FROM l CROSS JOIN te WHERE last_us > t_end - 300000000""")


PANEL_CURRENT_PRICE_SQL = _latest_sql(
    f"metric = 'market_precio_actual' AND {_label('par')} IN ('QUVAUSD')")
PANEL_VOLUME_SQL = _latest_sql("metric = 'market_volumen_24h'")
PANEL_BATCH_TOTAL_SQL = _latest_sql("metric = 'spark_microbatches_total'")
PANEL_FEED_ERRORS_SQL = _latest_sql("metric = 'producer_errores_ws_total'").replace(
    "SELECT group_key AS series_key, make_timestamp(t_end) AS eval_ts, value",
    "SELECT group_key AS series_key, make_timestamp(t_end) AS eval_ts, value, "
    "CASE WHEN value < 1 THEN 'ok' ELSE 'errors' END AS band")

PANEL_PRICE_TREND_SQL = _sql(
    f"metric = 'market_precio_actual' AND {_label('par')} IN ('QUVAUSD')",
    f"""
b AS (SELECT (max(ts_us) - 1800000000 + {STEP_US - 1}) // {STEP_US} * {STEP_US} AS lo,
             max(ts_us) // {STEP_US} * {STEP_US} AS hi FROM sel),
t AS (SELECT unnest(generate_series(lo, hi, {STEP_US})) AS t_us FROM b),
g AS (SELECT DISTINCT metric, group_key AS k FROM sel),""" + _values("sel", "group_key"),
    f"SELECT k AS series_key, {_TS} AS eval_ts, value FROM v")


def _gauge_sql(selection: str, scale: float) -> str:
    return _sql(selection, _grid("sel", "group_key") + "," + _values("sel", "group_key"),
                f"SELECT k AS series_key, {_TS} AS eval_ts, value / {scale} AS value FROM v")


PANEL_CONTAINER_MEMORY_SQL = _gauge_sql(
    f"metric = 'container_memory_usage_bytes' AND {_label('image')} <> ''", 1024.0 * 1024.0)
PANEL_HOST_MEMORY_SQL = _gauge_sql("metric = 'node_memory_MemAvailable_bytes'",
                                   1024.0 * 1024.0 * 1024.0)


def _counter_sql(selection: str, range_s: int, final: str) -> str:
    return _sql(selection, _grid("sel", "group_key") + "," + _increase("sel", "group_key", range_s),
                final)


PANEL_MOVE_ALERTS_SQL = _counter_sql(
    "metric = 'spark_pump_dump_alertas_total'", 60,
    f"SELECT k AS series_key, {_TS} AS eval_ts, increase AS value FROM i")
PANEL_MESSAGE_RATE_SQL = _counter_sql(
    "metric = 'producer_mensajes_total'", 60,
    f"SELECT k AS series_key, {_TS} AS eval_ts, rate AS value FROM i")
PANEL_CONTAINER_CPU_SQL = _counter_sql(
    f"metric = 'container_cpu_usage_seconds_total' AND {_label('image')} <> ''", 60,
    f"SELECT k AS series_key, {_TS} AS eval_ts, rate * 100 AS value FROM i")
PANEL_NETWORK_IO_SQL = _counter_sql(
    "metric IN ('node_network_receive_bytes_total', 'node_network_transmit_bytes_total') "
    f"AND NOT regexp_full_match({_label('device')}, '{IGNORED_DEVICES}')", 60,
    "SELECT CASE WHEN metric = 'node_network_receive_bytes_total' THEN 'receive' "
    f"ELSE 'transmit' END AS direction, k AS series_key, {_TS} AS eval_ts, rate AS value FROM i")

PANEL_HOST_CPU_SQL = _counter_sql(
    f"metric = 'node_cpu_seconds_total' AND {_label('mode')} = 'idle'", 60,
    f"""SELECT 'instance=' || inst AS series_key, {_TS} AS eval_ts, value,
       CASE WHEN value >= 80 THEN 'high' WHEN value >= 60 THEN 'warn' ELSE 'ok' END AS band
FROM (SELECT x.inst, i.t_us, 100 - 100 * avg(i.rate) AS value
      FROM i JOIN (SELECT DISTINCT group_key, {_label('instance')} AS inst FROM sel) x
        ON x.group_key = i.k GROUP BY ALL)""")

PANEL_DISK_USED_SQL = _sql(
    "metric IN ('node_filesystem_avail_bytes', 'node_filesystem_size_bytes') "
    f"AND {_label('mountpoint')} = '/'",
    _grid("sel", "group_key") + "," + _values("sel", "group_key"),
    f"""SELECT a.k AS series_key, make_timestamp(a.t_us) AS eval_ts,
       100 - 100 * (a.value / nullif(z.value, 0)) AS value,
       CASE WHEN 100 - 100 * (a.value / nullif(z.value, 0)) >= 90 THEN 'high'
            WHEN 100 - 100 * (a.value / nullif(z.value, 0)) >= 70 THEN 'warn'
            WHEN z.value <> 0 THEN 'ok' END AS band
FROM v a JOIN v z ON a.k = z.k AND a.t_us = z.t_us
WHERE a.metric = 'node_filesystem_avail_bytes' AND z.metric = 'node_filesystem_size_bytes'""")


def _runs(expr: str, cond: str, hold_s: int, severity: str) -> str:
    return f""",
br AS (SELECT k, t_us, value FROM {expr} WHERE {cond}),
rn AS (SELECT *, t_us // {STEP_US} - row_number() OVER (PARTITION BY k ORDER BY t_us) AS grp FROM br),
rs AS (SELECT *, min(t_us) OVER (PARTITION BY k, grp) AS run_us FROM rn)
SELECT k AS series_key, make_timestamp(t_us) AS eval_ts, value, make_timestamp(run_us) AS run_start,
       CASE WHEN t_us - run_us >= {hold_s * 1_000_000} THEN 'firing' ELSE 'pending' END AS state,
       '{severity}' AS severity
FROM rs"""


ALERT_CONSUMER_LAG_SQL = _sql(
    "metric = 'kafka_consumergroup_lag_sum'",
    _grid("sel", "group_key") + "," + _values("sel", "group_key")
    + _runs("v", "value > 1000", 120, "critical"), "")
ALERT_EXTREME_MOVE_SQL = _sql(
    "metric = 'spark_pump_dump_alertas_total'",
    _grid("sel", "group_key") + "," + _increase("sel", "group_key", 300)
    + ",\nx AS (SELECT k, t_us, increase AS value FROM i)" + _runs("x", "value > 0", 0, "warning"),
    "")
ALERT_SILENT_FEED_SQL = _sql(
    "metric = 'producer_mensajes_total'",
    _grid("sel", "group_key") + "," + _increase("sel", "group_key", 120)
    + ",\nx AS (SELECT k, t_us, increase AS value FROM i)" + _runs("x", "value = 0", 120, "critical"),
    "")
ALERT_CONTAINER_CPU_SQL = _sql(
    f"metric = 'container_cpu_usage_seconds_total' AND {_label(PROJECT_LABEL)} = '{PROJECT}'",
    _grid("sel", "group_key") + "," + _increase("sel", "group_key", 60)
    + ",\nx AS (SELECT k, t_us, rate * 100 AS value FROM i)" + _runs("x", "value > 80", 300, "warning"),
    "")
ALERT_CONTAINER_MEMORY_SQL = _sql(
    f"(metric = 'container_memory_usage_bytes' AND {_label(PROJECT_LABEL)} = '{PROJECT}') "
    "OR metric = 'container_spec_memory_limit_bytes'",
    _grid("sel", "group_key") + "," + _values("sel", "group_key") + """,
x AS (SELECT u.k, u.t_us, u.value / nullif(l.value, 0) AS value
      FROM v u JOIN v l ON u.k = l.k AND u.t_us = l.t_us
      WHERE u.metric = 'container_memory_usage_bytes'
        AND l.metric = 'container_spec_memory_limit_bytes')"""
    + _runs("x", "value > 0.9", 180, "warning"), "")


def _fired_sql(rule: str, states: str) -> str:
    return f"""
SELECT '{rule}' AS rule, series_key, run_start, min(eval_ts) AS fired_at, max(eval_ts) AS last_at,
       arg_min(value, eval_ts) AS value, any_value(severity) AS severity
FROM ({states.replace("FROM metric_samples", "FROM alert_samples")})
WHERE state = 'firing' GROUP BY series_key, run_start"""


# All columns but the text.
RUN_ALERT_RULES_SQL = " UNION ALL ".join(_fired_sql(rule, sql) for rule, sql in (
    ("alert_consumer_lag", ALERT_CONSUMER_LAG_SQL), ("alert_extreme_move", ALERT_EXTREME_MOVE_SQL),
    ("alert_silent_feed", ALERT_SILENT_FEED_SQL), ("alert_container_cpu", ALERT_CONTAINER_CPU_SQL),
    ("alert_container_memory", ALERT_CONTAINER_MEMORY_SQL)))
