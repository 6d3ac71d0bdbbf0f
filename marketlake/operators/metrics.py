"""Gauges, counters and histograms computed from the engine's own logs.

The live processes keep these figures in memory and expose them for
scraping.  Here they are recomputed as grouped aggregates over the tick
history, the producer's send log, the feed error log and the micro-batch
log, so they can be rebuilt for any period and checked against the scraped
series.  Each is one shuffle on its group key after a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import EXTREME_MOVE_PCT, is_dump, is_pump

# Bucket bounds of the producer's send-latency histogram, in seconds.
SEND_LATENCY_BOUNDS = ["0.001", "0.005", "0.01", "0.05", "0.1", "0.5", "1", "+Inf"]

# Default bucket bounds of a client-library histogram (used for micro-batch
# durations), in seconds.
DEFAULT_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25", "0.5",
                  "0.75", "1", "2.5", "5", "7.5", "10", "+Inf"]


def arrival_order() -> Column:
    """(event_ms, seq) as one number, nulls first: a plain number keeps the
    aggregation hashed, where a struct would make Spark sort all rows."""
    least = F.lit(-(1 << 63))
    time = F.coalesce("event_ms", least).cast("decimal(19,0)")
    return (time * F.lit(Decimal(10 ** 19)) + F.coalesce("seq", least)).cast("decimal(38,0)")


def latest_value(ticks: DataFrame, value: str) -> DataFrame:
    """Per symbol, ``value`` of the latest tick and the row's (event_ms, seq)."""
    return (ticks.where(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(*(F.max_by(c, arrival_order()).alias(c) for c in (value, "event_ms", "seq"))))


def latest_price(ticks: DataFrame) -> DataFrame:
    """The value a price gauge shows: price of each symbol's latest tick."""
    return latest_value(ticks, "price")


def latest_volume(ticks: DataFrame) -> DataFrame:
    """The value a volume gauge shows: 24-hour volume of the latest tick."""
    return latest_value(ticks, "volume")


def tick_counts(ticks: DataFrame) -> DataFrame:
    """Ticks processed per symbol, every stored row counted."""
    return (ticks.where(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks")))


def move_counts(ticks: DataFrame, threshold: float = EXTREME_MOVE_PCT) -> DataFrame:
    """Flagged ticks per (symbol, direction), direction lower-case as a
    metric label.  Counts ticks, not episodes."""
    direction = (F.when(is_pump("change_pct", threshold), F.lit("pump"))
                 .when(is_dump("change_pct", threshold), F.lit("dump")))
    return (ticks.where(F.col("symbol").isNotNull())
            .select("symbol", direction.alias("direction"))
            .where(F.col("direction").isNotNull())
            .groupBy("symbol", "direction").agg(F.count(F.lit(1)).alias("moves")))


def message_counts(deliveries: DataFrame) -> DataFrame:
    """Delivered and failed sends per (topic, symbol)."""
    return (deliveries.groupBy("topic", "symbol")
            .agg(F.count_if(F.col("ok")).alias("delivered"),
                 F.count_if(~F.col("ok")).alias("failed")))


def _bound(le: str) -> float:
    return float("inf") if le == "+Inf" else float(le)


def cumulative_histogram(observations: DataFrame, group: Sequence[str], value: str,
                         bounds: Sequence[str], observed: F.Column | None = None) -> DataFrame:
    """Cumulative bucket counts, sum and count of ``value`` per group.

    One pass: every bucket is a conditional count in the same partial
    aggregate, then the bucket columns are unpivoted to one row per bound.
    Rows failing ``observed`` keep their group alive with zero counts.
    """
    ok = F.lit(True) if observed is None else observed
    v = F.col(value)
    aggs = [F.count_if(ok & (v <= F.lit(_bound(le)))).alias(f"b{i}")
            for i, le in enumerate(bounds)]
    aggs += [F.coalesce(F.sum(F.when(ok, v)), F.lit(0.0)).alias("obs_sum"),
             F.count_if(ok).alias("obs_count")]
    wide = observations.groupBy(*group).agg(*aggs)
    pairs = ", ".join(f"'{le}', b{i}" for i, le in enumerate(bounds))
    return wide.select(*group, F.expr(f"stack({len(bounds)}, {pairs}) as (le, bucket_count)"),
                       "obs_sum", "obs_count")


def send_latency_histogram(deliveries: DataFrame,
                           bounds: Sequence[str] = SEND_LATENCY_BOUNDS) -> DataFrame:
    """Send-latency histogram per topic; only successful sends are observed."""
    observed = F.col("ok") & F.col("latency_s").isNotNull()
    return cumulative_histogram(deliveries, ["topic"], "latency_s", bounds, observed)


def batch_duration_histogram(batches: DataFrame, query: str = "ticks",
                             bounds: Sequence[str] = DEFAULT_BOUNDS) -> DataFrame:
    """Duration histogram of non-empty micro-batches of one query, per run."""
    return cumulative_histogram(batches.where(F.col("query") == F.lit(query)), ["run_id"],
                                "duration_s", bounds, F.col("rows") > F.lit(0))


def feed_error_counts(errors: DataFrame) -> DataFrame:
    """Feed errors per connection label (the comma-joined pair list)."""
    return (errors.select(F.array_join("symbols", ",").alias("pairs_label"))
            .groupBy("pairs_label").agg(F.count(F.lit(1)).alias("errors")))


def batch_counts(batches: DataFrame) -> DataFrame:
    """Batches run, non-empty batches, rows and last batch id per run and query.
    A batch re-run after a crash counts each time it ran."""
    return (batches.groupBy("run_id", "query")
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.count_if(F.col("rows") > F.lit(0)).alias("non_empty_batches"),
                 F.sum("rows").alias("rows_total"),
                 F.max("batch_id").alias("max_batch_id")))


def delivery_latency_p95(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th percentile of successful send latency per topic.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    topic with most of the traffic is summarised in every map task and only
    sketches are shuffled.  Its rank error is at most n / accuracy.
    """
    obs = deliveries.where(F.col("ok") & F.col("latency_s").isNotNull())
    return (obs.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("latency_s", 0.95, accuracy).alias("p95")))
