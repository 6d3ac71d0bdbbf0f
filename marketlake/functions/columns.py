"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and can be pushed to the Parquet scan where Spark supports it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 24-hour change strictly beyond this many percent is an extreme move.
EXTREME_MOVE_PCT = 3.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ms: str | Column = "event_ms") -> Column:
    """Epoch milliseconds as a timestamp (exact, unlike a division)."""
    return F.timestamp_millis(in_range(ms))


_DAY_MS = 86_400_000
_HOUR_MS = 3_600_000
# The last millisecond of year 9999, the latest time that Spark formats.
_LAST_MS = 253_402_300_799_999


def in_range(ms: str | Column) -> Column:
    """The time, or null if it is more than 8,000 years from 1970: one absurd
    time would otherwise overflow and stop the whole job."""
    return F.when(F.abs(F.greatest(col(ms), F.lit(-_LAST_MS - 1))) <= F.lit(_LAST_MS), col(ms))


def utc_date(ms: str | Column = "event_ms") -> Column:
    """UTC date of an epoch-millisecond time, by integer arithmetic, so it
    does not depend on the session time zone."""
    return F.date_from_unix_date(F.floor(in_range(ms) / F.lit(_DAY_MS)).cast("int"))


def utc_hour(ms: str | Column = "event_ms") -> Column:
    """UTC hour 0-23 of an epoch-millisecond time, whatever the session zone."""
    return F.pmod(F.floor(col(ms) / F.lit(_HOUR_MS)), F.lit(24)).cast("int")


def _floor_div(x: Column, d: int) -> Column:
    # Exact integer floor division of a long (pmod is exact on longs).
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def _utc_text(us: Column, sep: str) -> Column:
    """UTC ``yyyy-MM-dd<sep>HH:mm:ss`` of epoch microseconds, computed from
    the integer so that it does not depend on the session time zone."""
    seconds = _floor_div(us, 1_000_000)
    day = _floor_div(seconds, 86_400)
    clock = F.pmod(seconds, F.lit(86_400))
    return F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
                    F.lit(sep), _two(_floor_div(clock, 3600)), F.lit(":"),
                    _two(_floor_div(F.pmod(clock, F.lit(3600)), 60)), F.lit(":"),
                    _two(F.pmod(clock, F.lit(60))))


def bar_time(ms: str | Column = "open_ms") -> Column:
    """Epoch milliseconds as UTC text ``yyyy-MM-dd HH:mm:ss``, cut to the second."""
    return _utc_text(col(ms) * F.lit(1000), " ")


def iso_utc(ts: str | Column) -> Column:
    """A timestamp as UTC ISO text with microseconds and an explicit +00:00."""
    us = F.unix_micros(col(ts))
    return F.concat(_utc_text(us, "T"), F.lit("."),
                    F.lpad(F.pmod(us, F.lit(1_000_000)).cast("string"), 6, "0"),
                    F.lit("+00:00"))


def is_pump(change: str | Column = "change_pct",
            threshold: float = EXTREME_MOVE_PCT) -> Column:
    """Change strictly above the threshold.  NaN sorts above every number
    in Spark, so it is excluded explicitly; null gives null."""
    c = col(change)
    return (c > F.lit(threshold)) & ~F.isnan(c)


def is_dump(change: str | Column = "change_pct",
            threshold: float = EXTREME_MOVE_PCT) -> Column:
    """Change strictly below minus the threshold."""
    return col(change) < F.lit(-threshold)


def extreme_candidate(change: str | Column = "change_pct",
                      threshold: float = EXTREME_MOVE_PCT) -> Column:
    """Filter form of the extreme-move test.  Written as two comparisons
    rather than ``abs(x) > t`` so that Parquet can use it as a pushed filter."""
    c = col(change)
    return ((c > F.lit(threshold)) | (c < F.lit(-threshold))) & ~F.isnan(c)


def is_extreme(change: str | Column = "change_pct",
               threshold: float = EXTREME_MOVE_PCT) -> Column:
    """Flag column: extreme move, with null and NaN giving false."""
    return F.coalesce(extreme_candidate(change, threshold), F.lit(False))


def move_direction(change: str | Column = "change_pct",
                   threshold: float = EXTREME_MOVE_PCT,
                   pump: str = "PUMP", dump: str = "DUMP") -> Column:
    """'PUMP' or 'DUMP' for extreme moves, else null."""
    return (F.when(is_pump(change, threshold), F.lit(pump))
            .when(is_dump(change, threshold), F.lit(dump)))


def shown_symbol(symbol: str | Column = "symbol") -> Column:
    """Symbol as a partitioned history shows it: an empty value reads back as
    null, because Hive-style partition folders cannot hold empty text."""
    return F.nullif(col(symbol), F.lit(""))


def finite(c: str | Column) -> Column:
    """The value, or null when it is NaN."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def step_band(value: str | Column, steps: Sequence[tuple[float, str]]) -> Column:
    """Name of the highest step not above the value.

    ``steps`` are (lower bound, name) pairs in ascending order; the first
    bound is the floor used for any smaller value.  Null stays null.
    """
    v = col(value)
    expr = None
    for bound, name in reversed(steps[1:]):
        expr = (F.when(v >= F.lit(bound), F.lit(name)) if expr is None
                else expr.when(v >= F.lit(bound), F.lit(name)))
    floor = F.lit(steps[0][1])
    if expr is None:
        return F.when(v.isNotNull(), floor)
    return F.when(v.isNotNull(), expr.otherwise(floor))
