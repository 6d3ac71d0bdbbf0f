"""History jobs: backfill the partitioned histories from stored rows, declare
them as catalog tables and read chosen partitions."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import reports
from marketlake.plans import feed
from marketlake.schemas import TICK_HISTORY
from marketlake.session import new_output_dir
from marketlake.sources import history, tables


def backfill_tick_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Enrich stored ticks and write them as the tick history, as the
    streaming job would.  Returns the history as read back."""
    path = out_dir or new_output_dir(spark, "tick-history")
    history.write_history(reports.enrich_ticks(tables.ticks(spark, folder)), path)
    return history.read_tick_history(spark, path)


def backfill_candle_history(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """Date stored candle updates (open and closed) and write the candle
    history.  Returns the history as read back."""
    path = out_dir or new_output_dir(spark, "candle-history")
    history.write_history(reports.date_candles(tables.candles(spark, folder)), path)
    return history.read_candle_history(spark, path)


def history_database(spark: SparkSession, root: str, name: str | None = None) -> str:
    """The catalog database of the histories under ``root``, made if absent.
    Its name follows from the folder, so every run over it finds the same tables."""
    name = name or f"marketlake_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/catalog'")
    return name


def register_history_tables(spark: SparkSession, folder: str, out_dir: str | None = None,
                            database: str | None = None) -> DataFrame:
    """Backfill both histories, declare them as external tables (if absent)
    and register their partitions; report rows per partition as the catalog
    sees them."""
    root = out_dir or new_output_dir(spark, "histories")
    db = history_database(spark, root, database)
    backfill_tick_history(spark, folder, f"{root}/ticks")
    backfill_candle_history(spark, folder, f"{root}/candles")
    history.declare_tick_table(spark, f"{db}.tick_history", f"{root}/ticks")
    history.declare_candle_table(spark, f"{db}.candle_history", f"{root}/candles")
    parts = [spark.table(f"{db}.{name}").groupBy("symbol", "trade_date")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "symbol", "trade_date", "rows")
             for name in ("tick_history", "candle_history")]
    return parts[0].unionByName(parts[1])


def read_history(spark: SparkSession, folder: str, symbols: Sequence[str] = ("QUVAUSD",),
                 first_date: str = "2025-03-04", last_date: str = "2025-03-05",
                 out_dir: str | None = None) -> DataFrame:
    """Build the tick history, then read only the chosen symbols and dates;
    the scan prunes to their partition folders."""
    path = out_dir or new_output_dir(spark, "tick-history")
    history.write_history(reports.enrich_ticks(tables.ticks(spark, folder)), path)
    return history.select_partitions(history.read_tick_history(spark, path), symbols,
                                     first_date, last_date)


def repair_day(spark: SparkSession, table: str, day: str, folder: str, out_dir: str) -> None:
    """Replace what tick history ``table`` holds for one trade date, for all
    symbols, by the rows of the captured frames.  Symbols without such frames
    lose the day.  ``out_dir`` must be new; rejected frames are kept there too."""
    feed.frames_to_history(spark, folder, out_dir, day)
    history.replace_partitions(spark, table, TICK_HISTORY, f"{out_dir}/ticks", day)


def reprocess_day(spark: SparkSession, folder: str, day: str = "2025-03-05",
                  out_dir: str | None = None) -> DataFrame:
    """Build the tick history from the stored ticks, then repair one day of it
    from the frames.  Returns the whole history as read back."""
    root = out_dir or new_output_dir(spark, "repaired-history")
    backfill_tick_history(spark, folder, f"{root}/history")
    table = f"{history_database(spark, root)}.tick_history"
    history.declare_tick_table(spark, table, f"{root}/history")
    repair_day(spark, table, day, folder, new_output_dir(spark, "repair"))
    return spark.table(table).select(*TICK_HISTORY.names)


_TICK_HISTORY_COLS = """kind, nullif(symbol, '') AS symbol, price, open, high, low, volume,
       quote_volume, change_pct, event_ms, ingested_at, seq,
       make_timestamp(event_ms * 1000) AS event_time,
       cast(make_timestamp(event_ms * 1000) AS date) AS trade_date,
       coalesce(NOT isnan(change_pct) AND (change_pct > 3 OR change_pct < -3), false) AS is_extreme"""

BACKFILL_TICK_HISTORY_SQL = f"""
SELECT {_TICK_HISTORY_COLS} FROM ticks WHERE symbol IS NOT NULL
"""

BACKFILL_CANDLE_HISTORY_SQL = """
SELECT kind, nullif(symbol, '') AS symbol, bar_interval, open_ms, close_ms, open, high, low, close,
       volume, is_closed, trade_count, event_ms, ingested_at, seq,
       cast(make_timestamp(event_ms * 1000) AS date) AS trade_date
FROM candles WHERE symbol IS NOT NULL
"""

REGISTER_HISTORY_TABLES_SQL = """
SELECT 'tick_history' AS table_name, nullif(symbol, '') AS symbol,
       cast(make_timestamp(event_ms * 1000) AS date) AS trade_date, count(*) AS rows
FROM ticks WHERE symbol IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'candle_history', nullif(symbol, ''), cast(make_timestamp(event_ms * 1000) AS date), count(*)
FROM candles WHERE symbol IS NOT NULL GROUP BY 2, 3
"""

READ_HISTORY_SQL = f"""
SELECT * FROM (SELECT {_TICK_HISTORY_COLS} FROM ticks WHERE symbol IS NOT NULL)
WHERE symbol IN ('QUVAUSD') AND trade_date BETWEEN DATE '2025-03-04' AND DATE '2025-03-05'
"""

REPROCESS_DAY_SQL = f"""
SELECT {_TICK_HISTORY_COLS} FROM ticks
WHERE symbol IS NOT NULL AND cast(make_timestamp(event_ms * 1000) AS date) IS DISTINCT FROM DATE '2025-03-05'
UNION ALL
SELECT * FROM ({feed.FRAMES_TO_HISTORY_SQL}) WHERE trade_date = DATE '2025-03-05'
"""
