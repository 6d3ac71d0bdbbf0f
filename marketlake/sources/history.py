"""Partitioned Parquet histories of ticks and candles.

Layout: ``<root>/symbol=<S>/trade_date=<YYYY-MM-DD>/part-*.parquet``.  Reads
that filter on symbol and date touch only the matching folders (they appear
as PartitionFilters in the plan).  An empty symbol or a null date is stored
in Hive's default partition and reads back as null.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import shown_symbol
from marketlake.schemas import CANDLE_HISTORY, HISTORY_PARTITIONS, TICK_HISTORY, ddl


def write_history(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows partitioned by symbol, then trade date.

    The rebalance hint lets adaptive execution size the write tasks: small
    (symbol, date) groups share a task and a hot group is split over several,
    so files stay few without one task writing a third of the data.
    """
    (rows.hint("rebalance", *HISTORY_PARTITIONS)
     .write.mode(mode).partitionBy(*HISTORY_PARTITIONS).parquet(path))


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a history with its declared schema (no inference), columns in
    schema order."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def read_tick_history(spark: SparkSession, path: str) -> DataFrame:
    return read_history(spark, path, TICK_HISTORY)


def read_candle_history(spark: SparkSession, path: str) -> DataFrame:
    return read_history(spark, path, CANDLE_HISTORY)


def as_stored(history: DataFrame) -> DataFrame:
    """History rows with symbols as they were stored.  The history holds no
    null symbol (rows without one are never written), so a null read back
    from the default partition is the empty symbol; restoring it lets the
    reports, which skip rows without a symbol, run on a history as on the
    stored ticks or candles."""
    return history.withColumn("symbol", F.coalesce(F.col("symbol"), F.lit("")))


def append_missing(rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Append those of ``rows`` that the history under ``path`` lacks.

    Rows are compared in all columns and by their number, as an offset may occur
    in several partitions of a topic: a row that came twice and is stored once
    is appended once.  Stored files stay untouched, and since only what is
    missing is written, a run that was cut short is completed by the next one.
    """
    wanted = rows.select(*schema.names).withColumn("symbol", shown_symbol("symbol"))
    write_history(wanted.exceptAll(read_history(rows.sparkSession, path, schema)), path)


def select_partitions(history: DataFrame, symbols: Sequence[str], first_date: str,
                      last_date: str) -> DataFrame:
    """Rows of the chosen symbols (exact match) and trade dates (inclusive).

    Both predicates are on partition columns, so Spark lists and reads only
    the matching folders.
    """
    return history.where(F.col("symbol").isin(list(symbols))
                         & F.col("trade_date").between(F.lit(first_date).cast("date"),
                                                       F.lit(last_date).cast("date")))


def declare_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Declare an external partitioned Parquet table over ``location`` if it
    is absent, and register every partition folder found there."""
    data_cols = ddl(schema, exclude=tuple(HISTORY_PARTITIONS))
    part_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                          if f.name in HISTORY_PARTITIONS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({data_cols}, {part_cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(HISTORY_PARTITIONS)}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)


def declare_tick_table(spark: SparkSession, name: str, location: str) -> None:
    declare_table(spark, name, TICK_HISTORY, location)


def declare_candle_table(spark: SparkSession, name: str, location: str) -> None:
    declare_table(spark, name, CANDLE_HISTORY, location)


# ---------------------------------------------------------------------------
# Upkeep.  A declared table says which folder holds each partition.  Repairs
# write new folders and then point the table at them, so readers always see a
# whole partition and earlier files stay where they are.

#: Partitions that are switched at once; a statement is mostly waiting and planning.
SWITCHES = 16
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _partition_names(spark: SparkSession, name: str, day: str | None = None) -> set[str]:
    only = f" PARTITION (trade_date = '{day}')" if day else ""
    return {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}{only}").toLocalIterator()}


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition: str) -> str:
    """The clause naming a partition, from its folder name ``symbol=../trade_date=..``."""
    pairs = [part.split("=", 1) for part in partition.split("/")]
    return "PARTITION (" + ", ".join(
        f"{column} = {'null' if value == NO_VALUE else _text(unquote(value))}" for column, value in pairs) + ")"


def replace_partitions(spark: SparkSession, name: str, schema: T.StructType, folder: str,
                       day: str | None = None) -> None:
    """Let table ``name`` hold exactly the partitions written to ``folder``, or,
    with ``day``, hold them for that trade date and keep all others.

    Each partition is switched by a statement of its own, SWITCHES of them at
    once, and no file is changed or removed.  If this is cut short, each partition shows its old or its new rows whole,
    and calling it again completes it.
    """
    staged = f"{name}_{uuid.uuid4().hex[:12]}"
    declare_table(spark, staged, schema, folder)
    new = _partition_names(spark, staged)
    spark.sql(f"DROP TABLE {staged}")  # external: its files stay
    old = _partition_names(spark, name, day)

    def switch(partition: str) -> None:
        clause, location = _partition_clause(partition), _text(f"{folder}/{partition}")
        if partition not in new:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {clause}")
        elif partition in old:
            spark.sql(f"ALTER TABLE {name} {clause} SET LOCATION {location}")
        else:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clause} LOCATION {location}")

    with ThreadPoolExecutor(SWITCHES) as pool:
        for some in (new, old - new):  # nothing goes before all that is new is there
            list(pool.map(switch, sorted(some)))


def clean_history(spark: SparkSession, name: str, schema: T.StructType, folder: str) -> None:
    """Rewrite the history table ``name`` into the new ``folder``: few files for
    each partition, and each snapshot once.

    Rows equal in all columns but ``seq`` are one snapshot stored again; the
    smallest ``seq`` stays.  Nulls equal each other, and so do NaNs.
    """
    rows = spark.table(name)
    snapshots = rows.groupBy(*[c for c in rows.columns if c != "seq"]).agg(F.min("seq").alias("seq"))
    write_history(snapshots, folder)
    replace_partitions(spark, name, schema, folder)
