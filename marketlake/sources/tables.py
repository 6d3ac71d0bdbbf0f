"""Readers for the stored input tables.

Each input is one Parquet dataset named after the table inside a folder.
Reads go through ``spark.read.parquet`` so filters and column choices reach
the scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with the session pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticks")


def candles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "candles")


def feed_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_frames")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlist")


def metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def feed_errors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_errors")


def stream_batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_batches")
