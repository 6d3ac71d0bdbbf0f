"""Streaming sources: the broker's topics, or folders of files with the same
columns (for replays, backfills and tests)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.sources.tables import table_path


def read_record_stream(spark: SparkSession, servers: str, topics: Sequence[str],
                       starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to broker topics from the latest offset.  Lost offsets
    (retention passed while the job was down) are skipped, not fatal.
    Produces (topic, partition, offset, timestamp, key, value, ...)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
            .load())


def read_file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                     file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files arriving in ``folder`` (optionally only names
    matching ``file_glob``); each file is read once, tracked in the query's
    checkpoint."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      schema: T.StructType) -> DataFrame:
    """Stream the stored table ``name`` of ``folder`` as it is written.

    A table is a folder of part files, which is streamed itself, or one file,
    which is picked by its name: a stream cannot start on a file's own path.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return read_file_stream(spark, table_path(folder, name), schema)
    return read_file_stream(spark, folder, schema, file_glob=f"{name}.parquet")


def write_records(records: DataFrame, servers: str) -> None:
    """Send keyed records (topic, key, value) to the broker in one batch job;
    each row goes to the topic named in its ``topic`` column."""
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .save())


def start_record_writer(records: DataFrame, servers: str, checkpoint: str,
                        trigger: str = "10 seconds"):
    """Continuously send keyed records to the broker from a stream."""
    return (records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger)
            .start())
