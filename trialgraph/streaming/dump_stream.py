"""Incremental ingest of a dump folder: new files are flattened as they land.

The folder holds Parquet files of dump rows (path, fetched_at, body).  Each
micro-batch runs the batch ingest against the stored table, so a key stored
by an earlier batch, or by an earlier run, is never appended twice; the
stream's checkpoint records which files were done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.ingest import INGEST_FIELDS, ingest_dump

DUMP_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                            T.StructField("fetched_at", T.TimestampNTZType()),
                            T.StructField("body", T.StringType())])


def start_dump_ingest(spark: SparkSession, source: str, stored_keys: DataFrame,
                      table_path: str, tsv_path: str, quarantine_path: str,
                      checkpoint: str, fields: list[str] = INGEST_FIELDS,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the folder is drained."""
    def batch(df: DataFrame, epoch: int) -> None:
        if df.isEmpty():
            return
        ingest_dump(spark, df, stored_keys, table_path, tsv_path, quarantine_path, fields)

    stream = spark.readStream.schema(DUMP_SCHEMA).parquet(source)
    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
