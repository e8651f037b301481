"""Structured Streaming plumbing shared by the stream jobs.

Sources are file streams over a folder of Parquet files (new files are new
rows).  Sinks go through ``foreachBatch`` and write each micro-batch's rows into
partition ``batch_id=<n>`` of an output table with dynamic partition overwrite:
a batch replayed after a failure replaces its own partition, so no row is
applied twice, and the state store under the checkpoint makes sure no row is
lost.  The current view of a keyed result is the row of the greatest batch id
per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadmend.operators.latest import latest_per_key


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` as a stream.

    ``file_pattern`` keeps only entries of ``folder`` with a matching name; an
    entry may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        folder = f"{folder.rstrip('/')}/{{{file_pattern}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def batch_partition_sink(path: str):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return write


def run_until_caught_up(stream: DataFrame, sink_path: str, checkpoint: str,
                        output_mode: str = "update", name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``."""
    writer = (stream.writeStream.outputMode(output_mode)
              .foreachBatch(batch_partition_sink(sink_path))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_sink(spark: SparkSession, sink_path: str, schema: T.StructType) -> DataFrame:
    """All rows written so far (empty with ``schema`` plus batch_id when nothing was written)."""
    try:
        return spark.read.parquet(sink_path)
    except AnalysisException:
        empty = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        return spark.createDataFrame([], empty)


def current_view(spark: SparkSession, sink_path: str, keys: list[str], values: list[str],
                 schema: T.StructType) -> DataFrame:
    """Per key, the values emitted by the latest batch."""
    rows = read_sink(spark, sink_path, schema)
    return latest_per_key(rows, keys, ["batch_id"], values).select(*keys, *values)
