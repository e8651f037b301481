"""Stream jobs: response logs and new leads read as they arrive.

Each job processes all files available in its source folder, keeps its state in
``<out_dir>/checkpoint`` and its emitted rows in ``<out_dir>/sink``; calling it
again with the same ``out_dir`` resumes where it stopped.  No row is dropped for
lateness: none of these results may lose late rows, so there is no watermark,
and the state is keyed by lookup key, queue row or request id (RocksDB state
store on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadmend.functions.payloads import classify_lookup, classify_update
from leadmend.operators.extract import extract_requested_leads
from leadmend.operators.quarantine import label_extract
from leadmend.operators.queue import apply_push_results
from leadmend.schemas import EXTRACT, LEAD_RECORDS, LOOKUP_RESPONSES, UPDATE_RESPONSES
from leadmend.streaming.core import current_view, file_stream, read_sink, run_until_caught_up

LATEST_FIELDS = ["logged_at", "request_id", "http_status", "body"]


def _latest_struct():
    return F.max(F.struct(*[F.col(c) for c in LATEST_FIELDS])).alias("latest")


def _latest_schema(keys: list[tuple[str, T.DataType]]) -> T.StructType:
    latest = T.StructType([T.StructField("logged_at", T.TimestampType()), T.StructField("request_id", T.LongType()),
                           T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType())])
    return T.StructType([T.StructField(k, t) for k, t in keys] + [T.StructField("latest", latest)])


def stream_lookup_responses_to_status(spark: SparkSession, source_dir: str, out_dir: str,
                                      file_pattern: str | None = "lookup_responses.parquet",
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest logged lookup reply of each (lead_email, owner_id), classified.

    The state holds one ``max(struct(logged_at, request_id, ...))`` per key, so
    a row logged earlier than the key's current one never replaces it and a
    repeated row changes nothing, whatever the arrival order.
    """
    source = file_stream(spark, source_dir, LOOKUP_RESPONSES, file_pattern, max_files_per_trigger)
    state = source.groupBy("lead_email", "owner_id").agg(_latest_struct())
    run_until_caught_up(state, f"{out_dir}/sink", f"{out_dir}/checkpoint")
    schema = _latest_schema([("lead_email", T.StringType()), ("owner_id", T.LongType())])
    current = current_view(spark, f"{out_dir}/sink", ["lead_email", "owner_id"], ["latest"], schema)
    outcome = classify_lookup(F.col("latest.http_status"), F.col("latest.body"))
    return current.select("lead_email", "owner_id", F.col("latest.request_id").alias("request_id"),
                          outcome.getField("status").alias("status"),
                          outcome.getField("reference_id").alias("reference_id"))


def stream_push_responses_to_queue(spark: SparkSession, source_dir: str, queue: DataFrame, out_dir: str,
                                   file_pattern: str | None = "update_responses.parquet",
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest logged update reply of each queue row and apply it to the queue."""
    source = file_stream(spark, source_dir, UPDATE_RESPONSES, file_pattern, max_files_per_trigger)
    state = source.groupBy("load_id", "lead_id").agg(_latest_struct())
    run_until_caught_up(state, f"{out_dir}/sink", f"{out_dir}/checkpoint")
    schema = _latest_schema([("load_id", T.LongType()), ("lead_id", T.LongType())])
    current = current_view(spark, f"{out_dir}/sink", ["load_id", "lead_id"], ["latest"], schema)
    results = current.select("load_id", "lead_id",
                             classify_update(F.col("latest.http_status"), F.col("latest.body")).alias("status"))
    return apply_push_results(queue, results)


def stream_new_leads_extract(spark: SparkSession, source_dir: str, email_list: DataFrame,
                             assessment: DataFrame, client: DataFrame, out_dir: str,
                             file_pattern: str | None = "lead_records.parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Extract new leads as they arrive (stream-static joins) and label the whole extract.

    Each batch appends its extract rows; the labels are computed over all rows
    so far, so a row labelled 'clean' becomes 'duplicate' once a later lead
    brings a second row with its e-mail.
    """
    leads = file_stream(spark, source_dir, LEAD_RECORDS, file_pattern, max_files_per_trigger)
    rows = extract_requested_leads(email_list, leads, assessment, client)
    run_until_caught_up(rows, f"{out_dir}/sink", f"{out_dir}/checkpoint", output_mode="append")
    extract = read_sink(spark, f"{out_dir}/sink", EXTRACT).drop("batch_id")
    return label_extract(extract)


def hourly_lookup_outcomes_stream(spark: SparkSession, source_dir: str, out_dir: str,
                                  file_pattern: str | None = "lookup_responses.parquet",
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct requests per UTC hour of requested_at and classified outcome.

    Repeated log rows are dropped by request id (state keyed by request id),
    then counted per (hour, outcome) with running counts in the state store.
    No watermark bounds either state: a row arriving hours late is still
    counted, and a late copy of a counted request is still recognised, which
    needs every request id seen so far.  That state is spread over the shuffle
    partitions by request id and kept in RocksDB on local disk with
    checkpointed changes, so it grows with the log without growing any one
    task's memory.
    """
    source = file_stream(spark, source_dir, LOOKUP_RESPONSES, file_pattern, max_files_per_trigger)
    classified = (source.dropDuplicates(["request_id"])
                  .select(F.window("requested_at", "1 hour").getField("start").alias("window_start"),
                          classify_lookup(F.col("http_status"), F.col("body")).getField("status").alias("status")))
    counts = classified.groupBy("window_start", "status").agg(F.count(F.lit(1)).alias("requests"))
    run_until_caught_up(counts, f"{out_dir}/sink", f"{out_dir}/checkpoint")
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("status", T.StringType()),
                           T.StructField("requests", T.LongType())])
    return current_view(spark, f"{out_dir}/sink", ["window_start", "status"], ["requests"], schema)
