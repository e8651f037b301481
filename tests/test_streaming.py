"""Stream jobs resume from their checkpoint without losing or double-applying rows.

Log rows below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from leadmend.operators.resolve import latest_lookup_per_key
from leadmend.operators.queue import apply_push_log
from leadmend.schemas import LOOKUP_RESPONSES, UPDATE_RESPONSES
from leadmend.streaming.jobs import (hourly_lookup_outcomes_stream, stream_lookup_responses_to_status,
                                     stream_push_responses_to_queue)

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)
OK = '{"fcResponse":{"responseData":{"cmContact":{"referenceId":%d}}}}'
NONE = '{"fcResponse":{"responseData":"No data found."}}'


def lookup_row(request_id, email, owner, minutes, status, body):
    t = T0 + dt.timedelta(minutes=minutes)
    return (request_id, email, owner, t, t + dt.timedelta(seconds=5), status, body)


FIRST = [lookup_row(1, "a@x.test", 7, 0, 200, NONE),
         lookup_row(2, "a@x.test", 7, 30, 200, OK % 11),
         lookup_row(3, "b@x.test", 7, 5, None, None)]
SECOND = [lookup_row(4, "a@x.test", 7, 10, 500, "{}"),      # logged before request 2: must not win
          lookup_row(2, "a@x.test", 7, 30, 200, OK % 11),  # repeat of a row already seen
          lookup_row(5, "b@x.test", 7, 90, 200, OK % 22)]


def write_drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_lookup_stream_resumes_and_matches_batch(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"
    write_drop(spark, FIRST, LOOKUP_RESPONSES, source, "drop1")
    first = {r["lead_email"]: r["status"] for r in
             stream_lookup_responses_to_status(spark, f"{source}/*", out, file_pattern=None).collect()}
    assert first == {"a@x.test": "Success", "b@x.test": "Request Error"}
    write_drop(spark, SECOND, LOOKUP_RESPONSES, source, "drop2")
    final = stream_lookup_responses_to_status(spark, f"{source}/*", out, file_pattern=None)
    batch = latest_lookup_per_key(spark.createDataFrame(FIRST + SECOND, LOOKUP_RESPONSES))
    want = sorted((r["lead_email"], r["request_id"], r["status"], r["reference_id"]) for r in batch.collect())
    got = sorted((r["lead_email"], r["request_id"], r["status"], r["reference_id"]) for r in final.collect())
    assert got == want == [("a@x.test", 2, "Success", 11), ("b@x.test", 5, "Success", 22)]
    again = stream_lookup_responses_to_status(spark, f"{source}/*", out, file_pattern=None)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in final.collect())


def test_hourly_counts_count_repeats_once(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/out"
    write_drop(spark, FIRST, LOOKUP_RESPONSES, source, "drop1")
    hourly_lookup_outcomes_stream(spark, f"{source}/*", out, file_pattern=None)
    write_drop(spark, SECOND, LOOKUP_RESPONSES, source, "drop2")
    got = {(r["window_start"].hour, r["status"]): r["requests"]
           for r in hourly_lookup_outcomes_stream(spark, f"{source}/*", out, file_pattern=None).collect()}
    assert got == {(10, "No data found"): 1, (10, "Success"): 1, (10, "Request Error"): 2, (11, "Success"): 1}


def test_push_stream_matches_batch(spark, scratch):
    queue = spark.createDataFrame([(1, "a@x.test", 11, "pending", 1), (2, "b@x.test", 22, "pending", 1),
                                   (3, "c@x.test", 33, "Updated", 1)],
                                  "lead_id bigint, email string, reference_id bigint, status string, load_id bigint")
    updated = '{"fcResponse":{"responseData":{"cmContact":{"status":"Updated"}}}}'
    rows = [(1, 1, 1, 11, T0, T0 + dt.timedelta(seconds=9), 200, updated),
            (2, 1, 1, 11, T0, T0 + dt.timedelta(seconds=1), 401, "{}"),
            (3, 1, 2, 22, T0, T0, 200, '{"fcResponse":{"responseData":{"cmContact":{}}}}')]
    source, out = f"{scratch}/source", f"{scratch}/out"
    write_drop(spark, rows[:1], UPDATE_RESPONSES, source, "drop1")
    stream_push_responses_to_queue(spark, f"{source}/*", queue, out, file_pattern=None)
    write_drop(spark, rows[1:], UPDATE_RESPONSES, source, "drop2")
    got = stream_push_responses_to_queue(spark, f"{source}/*", queue, out, file_pattern=None)
    want = apply_push_log(queue, spark.createDataFrame(rows, UPDATE_RESPONSES))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert {r["lead_id"]: r["status"] for r in got.collect()} == {1: "Updated", 2: None, 3: "Updated"}
