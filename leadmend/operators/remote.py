"""Requests to the remote CRM, sent in chunks whose replies are saved as the run goes on.

A *service* answers one kind of request.  :func:`live_lookup` and
:func:`live_push` call the CRM through a transport; :func:`snapshot_lookup` and
:func:`snapshot_push` answer from an export of its contacts, in the same format,
to rehearse a run or to work offline.

A *transport factory* is a picklable callable returning a function
``send(path, params) -> (http_status, body)``.  It is called once per partition
on the executors, so connection pools, timeouts, retries and rate limits belong to
the transport.  A transport failure is reported as ``(None, None)``.

:func:`send_in_chunks` first saves the list of requests, then sends one chunk after
the other.  A run that stops can be started again on the same folder and
sends only the chunks without saved replies.  Within the chunk that was cut off,
and where Spark repeats a lost task, calls can happen twice; speculative
execution must stay off.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmend.functions.payloads import (LOOKUP_PARAMS, LOOKUP_PATH, NO_DATA_REPLY, UPDATE_PARAMS, UPDATE_PATH,
                                         lookup_filter_xml, update_xml)
from leadmend.operators.resolve import contact_matches
from leadmend.sources.table_log import TableLog

Transport = Callable[[str, dict], tuple]
TransportFactory = Callable[[], Transport]

_TIME = pa.timestamp("us", tz="UTC")
_REPLY = "requested_at timestamp, logged_at timestamp, http_status int, body string"


@dataclass(frozen=True)
class Service:
    """How to answer a table of requests: ``prepare`` runs once on all of them, ``send`` on each chunk."""

    prepare: Callable[[DataFrame], DataFrame]
    send: Callable[[DataFrame], DataFrame]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _live(factory: TransportFactory, path: str, fixed: dict[str, str], xml_param: str, workers: int):
    """Sends the ``_xml`` of every row, with at most ``workers`` requests in flight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = factory()
        for batch in batches:
            replies = []
            for xml in batch.column("_xml").to_pylist():
                started = _now()
                try:
                    status, body = send(path, {**fixed, xml_param: xml})
                except Exception:
                    status, body = None, None
                replies.append((started, _now(), status, body))
            columns = [pa.array(c, t) for c, t in zip(zip(*replies, strict=True), (_TIME, _TIME, pa.int32(), pa.string()), strict=True)] \
                if replies else [pa.array([], t) for t in (_TIME, _TIME, pa.int32(), pa.string())]
            kept = [n for n in batch.schema.names if n != "_xml"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns],
                                             [*kept, "requested_at", "logged_at", "http_status", "body"])

    def send_all(requests: DataFrame) -> DataFrame:
        cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the library installed
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.drop("_xml").schema.fields)
        return requests.repartition(workers).mapInArrow(run, f"{fields}, {_REPLY}")

    return send_all


def live_lookup(factory: TransportFactory, workers: int = 8) -> Service:
    """Asks the CRM for the contact of each (lead_email, owner_id)."""
    return Service(lambda r: r.withColumn("_xml", lookup_filter_xml(F.col("lead_email"), F.col("owner_id"))),
                   _live(factory, LOOKUP_PATH, LOOKUP_PARAMS, "filterXML", workers))


def live_push(factory: TransportFactory, field: str, value: str = "Yes", workers: int = 8) -> Service:
    """Sets ``field`` of the contact with each row's reference_id."""
    return Service(lambda r: r.withColumn("_xml", update_xml(F.col("reference_id"), field, value)),
                   _live(factory, UPDATE_PATH, UPDATE_PARAMS, "xmlString", workers))


def _answered(requests: DataFrame) -> DataFrame:
    """The replies that ``prepare`` has attached, as if they had come just now."""
    now = F.current_timestamp()
    return requests.withColumns({"requested_at": now, "logged_at": now, "http_status": F.lit(200)})


def _body(data: Column) -> Column:
    return F.concat(F.lit('{"fcResponse":{"responseStatus":"Success","responseData":'), data, F.lit("}}"))


def _contact(*fields: Column) -> Column:
    return F.concat(F.lit('{"cmContact":'), *fields, F.lit("}"))


def snapshot_lookup(contacts: DataFrame) -> Service:
    """Answers lookups from exported ``contacts``: one contact, several, or none for the exact e-mail and owner."""

    def prepare(requests: DataFrame) -> DataFrame:
        known = contact_matches(contacts).select(F.col("email").alias("lead_email"), "owner_id", "_min_id", "_max_id")
        first, last = (F.concat(F.lit('{"referenceId":"'), F.col(c).cast("string"), F.lit('"}')) for c in ("_min_id", "_max_id"))
        data = F.when(F.col("_min_id").isNull(), F.lit(f'"{NO_DATA_REPLY}"')) \
            .when(F.col("_min_id") == F.col("_max_id"), _contact(first)) \
            .otherwise(_contact(F.lit("["), first, F.lit(","), last, F.lit("]")))
        return requests.join(known, ["lead_email", "owner_id"], "left").withColumn("body", _body(data)).drop("_min_id", "_max_id")

    return Service(prepare, _answered)


def snapshot_push(contacts: DataFrame) -> Service:
    """Answers pushes from exported ``contacts``: done where the contact exists."""

    def prepare(requests: DataFrame) -> DataFrame:
        known = contacts.select("reference_id").distinct().withColumn("_known", F.lit(True))
        done = _contact(F.lit('{"referenceId":"'), F.col("reference_id").cast("string"), F.lit('","status":"Updated"}'))
        return requests.join(known, "reference_id", "left").withColumn(
            "body", _body(F.when(F.col("_known"), done).otherwise(F.lit(f'"{NO_DATA_REPLY}"')))).drop("_known")

    return Service(prepare, _answered)


def send_in_chunks(requests: DataFrame, service: Service, run_dir: str) -> DataFrame:
    """Send ``requests``, which have a ``chunk`` number from 1, and return them with their replies.

    Replies are saved after every chunk.  With the ``run_dir`` of a run that stopped,
    its saved requests and replies are used and only the rest is sent.
    """
    spark = requests.sparkSession
    # Not by range: to find its ranges, Spark would prepare all requests once more.
    saved = TableLog(spark, f"{run_dir}/requests").add(
        "requests", service.prepare(requests).repartition("chunk").sortWithinPartitions("chunk"), by="chunk")
    replies = TableLog(spark, f"{run_dir}/replies")
    chunks = saved.agg(F.max("chunk")).first()[0] or 0
    done = replies.folders()
    # Number 0 holds no requests, so even an empty run has a table of replies.
    replies.add_each((str(chunk), service.send(saved.where(F.col("chunk") == chunk)))
                     for chunk in range(chunks + 1) if str(chunk) not in done)
    return replies.read()
