"""Queue-and-push job: queue linked leads, take a batch, record push outcomes.

The queue is a table log with one piece per load; a new load never rewrites
earlier ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmend.functions.payloads import PENDING, REQUEST_ERROR, UPDATED
from leadmend.operators.audit import row_count
from leadmend.operators.queue import ORDER, apply_push_log, linked_leads_as_queue_rows, next_batch, unsent_rows
from leadmend.operators.remote import Service
from leadmend.plans.crm_runs import push_pending_rows
from leadmend.schemas import QUEUE_COLUMNS
from leadmend.sources.files import save_progress
from leadmend.sources.table_log import TableLog

log = logging.getLogger(__name__)


def append_load(loads: TableLog, run: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the queue as its next load, numbered from 1; earlier loads are not touched.

    Returns the load as saved.  A ``run`` appends once: repeating it finds its load and
    adds nothing.
    """
    known = loads.folders()
    last = loads.read().agg(F.max("load_id")).first()[0] if known and run not in known else None
    return loads.add(run, rows.withColumn("load_id", F.lit((last or 0) + 1).cast("bigint")))


def export_linked_leads_to_queue(lead: DataFrame, loads: TableLog, run: str) -> DataFrame:
    """Append every linked lead to the queue as a pending row; returns the whole queue."""
    append_load(loads, run, linked_leads_as_queue_rows(lead))
    return loads.read().select(*QUEUE_COLUMNS)


def push_retry_plan(loads: TableLog, queue: DataFrame, attempts: DataFrame, run: str) -> DataFrame:
    """Append the leads whose push failed in transport as a new load, with how often each was sent.

    ``queue`` holds the loads' current statuses.  A lead that failed in several loads
    is queued once, as in the latest of them, and all its sends count.
    """
    failed = queue.where(F.col("status") == REQUEST_ERROR)
    sends = attempts.select(*ORDER, "attempt_id").distinct().groupBy(*ORDER).agg(F.count(F.lit(1)).alias("attempts"))
    rows = failed.join(sends, ORDER, "left").groupBy("lead_id").agg(
        F.max(F.struct("load_id", "email", "reference_id")).alias("last"), F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"))
    new = rows.select("lead_id", "last.email", "last.reference_id", F.lit(PENDING).alias("status"), "attempts")
    return append_load(loads, run, new).select(*QUEUE_COLUMNS, "attempts")


def next_push_batch(queue: DataFrame, n: int = 10000, contiguous: bool = False) -> DataFrame:
    """Count the queue, then take the next batch (pending-only by default)."""
    total = row_count(queue).first()["rows"]
    log.info("queue holds %d rows", total)
    return next_batch(queue, n, contiguous)


def apply_push_responses(queue: DataFrame, update_log: DataFrame, out_dir: str | None = None) -> DataFrame:
    applied = apply_push_log(queue.select(*QUEUE_COLUMNS), update_log)
    return applied if out_dir is None else save_progress(applied, f"{out_dir}/queue")


def resume_push_after_stop(queue: DataFrame, update_log: DataFrame, n: int = 10000,
                           out_dir: str | None = None) -> DataFrame:
    """Rows of the current pending batch that have no logged reply yet.

    With ``out_dir`` the logged replies are first applied and the updated queue
    saved, so the rows already answered are recorded before the run resumes.
    """
    if out_dir is not None:
        apply_push_responses(queue, update_log, out_dir)
    return unsent_rows(next_batch(queue, n), update_log)


def queue_and_push(lead: DataFrame, loads: TableLog, service: Service, run_dir: str, n: int = 10000) -> DataFrame:
    """Queue every linked lead under a new load, push the next ``n`` pending rows, record the outcomes under ``run_dir``."""
    full_queue = export_linked_leads_to_queue(lead, loads, "linked leads")
    log.info("queue holds %d rows", row_count(full_queue).first()["rows"])
    return push_pending_rows(full_queue, service, run_dir, n, batches=1).select(*QUEUE_COLUMNS)


def prune_push_queue(queue: DataFrame, lead: DataFrame, contacts: DataFrame, out_dir: str) -> DataFrame:
    """Drop the pending pushes that are outdated, can't succeed or aren't needed; returns every pending row's verdict.

    'outdated': the lead is gone or linked to another contact.  'no contact': the contact
    has left the CRM.  'done': it has the nurture flag already.  'repeat': an earlier
    pending row sets its flag.  'send': the row stays.  The queue without the dropped rows
    is written to ``<out_dir>/queue``, the dropped rows to ``<out_dir>/dropped``.
    """
    queue = save_progress(queue.select(*QUEUE_COLUMNS), f"{out_dir}/current")
    flagged = queue.where(F.col("status") == UPDATED).select("reference_id", F.lit(False).alias("exists"), F.lit(True).alias("flagged"))
    state = contacts.select("reference_id", F.lit(True).alias("exists"), F.coalesce(F.col("lead_nurture") == "Yes", F.lit(False)).alias("flagged")) \
        .unionByName(flagged).groupBy("reference_id").agg(F.max("exists").alias("exists"), F.max("flagged").alias("flagged"))
    links = lead.select("lead_id", F.col("reference_id").alias("linked_id"))
    judged = save_progress(
        queue.where(F.col("status") == PENDING).join(links, "lead_id", "left").join(state, "reference_id", "left").select(
            *QUEUE_COLUMNS, F.when(~F.col("linked_id").eqNullSafe(F.col("reference_id")), "outdated")
            .when(~F.coalesce("exists", F.lit(False)), "no contact").when(F.col("flagged"), "done").alias("reason")), f"{out_dir}/judged")
    first = judged.where(F.col("reason").isNull()).groupBy("reference_id").agg(F.min(F.struct(*ORDER)).alias("first"))
    verdict = F.coalesce("reason", F.when(F.struct(*ORDER) == F.col("first"), "send").otherwise("repeat"))
    pending = save_progress(judged.join(first, "reference_id", "left").select(*QUEUE_COLUMNS, verdict.alias("verdict")), f"{out_dir}/pending")
    pending.where(F.col("verdict") != "send").write.parquet(f"{out_dir}/dropped")
    finished = queue.where(~F.col("status").eqNullSafe(PENDING))
    finished.unionByName(pending.where(F.col("verdict") == "send").select(*QUEUE_COLUMNS)).write.parquet(f"{out_dir}/queue")
    return pending.select("load_id", "lead_id", "reference_id", "verdict")
