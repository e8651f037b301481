"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the tables it needs from ``root`` (``<root>/<table>.parquet``),
writes its stage files and progress under a fresh folder of the shared work root
(``spark.checkpoint.dir``), and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmend.functions.payloads import SUCCESS
from leadmend.operators import queue as queue_ops
from leadmend.operators.quarantine import label_duplicates
from leadmend.operators.resolve import resolve_by_snapshot
from leadmend.operators.tracking import ensure_tracking_columns
from leadmend.operators.remote import snapshot_lookup, snapshot_push
from leadmend.plans import extract_clean, lead_status, link_repair, queue_push, reports, resolve_link, run
from leadmend.plans.crm_runs import look_up_open_rows, push_pending_rows
from leadmend.schemas import EXTRACT_COLUMNS, LEAD_COLUMNS, QUEUE_COLUMNS, TRACKED, TRACKED_COLUMNS, UNIQUE
from leadmend.session import checkpoint_root, new_run_dir
from leadmend.sources.files import csv_scan, csv_sink, save_progress
from leadmend.sources.jdbc import scan_exported_database
from leadmend.sources.table_log import TableLog
from leadmend.sources.tables import Tables, table_path

PUSH_BATCH = 10000


# Shared building blocks (lazy).

def _labelled(t: Tables) -> DataFrame:
    return extract_clean.extract_and_clean(t)


def _clean(t: Tables) -> DataFrame:
    return extract_clean.clean_rows(_labelled(t))


def _tracked(t: Tables) -> DataFrame:
    return ensure_tracking_columns(_clean(t))


def _outcomes(t: Tables) -> DataFrame:
    return resolve_by_snapshot(_clean(t), t.crm_contacts)


def _filled_from_snapshot(t: Tables) -> DataFrame:
    return resolve_link.fill_reference_ids_from_snapshot(_tracked(t), t.crm_contacts)


def _filled_from_log(t: Tables) -> DataFrame:
    return resolve_link.fill_reference_ids_from_lookup_log(_tracked(t), t.lookup_responses)


def _linked_leads(t: Tables) -> DataFrame:
    from leadmend.operators.update import stage_rows, update_from_join
    success = _filled_from_snapshot(t).where(F.col("status") == F.lit(SUCCESS))
    return update_from_join(t.lead_records.select(*LEAD_COLUMNS), stage_rows(success))


def _logged(t: Tables, name: str, out_dir: str) -> TableLog:
    """Table ``name`` as the first piece of a log under ``out_dir``; its files are neither copied nor changed."""
    log = TableLog(t.spark, f"{out_dir}/{name}")
    log.register("given", table_path(t.root, name))
    return log


# Extract and clean.

def lead_database_scan_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the whole exported lead database by key ranges."""
    return scan_exported_database(spark, root, new_run_dir(spark, "lead_database_scan_from_files"))


def extract_requested_leads(spark: SparkSession, root: str) -> DataFrame:
    """Requested leads x assessments x clients, owner filled; written as a CSV stage file."""
    return extract_clean.write_extract(Tables(spark, root), new_run_dir(spark, "extract_requested_leads"))


def split_duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return extract_clean.split_duplicate_emails(extract_clean.extract(t),
                                                new_run_dir(spark, "split_duplicate_emails"))


def split_ownerless_leads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    unique = label_duplicates(extract_clean.extract(t)).where(F.col("split") == F.lit(UNIQUE))
    return extract_clean.split_ownerless_leads(unique.select(*EXTRACT_COLUMNS),
                                               new_run_dir(spark, "split_ownerless_leads"))


def extract_and_clean_leads(spark: SparkSession, root: str) -> DataFrame:
    return extract_clean.extract_and_clean(Tables(spark, root), new_run_dir(spark, "extract_and_clean_leads"))


def split_fill_counts(spark: SparkSession, root: str) -> DataFrame:
    from leadmend.operators.audit import split_fill_counts as counts
    from leadmend.schemas import CLEAN, DUPLICATE, OWNERLESS
    return counts(_labelled(Tables(spark, root)), [CLEAN, DUPLICATE, OWNERLESS], EXTRACT_COLUMNS)


# Tracking and resolution.

def add_tracking_columns(spark: SparkSession, root: str) -> DataFrame:
    return resolve_link.add_tracking_columns(_clean(Tables(spark, root)), new_run_dir(spark, "add_tracking_columns"))


def reset_lead_tracking(spark: SparkSession, root: str) -> DataFrame:
    return resolve_link.reset_lead_tracking(_filled_from_snapshot(Tables(spark, root)),
                                            new_run_dir(spark, "reset_lead_tracking"))


def resolve_contacts_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _outcomes(Tables(spark, root))


def fill_reference_ids_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_link.fill_reference_ids_from_snapshot(
        _tracked(t), t.crm_contacts, new_run_dir(spark, "fill_reference_ids_from_snapshot"))


def fill_reference_ids_from_lookup_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_link.fill_reference_ids_from_lookup_log(
        _tracked(t), t.lookup_responses, new_run_dir(spark, "fill_reference_ids_from_lookup_log"))


def reset_failed_lookups(spark: SparkSession, root: str) -> DataFrame:
    return resolve_link.reset_failed_lookups(_filled_from_log(Tables(spark, root)),
                                             new_run_dir(spark, "reset_failed_lookups"))


def export_leads_by_status(spark: SparkSession, root: str) -> DataFrame:
    return resolve_link.export_leads_by_status(_filled_from_log(Tables(spark, root)), SUCCESS,
                                               new_run_dir(spark, "export_leads_by_status"))


def stage_resolved_leads(spark: SparkSession, root: str) -> DataFrame:
    success = _filled_from_log(Tables(spark, root)).where(F.col("status") == F.lit(SUCCESS))
    return resolve_link.stage_resolved_leads(success, new_run_dir(spark, "stage_resolved_leads"))


def update_lead_reference_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = new_run_dir(spark, "update_lead_reference_ids")
    success = _filled_from_log(t).where(F.col("status") == F.lit(SUCCESS))
    staged = resolve_link.stage_resolved_leads(success, out)
    return resolve_link.update_lead_reference_ids(t.lead_records, staged, out)


def database_link_update(spark: SparkSession, root: str) -> DataFrame:
    """Stage the resolved contact ids and update the lead table from them, wholly or not at all."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "database_link_update")
    staged = resolve_link.stage_resolved_leads(_filled_from_log(t).where(F.col("status") == F.lit(SUCCESS)), out)
    return link_repair.update_links(_logged(t, "lead_records", out), staged, "resolved leads")


def relink_stale_leads(spark: SparkSession, root: str) -> DataFrame:
    """Find new contacts for the leads whose contact has left the CRM."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "relink_stale_leads")
    return link_repair.relink_stale_leads(_logged(t, "lead_records", out), t.assessments, t.client_accounts, t.crm_contacts, out)


def resolve_quarantined_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Find the contact of each duplicate e-mail under all its owners."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "resolve_quarantined_duplicates")
    return link_repair.resolve_duplicates(save_progress(_labelled(t), f"{out}/extract"), t.crm_contacts, out)


def lead_reconciliation_status(spark: SparkSession, root: str) -> DataFrame:
    """How far every lead has come."""
    return lead_status.lead_reconciliation_status(Tables(spark, root), new_run_dir(spark, "lead_reconciliation_status"))


def resolve_and_link_leads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_link.resolve_and_link(_clean(t), t.crm_contacts, t.lead_records,
                                         new_run_dir(spark, "resolve_and_link_leads"))


def stage_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the resolved tracked table as a headed CSV and read it back with its schema."""
    out = new_run_dir(spark, "stage_file_round_trip")
    saved = save_progress(_filled_from_snapshot(Tables(spark, root)), f"{out}/resolved")
    csv_sink(saved, f"{out}/tracked_csv")
    return csv_scan(spark, f"{out}/tracked_csv", schema=TRACKED)


# Runs against the CRM.  The contact snapshot answers in its place; a live run passes another service.

def remote_contact_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Look up the contact of every clean lead, one request per distinct e-mail and owner."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "remote_contact_lookup")
    # The run reads the tracked table twice: for its keys and for the outcomes.
    tracked = resolve_link.add_tracking_columns(_clean(t), f"{out}/tracking")
    return look_up_open_rows(tracked, snapshot_lookup(t.crm_contacts), f"{out}/lookup").select(*TRACKED_COLUMNS)


def retry_failed_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Reset the lookups that failed in transport, then ask again for every row still open."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "retry_failed_lookups")
    tracked = resolve_link.reset_failed_lookups(_filled_from_log(t), out)
    return look_up_open_rows(tracked, snapshot_lookup(t.crm_contacts), out)


def remote_nurture_push(spark: SparkSession, root: str) -> DataFrame:
    """Push the flag for the next batch of pending queue rows."""
    t = Tables(spark, root)
    return push_pending_rows(t.lead_queue.select(*QUEUE_COLUMNS), snapshot_push(t.crm_contacts),
                             new_run_dir(spark, "remote_nurture_push"), PUSH_BATCH, batches=1).select(*QUEUE_COLUMNS)


def drain_push_queue(spark: SparkSession, root: str) -> DataFrame:
    """Push the flag for every pending queue row, batch after batch."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "drain_push_queue")
    queue = queue_push.apply_push_responses(t.lead_queue, t.update_responses, f"{out}/before")
    return push_pending_rows(queue, snapshot_push(t.crm_contacts), out, PUSH_BATCH)


def queue_and_push_leads(spark: SparkSession, root: str) -> DataFrame:
    """Queue every linked lead as a new load, then push the next batch."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "queue_and_push_leads")
    return queue_push.queue_and_push(t.lead_records, _logged(t, "lead_queue", out), snapshot_push(t.crm_contacts), out, PUSH_BATCH)


def run_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The whole scheduled run; returns the queue after its push."""
    t = Tables(spark, root)
    return run.run_reconciliation(t, new_run_dir(spark, "run_reconciliation"), snapshot_lookup(t.crm_contacts),
                                  snapshot_push(t.crm_contacts), PUSH_BATCH)["queue"]


# Queue.

def export_linked_leads_to_queue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    loads = _logged(t, "lead_queue", new_run_dir(spark, "export_linked_leads_to_queue"))
    return queue_push.export_linked_leads_to_queue(t.lead_records, loads, "linked leads")


def push_retry_plan(spark: SparkSession, root: str) -> DataFrame:
    """Queue the pushes that failed in transport again, as a new load."""
    t = Tables(spark, root)
    queue = queue_ops.apply_push_log(t.lead_queue.select(*QUEUE_COLUMNS), t.update_responses)
    loads = _logged(t, "lead_queue", new_run_dir(spark, "push_retry_plan"))
    return queue_push.push_retry_plan(loads, queue, t.push_attempts, "failed pushes")


def prune_push_queue(spark: SparkSession, root: str) -> DataFrame:
    """Clean the push queue before a run: a verdict for every pending row."""
    t = Tables(spark, root)
    queue = queue_ops.apply_push_log(t.lead_queue.select(*QUEUE_COLUMNS), t.update_responses)
    return queue_push.prune_push_queue(queue, t.lead_records, t.crm_contacts, new_run_dir(spark, "prune_push_queue"))


def reconcile_contacts_to_leads(spark: SparkSession, root: str) -> DataFrame:
    """For every CRM contact, whether a lead is linked to it, fits it or is missing."""
    t = Tables(spark, root)
    return lead_status.contact_lead_states(t.crm_contacts, t.lead_records, t.assessments, t.client_accounts,
                                           new_run_dir(spark, "reconcile_contacts_to_leads"))


def next_push_batch(spark: SparkSession, root: str) -> DataFrame:
    return queue_push.next_push_batch(Tables(spark, root).lead_queue, PUSH_BATCH)


def next_contiguous_push_batch(spark: SparkSession, root: str) -> DataFrame:
    return queue_push.next_push_batch(Tables(spark, root).lead_queue, PUSH_BATCH, contiguous=True)


def push_batch_plan(spark: SparkSession, root: str) -> DataFrame:
    return queue_ops.push_batch_plan(Tables(spark, root).lead_queue, PUSH_BATCH)


def apply_push_responses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return queue_push.apply_push_responses(t.lead_queue, t.update_responses,
                                           new_run_dir(spark, "apply_push_responses"))


def resume_push_after_stop(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return queue_push.resume_push_after_stop(t.lead_queue, t.update_responses, PUSH_BATCH,
                                             new_run_dir(spark, "resume_push_after_stop"))


def failed_push_rows(spark: SparkSession, root: str) -> DataFrame:
    return queue_ops.failed_push_rows(Tables(spark, root).lead_queue)


def build_update_requests(spark: SparkSession, root: str, field: str = "leadNurtureFlag",
                          value: str = "Yes") -> DataFrame:
    from leadmend.functions.payloads import update_xml
    batch = queue_ops.next_batch(Tables(spark, root).lead_queue, PUSH_BATCH)
    return batch.select("load_id", "lead_id", "reference_id",
                        update_xml(F.col("reference_id"), field, value).alias("xml_string"))


def build_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    from leadmend.functions.payloads import lookup_filter_xml
    from leadmend.operators.tracking import is_unresolved
    keys = (_tracked(Tables(spark, root)).where(is_unresolved() & F.col("lead_email").isNotNull())
            .select("lead_email", "fc_contact_owner_id").distinct())
    return keys.withColumn("filter_xml", lookup_filter_xml(F.col("lead_email"), F.col("fc_contact_owner_id")))


# Reports.

def validate_lead_email_list(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "validate_lead_email_list")
    checked = save_progress(reports.validate_lead_email_list(Tables(spark, root).lead_email_list), f"{out}/checked")
    checked.where(F.col("verdict") != F.lit("ok")).write.partitionBy("verdict").parquet(f"{out}/quarantine")
    return checked


def requested_emails_not_found(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.requested_emails_not_found(t.lead_email_list, t.lead_records)


def leads_without_assessment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.leads_without_assessment(t.lead_email_list, t.lead_records, t.assessments, t.client_accounts)


def orphan_assessments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.orphan_assessments(t.assessments, t.lead_records, t.client_accounts)


def assessment_fanout_leads(spark: SparkSession, root: str) -> DataFrame:
    return reports.assessment_fanout_leads(Tables(spark, root).assessments)


def case_variant_emails(spark: SparkSession, root: str) -> DataFrame:
    return reports.case_variant_emails(Tables(spark, root).lead_records)


def daily_lead_intake(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_lead_intake(Tables(spark, root).lead_records)


def client_owner_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.client_owner_gaps(t.client_accounts, extract_clean.extract(t))


def latest_contact_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_contact_snapshot(Tables(spark, root).crm_contacts)


def ambiguous_contacts(spark: SparkSession, root: str) -> DataFrame:
    return reports.ambiguous_contacts(Tables(spark, root).crm_contacts)


def contact_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.contact_owner_mismatch(_outcomes(t), t.crm_contacts)


def stale_lead_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.stale_lead_links(t.lead_records, t.crm_contacts)


def lead_link_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.lead_link_audit(t.lead_records, t.crm_contacts)


def nurture_flag_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.nurture_flag_backlog(t.lead_records, t.crm_contacts)


def reference_id_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.reference_id_drift(_filled_from_snapshot(t), t.lead_records)


def owner_resolution_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.owner_resolution_rates(_outcomes(Tables(spark, root)))


def duplicate_email_groups(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_email_groups(_labelled(Tables(spark, root)))


def client_reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.client_reconciliation_summary(_labelled(t), _outcomes(t))


def lookup_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.lookup_status_summary(_filled_from_log(Tables(spark, root)))


def lookup_resume_point(spark: SparkSession, root: str) -> DataFrame:
    return reports.lookup_resume_point(_filled_from_log(Tables(spark, root)))


def pending_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Resume from saved progress: apply the log, save, then list keys still to send."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "pending_lookup_requests")
    progress = resolve_link.fill_reference_ids_from_lookup_log(_tracked(t), t.lookup_responses, out)
    return reports.pending_lookup_requests(progress, t.lookup_responses)


def reconciliation_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.reconciliation_funnel(t.lead_email_list, t.lead_records, _labelled(t),
                                         _filled_from_snapshot(t), _linked_leads(t))


def classify_lookup_responses(spark: SparkSession, root: str) -> DataFrame:
    return reports.classify_lookup_responses(Tables(spark, root).lookup_responses)


def classify_push_responses(spark: SparkSession, root: str) -> DataFrame:
    return reports.classify_push_responses(Tables(spark, root).update_responses)


def lookup_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.lookup_error_breakdown(Tables(spark, root).lookup_responses)


def latest_lookup_response(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_lookup_response(Tables(spark, root).lookup_responses)


def push_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.push_outcome_summary(Tables(spark, root).lead_queue)


def queue_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.queue_repeat_report(Tables(spark, root).lead_queue)


def stale_queue_entries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.stale_queue_entries(t.lead_queue, t.lead_records)


def approx_distinct_emails_per_client(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.approx_distinct_emails_per_client(t.assessments, t.lead_records)


def approx_heavy_clients(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_heavy_clients(Tables(spark, root).assessments)


def approx_response_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_response_delay_quantiles(Tables(spark, root).lookup_responses)


# Streams: each run processes everything in the table folder, then stops.

def stream_lookup_responses_to_status(spark: SparkSession, root: str) -> DataFrame:
    from leadmend.streaming import jobs as streams
    return streams.stream_lookup_responses_to_status(
        spark, root, new_run_dir(spark, "stream_lookup_responses_to_status"))


def stream_push_responses_to_queue(spark: SparkSession, root: str) -> DataFrame:
    from leadmend.streaming import jobs as streams
    return streams.stream_push_responses_to_queue(
        spark, root, Tables(spark, root).lead_queue, new_run_dir(spark, "stream_push_responses_to_queue"))


def stream_new_leads_extract(spark: SparkSession, root: str) -> DataFrame:
    from leadmend.streaming import jobs as streams
    t = Tables(spark, root)
    return streams.stream_new_leads_extract(spark, root, t.lead_email_list, t.assessments, t.client_accounts,
                                            new_run_dir(spark, "stream_new_leads_extract"))


def hourly_lookup_outcomes_stream(spark: SparkSession, root: str) -> DataFrame:
    from leadmend.streaming import jobs as streams
    return streams.hourly_lookup_outcomes_stream(spark, root, new_run_dir(spark, "hourly_lookup_outcomes_stream"))


# Identity across leads.

def email_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    from leadmend.operators.identity import email_identity_clusters as clusters
    new_run_dir(spark, "email_identity_clusters")
    return clusters(Tables(spark, root).lead_records)


def near_duplicate_lead_emails(spark: SparkSession, root: str) -> DataFrame:
    from leadmend.operators.identity import near_duplicate_emails
    return near_duplicate_emails(Tables(spark, root).lead_records)


def contact_match_model(spark: SparkSession, root: str) -> DataFrame:
    """Scored lead-contact candidate pairs whose raw e-mails differ (model trained on linked leads)."""
    from leadmend.operators.matching import contact_match_model as match
    from leadmend.operators.matching import lead_owners
    t = Tables(spark, root)
    candidates = reports.latest_contact_snapshot(t.crm_contacts)
    scored, _ = match(t.lead_records, candidates, lead_owners(t.assessments, t.client_accounts))
    out = new_run_dir(spark, "contact_match_model")
    return save_progress(scored, f"{out}/scored_pairs")


def owner_aware_contact_match(spark: SparkSession, root: str) -> DataFrame:
    """How likely each contact with a lead's e-mail is the lead's own, learned from links and the clients' owners."""
    from leadmend.operators.matching import lead_owners, owner_aware_matches
    checkpoint_root(spark)
    t = Tables(spark, root)
    contacts = reports.latest_contact_snapshot(t.crm_contacts)
    return owner_aware_matches(t.lead_records, contacts, lead_owners(t.assessments, t.client_accounts))
