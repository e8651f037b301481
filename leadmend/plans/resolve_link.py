"""Resolve-and-link job: track clean leads, resolve contact ids, update the lead table.

Stage outputs under ``out_dir``: ``tracked/`` (tracking columns added),
``resolved/`` (progress after resolution), ``by_status/`` or ``<status>/``
(exports), ``staged/`` (the rows of the bulk update) and ``lead_records/`` (the
new version of the lead table).  Every path is new; no input is overwritten.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmend.functions.payloads import SUCCESS
from leadmend.operators.resolve import fill_from_lookup_log, fill_from_snapshot
from leadmend.operators.tracking import ensure_tracking_columns, filter_by_status, reset_failed, reset_tracking
from leadmend.operators.update import ConflictingStageError, stage_conflicts, stage_rows, update_from_join
from leadmend.schemas import LEAD_COLUMNS
from leadmend.sources.files import save_progress, status_export

log = logging.getLogger(__name__)


def add_tracking_columns(clean: DataFrame, out_dir: str | None = None) -> DataFrame:
    tracked = ensure_tracking_columns(clean)
    return tracked if out_dir is None else save_progress(tracked, f"{out_dir}/tracked")


def reset_lead_tracking(tracked: DataFrame, out_dir: str | None = None) -> DataFrame:
    reset = reset_tracking(tracked)
    return reset if out_dir is None else save_progress(reset, f"{out_dir}/reset")


def reset_failed_lookups(tracked: DataFrame, out_dir: str | None = None) -> DataFrame:
    reset = reset_failed(tracked)
    return reset if out_dir is None else save_progress(reset, f"{out_dir}/reset_failed")


def fill_reference_ids_from_snapshot(tracked: DataFrame, contacts: DataFrame,
                                     out_dir: str | None = None) -> DataFrame:
    """Resolve eligible rows from the snapshot; save progress and export every status."""
    filled = fill_from_snapshot(tracked, contacts)
    if out_dir is None:
        return filled
    saved = save_progress(filled, f"{out_dir}/resolved")
    status_export(saved, f"{out_dir}/by_status")
    return saved


def fill_reference_ids_from_lookup_log(tracked: DataFrame, lookup_log: DataFrame,
                                       out_dir: str | None = None) -> DataFrame:
    """Apply the latest logged reply of each key; the log stays the record of calls made."""
    filled = fill_from_lookup_log(tracked, lookup_log)
    return filled if out_dir is None else save_progress(filled, f"{out_dir}/resolved")


def export_leads_by_status(tracked: DataFrame, status: str = SUCCESS,
                           out_dir: str | None = None) -> DataFrame:
    """Rows whose status equals ``status`` exactly, written to ``<out_dir>/<status>``."""
    if out_dir is None:
        return filter_by_status(tracked, status)
    path = status_export(tracked, out_dir, status)
    return tracked.sparkSession.read.parquet(path)


def stage_resolved_leads(resolved: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Distinct (lead_id, lead_email, reference_id); fail on conflicting ids for one key.

    The candidate rows are checkpointed once, checked, and only then written as
    the staging table, so a conflict stages nothing.
    """
    staged = stage_rows(resolved)
    if out_dir is None:
        return staged
    candidate = staged.checkpoint(eager=True)
    conflicts = stage_conflicts(candidate).limit(5).collect()
    if conflicts:
        raise ConflictingStageError(
            f"conflicting reference ids staged for {[(r['lead_id'], r['lead_email']) for r in conflicts]}")
    return save_progress(candidate, f"{out_dir}/staged")


def update_lead_reference_ids(lead: DataFrame, staged: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The lead table with reference_id taken from staged rows matching lead_id and e-mail."""
    updated = update_from_join(lead.select(*LEAD_COLUMNS), staged)
    return updated if out_dir is None else save_progress(updated, f"{out_dir}/lead_records")


def resolve_and_link(clean: DataFrame, contacts: DataFrame, lead: DataFrame, out_dir: str) -> DataFrame:
    """Track, resolve from the snapshot, export Success, stage and apply the joined update."""
    tracked = add_tracking_columns(clean, out_dir)
    resolved = fill_reference_ids_from_snapshot(tracked, contacts, out_dir)
    success = resolved.where(F.col("status") == F.lit(SUCCESS))
    status_path = status_export(resolved, out_dir, SUCCESS)
    log.info("exported %s rows to %s", SUCCESS, status_path)
    staged = stage_resolved_leads(success, out_dir)
    return update_lead_reference_ids(lead, staged, out_dir)
