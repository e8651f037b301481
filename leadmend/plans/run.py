"""The scheduled reconciliation run: every step of the job in order, with its stage files.

1. extract requested leads and quarantine duplicate and ownerless rows;
2. add tracking columns to the clean rows;
3. look up the contact id of every open row;
4. export the 'Success' rows, stage them and bulk-update the lead table;
5. push the nurture flag for the next batch of the queue and record the outcomes.

Every output goes to a new folder under ``out_dir``; nothing is overwritten.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmend.functions.payloads import SUCCESS
from leadmend.operators.remote import Service
from leadmend.plans import extract_clean, resolve_link
from leadmend.plans.crm_runs import look_up_open_rows, push_pending_rows
from leadmend.schemas import QUEUE_COLUMNS
from leadmend.sources.files import status_export
from leadmend.sources.tables import Tables

log = logging.getLogger(__name__)


def run_reconciliation(tables: Tables, out_dir: str, lookups: Service, pushes: Service,
                       batch_size: int = 10000) -> dict[str, DataFrame]:
    """Run all steps; returns the saved tables of each step by name."""
    labelled = extract_clean.extract_and_clean(tables, f"{out_dir}/extract")
    tracked = resolve_link.add_tracking_columns(extract_clean.clean_rows(labelled), f"{out_dir}/tracking")
    resolved = look_up_open_rows(tracked, lookups, f"{out_dir}/lookup").select(*tracked.columns)
    status_export(resolved, f"{out_dir}/export", SUCCESS)
    staged = resolve_link.stage_resolved_leads(resolved.where(F.col("status") == F.lit(SUCCESS)),
                                               f"{out_dir}/stage")
    leads = resolve_link.update_lead_reference_ids(tables.lead_records, staged, f"{out_dir}/update")
    queue = push_pending_rows(tables.lead_queue.select(*QUEUE_COLUMNS), pushes, f"{out_dir}/push", batch_size, batches=1)
    log.info("reconciliation run wrote %s", out_dir)
    return {"labelled": labelled, "tracked": tracked, "resolved": resolved, "staged": staged,
            "lead_records": leads, "queue": queue.select(*QUEUE_COLUMNS)}
