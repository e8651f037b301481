"""Extract-and-clean job: requested leads joined to clients, then quarantined.

Stage outputs under ``out_dir``:

* ``extract/``            labelled extract as Parquet (the one materialisation);
* ``extract_csv/``        the extract as a headed CSV stage file, ascending lead_id;
* ``splits_csv/split=<name>/``: one headed CSV per split (clean, duplicate,
  ownerless; or unique, duplicate; or kept, ownerless), each ascending by lead_id.

The labelled extract is computed once and saved; every output and count is then
read from the saved files, so the joins run a single time, and all splits are
written by one sort and one pass over the saved extract.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from leadmend.operators.audit import fill_counts, split_fill_counts
from leadmend.operators.extract import extract_requested_leads, order_by_lead_id
from leadmend.operators.quarantine import label_duplicates, label_extract, label_owner
from leadmend.schemas import CLEAN, DUPLICATE, EXTRACT_COLUMNS, KEPT, OWNERLESS, UNIQUE
from leadmend.sources.files import csv_sink, csv_sink_by, save_progress
from leadmend.sources.tables import Tables

log = logging.getLogger(__name__)


def report_fill_counts(labelled: DataFrame, splits: list[str], title: str) -> DataFrame:
    """Log the per-split, per-column non-NULL counts and return them as a table."""
    counts = split_fill_counts(labelled, splits, EXTRACT_COLUMNS)
    for row in counts.toLocalIterator():
        log.info("%s %s %s non-null: %d", title, row["split"], row["column_name"], row["non_null"])
    return counts


def extract(tables: Tables) -> DataFrame:
    return extract_requested_leads(tables.lead_email_list, tables.lead_records,
                                   tables.assessments, tables.client_accounts)


def write_extract(tables: Tables, out_dir: str) -> DataFrame:
    """Save the extract and write it as the headed stage file, ascending lead_id."""
    saved = save_progress(extract(tables), f"{out_dir}/extract")
    csv_sink(order_by_lead_id(saved), f"{out_dir}/extract_csv")
    return saved


def write_splits(labelled: DataFrame, out_dir: str, splits: list[str]) -> None:
    """One headed CSV folder per split under ``<out_dir>/splits_csv``, each ascending lead_id."""
    rows = labelled.where(F.col("split").isin(*splits)).select(*EXTRACT_COLUMNS, "split")
    csv_sink_by(order_by_lead_id(rows, first=["split"]), f"{out_dir}/splits_csv", "split")


def split_duplicate_emails(extract_rows: DataFrame, out_dir: str) -> DataFrame:
    """Label extract rows 'duplicate' or 'unique', write both stage files, report counts."""
    labelled = save_progress(label_duplicates(extract_rows), f"{out_dir}/dedup")
    write_splits(labelled, out_dir, [UNIQUE, DUPLICATE])
    report_fill_counts(labelled, [UNIQUE, DUPLICATE], "duplicate split")
    return labelled


def split_ownerless_leads(unique: DataFrame, out_dir: str) -> DataFrame:
    """Label unique rows 'kept' or 'ownerless', write both stage files, report counts."""
    labelled = save_progress(label_owner(unique.select(*EXTRACT_COLUMNS)), f"{out_dir}/owner")
    write_splits(labelled, out_dir, [KEPT, OWNERLESS])
    report_fill_counts(labelled, [KEPT, OWNERLESS], "owner split")
    return labelled


def extract_and_clean(tables: Tables, out_dir: str | None = None) -> DataFrame:
    """The labelled extract: split 'duplicate', else 'ownerless', else 'clean'.

    With ``out_dir`` the job reads the e-mail list, saves the labelled extract,
    counting the non-NULL values on the way, and writes one ascending-lead_id CSV
    per split; the returned table is the saved one.  Without it the lazy plan is returned.
    """
    labelled = label_extract(extract(tables))
    if out_dir is None:
        return labelled
    splits = [CLEAN, DUPLICATE, OWNERLESS]
    counts = Observation("fill counts")
    saved = save_progress(labelled.observe(counts, *fill_counts(splits, EXTRACT_COLUMNS)), f"{out_dir}/extract")
    for name, count in counts.get.items():
        log.info("cleaned extract, non-null %s: %d", name, count)
    write_splits(saved, out_dir, splits)
    return saved


def clean_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("split") == F.lit(CLEAN)).select(*EXTRACT_COLUMNS)
