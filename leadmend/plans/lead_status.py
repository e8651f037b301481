"""How far every lead has come, from the requested list to the nurture flag, and which lead each CRM contact has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmend.functions.text import strip
from leadmend.operators.extract import email_semi_join
from leadmend.operators.matching import lead_owners
from leadmend.operators.queue import apply_push_log
from leadmend.operators.resolve import fill_from_lookup_log
from leadmend.operators.tracking import ensure_tracking_columns
from leadmend.plans.extract_clean import clean_rows, extract_and_clean
from leadmend.plans.reports import latest_contact_snapshot
from leadmend.schemas import QUEUE_COLUMNS
from leadmend.sources.files import save_progress
from leadmend.sources.tables import Tables


def lead_reconciliation_status(tables: Tables, out_dir: str) -> DataFrame:
    """One row per lead: requested, split, lookup status, loads, last push status and nurture flag.

    Every source states what it knows as rows (lead_id, fact).  All facts are put
    below each other and grouped by lead once, instead of one join per source, so a
    lead with very many rows is combined before the shuffle.
    """
    lead = tables.lead_records.select("lead_id", "email", "reference_id")
    labelled = save_progress(extract_and_clean(tables), f"{out_dir}/extract")
    tracked = fill_from_lookup_log(ensure_tracking_columns(clean_rows(labelled)), tables.lookup_responses)
    queue = apply_push_log(tables.lead_queue.select(*QUEUE_COLUMNS), tables.update_responses)
    flags = latest_contact_snapshot(tables.crm_contacts).select("reference_id", "lead_nurture")
    facts = [
        lead.select("lead_id", F.struct("reference_id").alias("stored")),
        email_semi_join(lead, tables.lead_email_list).select("lead_id", F.lit(True).alias("requested")),
        labelled.select("lead_id", "split"),
        tracked.select("lead_id", F.col("status").alias("lookup_status")),
        queue.select("lead_id", F.struct("load_id", "status").alias("push")),
        lead.join(flags, "reference_id").select("lead_id", "lead_nurture"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    return together.groupBy("lead_id").agg(
        F.max("stored").alias("stored"), F.max("requested").alias("requested"), F.max("split").alias("split"),
        F.max("lookup_status").alias("lookup_status"), F.collect_set("push.load_id").alias("loads"),
        F.max("push").alias("push"), F.max("lead_nurture").alias("lead_nurture"),
    ).where(F.col("stored").isNotNull()).select(
        "lead_id", "stored.reference_id", F.coalesce("requested", F.lit(False)).alias("requested"), "split", "lookup_status",
        F.size("loads").cast("bigint").alias("loads"), F.col("push.status").alias("push_status"), "lead_nurture")


def contact_lead_states(contacts: DataFrame, lead: DataFrame, assessments: DataFrame, clients: DataFrame, out_dir: str) -> DataFrame:
    """One row per contact: how many leads link to it, and whether one fits it by e-mail and owner.

    'linked': a lead stores the contact's id.  'same owner': a lead has its exact e-mail,
    and one of the lead's clients its owner.  'other owner': only the e-mail fits.  'no
    lead': nothing does; these contacts are also written to ``<out_dir>/without_lead``.
    Empty e-mails and owners fit nothing.
    """
    contact = latest_contact_snapshot(contacts).select("reference_id", "email", "owner_id")
    links = lead.where(F.col("reference_id") != 0).groupBy("reference_id").agg(F.count(F.lit(1)).alias("leads"))
    usable = lead.where(strip(F.col("email")) != "").select("lead_id", "email")
    emails = usable.select("email").distinct().withColumn("email_fits", F.lit(True))
    owned = usable.join(lead_owners(assessments, clients), "lead_id").select("email", "owner_id").distinct().withColumn("owner_fits", F.lit(True))
    states = save_progress(
        contact.join(links, "reference_id", "left").join(emails, "email", "left").join(owned, ["email", "owner_id"], "left").select(
            "reference_id", "email", "owner_id",
            F.when(F.col("leads") > 0, "linked").when(F.col("owner_fits"), "same owner").when(F.col("email_fits"), "other owner")
            .otherwise("no lead").alias("state"), F.coalesce("leads", F.lit(0)).alias("leads")), f"{out_dir}/contacts")
    states.where(F.col("state") == "no lead").write.parquet(f"{out_dir}/without_lead")
    return states
