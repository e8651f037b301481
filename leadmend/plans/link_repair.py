"""Changes to the lead table's contact links: the bulk update, dead links, and quarantined duplicates.

The lead table is a :class:`TableLog` of versions.  An update writes the whole next
version and then switches to it, so readers see all of its changes or none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmend.functions.payloads import NO_DATA, SUCCESS
from leadmend.operators.resolve import contact_matches, outcome_columns
from leadmend.schemas import DUPLICATE, LEAD_COLUMNS
from leadmend.sources.table_log import TableLog


def update_links(leads: TableLog, staged: DataFrame, run: str) -> DataFrame:
    """Publish a version of ``leads`` in which staged (lead_id, lead_email, reference_id) rows have set the links.

    A lead is matched by its id and exact e-mail; nothing is inserted.  ``staged``
    holds one row per key.  Returns the matched leads with the link before and
    after.  Running again under the same ``run`` publishes nothing new.
    """
    lead = leads.latest().select(*LEAD_COLUMNS)
    new = staged.select("lead_id", F.col("lead_email").alias("email"), F.col("reference_id").alias("_new"), F.lit(True).alias("_staged"))
    matched = F.coalesce("_staged", F.lit(False))
    version = lead.join(new, ["lead_id", "email"], "left").select(
        *[F.when(matched, F.col("_new")).otherwise(F.col(c)).alias(c) if c == "reference_id" else c for c in LEAD_COLUMNS],
        matched.alias("link_staged"), F.col("reference_id").alias("previous_reference_id"))
    return leads.add(run, version).where("link_staged").select(
        "lead_id", "email", F.col("previous_reference_id").alias("old_reference_id"), F.col("reference_id").alias("new_reference_id"),
        (~F.col("previous_reference_id").eqNullSafe(F.col("reference_id"))).alias("changed"))


class ContactIndex:
    """The contacts of every (e-mail, owner), stored in buckets so that lookups by both never shuffle them again.

    The table's name lasts as long as the ``with`` block; its files stay in ``folder``.
    """

    def __init__(self, contacts: DataFrame, folder: str, buckets: int | None = None):
        self.spark, self.name = contacts.sparkSession, f"contact_index_{uuid.uuid4().hex}"
        count = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        contact_matches(contacts).repartition(count, "email", "owner_id").write.bucketBy(count, "email", "owner_id") \
            .sortBy("email", "owner_id").option("path", folder).saveAsTable(self.name)

    def __enter__(self) -> ContactIndex:
        return self

    def __exit__(self, *error) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")

    def find(self, owners: DataFrame, key: str) -> DataFrame:
        """The contact of each ``key`` under any owner in ``owners`` (key, email, owner_id): (key, reference_id, status).

        Only keys with a contact are returned: with its id and 'Success', or with
        'Multiple results'.
        """
        pairs = owners.select(F.col(key).alias("_key"), "email", "owner_id").distinct()
        found = pairs.join(self.spark.table(self.name), ["email", "owner_id"]).groupBy("_key").agg(
            F.min("_min_id").alias("_min_id"), F.max("_max_id").alias("_max_id"))
        reference_id, status = outcome_columns()
        return found.select(F.col("_key").alias(key), reference_id.alias("reference_id"), status.alias("status"))


def _with_outcome(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    return rows.join(found, key, "left").withColumn("status", F.coalesce("status", F.lit(NO_DATA)))


def relink_stale_leads(leads: TableLog, assessments: DataFrame, clients: DataFrame, contacts: DataFrame, out_dir: str) -> DataFrame:
    """Look up again every lead whose contact has left the CRM, by e-mail and the owners of its clients.

    Returns each such lead with its outcome, and publishes a version of ``leads``
    with the links that were found.
    """
    linked = leads.latest().where(F.col("reference_id") != 0).select("lead_id", "email", F.col("reference_id").alias("old_reference_id"))
    known = contacts.select(F.col("reference_id").alias("old_reference_id"))
    stale = linked.join(known, "old_reference_id", "left_anti")
    owned = clients.where(F.col("fc_contact_owner_id") != 0).select("client_id", F.col("fc_contact_owner_id").alias("owner_id"))
    owners = stale.join(assessments.select("lead_id", "client_id"), "lead_id").join(owned, "client_id")
    with ContactIndex(contacts, f"{out_dir}/contact_index") as index:
        outcome = TableLog(leads.spark, f"{out_dir}/relinked").add("relinked", _with_outcome(stale, index.find(owners, "lead_id"), "lead_id"))
    staged = outcome.where(F.col("status") == SUCCESS).select("lead_id", F.col("email").alias("lead_email"), "reference_id")
    update_links(leads, staged, "relink")
    return outcome.select("lead_id", "old_reference_id", "reference_id", "status")


def resolve_duplicates(labelled: DataFrame, contacts: DataFrame, out_dir: str) -> DataFrame:
    """Look up each quarantined duplicate e-mail under all owners of its rows; its leads share the outcome.

    The leads that stay without a contact are written back to ``<out_dir>/quarantine``.
    """
    rows = labelled.where(F.col("split") == DUPLICATE)
    owners = rows.where(F.col("fc_contact_owner_id") != 0).select(
        "lead_email", F.col("lead_email").alias("email"), F.col("fc_contact_owner_id").alias("owner_id"))
    with ContactIndex(contacts, f"{out_dir}/contact_index") as index:
        outcome = TableLog(rows.sparkSession, f"{out_dir}/resolved").add(
            "resolved", _with_outcome(rows.select("lead_id", "lead_email").distinct(), index.find(owners, "lead_email"), "lead_email"))
    outcome.where(F.col("status") != SUCCESS).write.parquet(f"{out_dir}/quarantine")
    return outcome.select("lead_id", "lead_email", "reference_id", "status")
