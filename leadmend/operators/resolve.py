"""Identity resolution: find each lead's CRM contact id.

Two sources of truth are supported:

* a contact snapshot (``crm_contacts``), matched exactly on (e-mail, owner);
* the log of remote lookups (``lookup_responses``), where the latest logged reply
  of a key decides.

Outcomes are applied only to rows still eligible (id 0, no status), so every
outcome is final and a re-run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmend.functions.payloads import MULTIPLE, NO_DATA, SUCCESS, classify_lookup
from leadmend.operators.latest import latest_per_key
from leadmend.operators.tracking import is_unresolved

KEY = ["lead_email", "fc_contact_owner_id"]


def contact_matches(contacts: DataFrame) -> DataFrame:
    """Per (email, owner_id) of the snapshot: the smallest and largest contact id.

    Rows with a NULL e-mail or owner can match nothing and are dropped.  Equal
    min and max means exactly one distinct contact; repeated rows cannot change
    either, so no separate de-duplication (and no extra shuffle) is needed.
    """
    return (contacts.where(F.col("email").isNotNull() & F.col("owner_id").isNotNull())
            .groupBy("email", "owner_id")
            .agg(F.min("reference_id").alias("_min_id"), F.max("reference_id").alias("_max_id")))


def outcome_columns() -> tuple[Column, Column]:
    """(reference_id, status) of a row joined with its :func:`contact_matches`."""
    low, high = F.col("_min_id"), F.col("_max_id")
    status = F.when(low.isNull(), F.lit(NO_DATA)).when(low == high, F.lit(SUCCESS)).otherwise(F.lit(MULTIPLE))
    return F.when(low == high, low), status


def _join_matches(df: DataFrame, contacts: DataFrame, email: str, owner: str) -> DataFrame:
    matches = contact_matches(contacts)
    return df.join(matches, (df[email] == matches["email"]) & (df[owner] == matches["owner_id"]),
                   "left").drop(matches["email"]).drop(matches["owner_id"])


def resolve_by_snapshot(rows: DataFrame, contacts: DataFrame, email: str = "lead_email",
                        owner: str = "fc_contact_owner_id") -> DataFrame:
    """One row per distinct (e-mail, owner) of ``rows`` with its snapshot outcome.

    'No data found' (no contact), 'Success' with the id (one distinct contact) or
    'Multiple results' (several).  Matching is exact on both keys.
    """
    keys = rows.select(email, owner).distinct()
    joined = _join_matches(keys, contacts, email, owner)
    reference_id, status = outcome_columns()
    return joined.select(email, owner, reference_id.alias("reference_id"), status.alias("status"))


def fill_from_snapshot(tracked: DataFrame, contacts: DataFrame) -> DataFrame:
    """Resolve every eligible tracked row from the snapshot; other rows unchanged.

    Each tracked row is joined directly to the per-key contact summary, which
    gives the same result as resolving distinct keys first, with one join less.
    """
    joined = _join_matches(tracked, contacts, "lead_email", "fc_contact_owner_id")
    reference_id, status = outcome_columns()
    eligible = is_unresolved()
    return joined.select(*[
        F.when(eligible & (status == F.lit(SUCCESS)), reference_id).otherwise(F.col(c)).alias(c)
        if c == "reference_id" else
        F.when(eligible, status).otherwise(F.col(c)).alias(c)
        if c == "status" else F.col(c)
        for c in tracked.columns])


def classify_lookup_log(log: DataFrame) -> DataFrame:
    """The log with ``reference_id`` and ``status`` classified, one row per log row."""
    outcome = classify_lookup(F.col("http_status"), F.col("body"))
    return log.withColumn("_o", outcome).select(
        *[c for c in log.columns], F.col("_o.reference_id").alias("reference_id"),
        F.col("_o.status").alias("status"))


def latest_lookup_per_key(log: DataFrame) -> DataFrame:
    """Per (lead_email, owner_id): the latest reply (logged_at, then request_id) classified.

    Adds ``attempts``, the number of distinct request ids of the key.
    """
    latest = latest_per_key(log, ["lead_email", "owner_id"], ["logged_at", "request_id"],
                            ["http_status", "body"], count_distinct="request_id")
    outcome = classify_lookup(F.col("http_status"), F.col("body"))
    return latest.withColumn("_o", outcome).select(
        "lead_email", "owner_id", "request_id", F.col("_o.status").alias("status"),
        F.col("_o.reference_id").alias("reference_id"), "attempts", "logged_at")


def apply_lookup_results(tracked: DataFrame, results: DataFrame) -> DataFrame:
    """Apply one result per (lead_email, owner_id) to eligible tracked rows.

    ``results`` has ``lead_email, owner_id, status, reference_id``.  Eligible
    rows with a result take its status, and its id on 'Success' (the id stays 0
    otherwise); rows without a result and finished rows are unchanged.
    """
    res = results.select(F.col("lead_email").alias("_r_email"), F.col("owner_id").alias("_r_owner"),
                         F.col("status").alias("_r_status"), F.col("reference_id").alias("_r_id"),
                         F.lit(True).alias("_matched"))
    joined = tracked.join(res, (tracked["lead_email"] == res["_r_email"])
                          & (tracked["fc_contact_owner_id"] == res["_r_owner"]), "left")
    take = is_unresolved() & F.col("_matched").isNotNull()
    return joined.select(*[
        F.when(take & (F.col("_r_status") == F.lit(SUCCESS)), F.col("_r_id")).otherwise(F.col(c)).alias(c)
        if c == "reference_id" else
        F.when(take, F.col("_r_status")).otherwise(F.col(c)).alias(c)
        if c == "status" else F.col(c)
        for c in tracked.columns])


def fill_from_lookup_log(tracked: DataFrame, log: DataFrame) -> DataFrame:
    """Apply the latest logged lookup reply of each key to the eligible tracked rows."""
    return apply_lookup_results(tracked, latest_lookup_per_key(log))
