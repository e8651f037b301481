"""Reports over the reconciliation tables: data quality, link health and progress.

All are aggregates with map-side combining; the few that need a table-wide
number (a total, a funnel) use scalar subqueries, which Spark evaluates as a
separate one-value job instead of joining every row to a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmend.functions.payloads import MULTIPLE, NO_DATA, SUCCESS, classify_lookup
from leadmend.operators.extract import not_blank, requested_keys
from leadmend.operators.identity import normalised_email
from leadmend.operators.latest import latest_per_key
from leadmend.schemas import CLEAN, DUPLICATE, OWNERLESS


def _marker(df: DataFrame, column: str, alias: str, name: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` renamed ``alias`` plus a TRUE ``name`` flag."""
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct() \
        .withColumn(name, F.lit(True))


# Data quality of the inputs.

def validate_lead_email_list(email_list: DataFrame) -> DataFrame:
    """Label list rows 'missing' (NULL or blank), 'repeat' (seen on an earlier line) or 'ok'."""
    first = email_list.where(F.col("lead_email").isNotNull()) \
        .groupBy("lead_email").agg(F.min("list_row").alias("_first_row"))
    joined = email_list.join(first, "lead_email", "left")
    verdict = (F.when(~not_blank(F.col("lead_email")), F.lit("missing"))
               .when(F.col("list_row") > F.col("_first_row"), F.lit("repeat"))
               .otherwise(F.lit("ok")))
    return joined.select("list_row", "lead_email", verdict.alias("verdict"))


def requested_emails_not_found(email_list: DataFrame, lead: DataFrame) -> DataFrame:
    counts = email_list.where(F.col("lead_email").isNotNull()) \
        .groupBy("lead_email").agg(F.count(F.lit(1)).alias("list_rows"))
    lead_emails = lead.select(F.col("email").alias("lead_email")).where(F.col("lead_email").isNotNull())
    return counts.join(lead_emails, "lead_email", "left_anti")


def leads_without_assessment(email_list: DataFrame, lead: DataFrame, assessment: DataFrame,
                             client: DataFrame) -> DataFrame:
    """Requested leads dropped by the inner joins, with the reason."""
    keys = requested_keys(email_list)
    requested = lead.select("lead_id", "email").join(keys, F.col("email") == keys["_key"], "left_semi")
    clients = _marker(client, "client_id", "client_id", "_client_exists")
    per_lead = (assessment.select("lead_id", "client_id").join(clients, "client_id", "left")
                .groupBy("lead_id")
                .agg(F.max(F.coalesce(F.col("_client_exists"), F.lit(False))).alias("_has_client")))
    joined = requested.join(per_lead, "lead_id", "left")
    reason = F.when(F.col("_has_client").isNull(), F.lit("no assessment")).otherwise(F.lit("no client"))
    return joined.where(~F.coalesce(F.col("_has_client"), F.lit(False))) \
        .select("lead_id", "email", reason.alias("reason"))


def orphan_assessments(assessment: DataFrame, lead: DataFrame, client: DataFrame) -> DataFrame:
    leads = _marker(lead, "lead_id", "lead_id", "_lead_exists")
    clients = _marker(client, "client_id", "client_id", "_client_exists")
    joined = (assessment.select("assessment_id", "lead_id", "client_id")
              .join(leads, "lead_id", "left").join(clients, "client_id", "left"))
    missing_lead = F.col("_lead_exists").isNull()
    missing_client = F.col("_client_exists").isNull()
    return joined.where(missing_lead | missing_client).select(
        "assessment_id", "lead_id", "client_id", missing_lead.alias("missing_lead"),
        missing_client.alias("missing_client"))


def assessment_fanout_leads(assessment: DataFrame) -> DataFrame:
    return (assessment.groupBy("lead_id")
            .agg(F.count(F.lit(1)).alias("assessment_rows"), F.count_distinct("client_id").alias("clients"))
            .where(F.col("assessment_rows") >= 2))


def case_variant_emails(lead: DataFrame) -> DataFrame:
    """E-mails equal without outer white space and in lower case, spelled in 2+ ways."""
    keyed = lead.where(F.col("email").isNotNull()).select(
        normalised_email(F.col("email")).alias("email_key"), "email")
    return (keyed.where(F.col("email_key") != F.lit(""))
            .groupBy("email_key")
            .agg(F.count_distinct("email").alias("variants"), F.count(F.lit(1)).alias("leads"))
            .where(F.col("variants") >= 2))


def utc_date(column: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86_400).cast("int"))


def daily_lead_intake(lead: DataFrame) -> DataFrame:
    return (lead.groupBy(utc_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count(F.when(not_blank(F.col("email")), F.lit(1))).alias("with_email"),
                 F.count(F.col("reference_id")).alias("linked")))


def client_owner_gaps(client: DataFrame, extract_rows: DataFrame) -> DataFrame:
    gaps = client.where(F.col("fc_contact_owner_id").isNull() | (F.col("fc_contact_owner_id") == 0)) \
        .select("client_id", "name", "fc_contact_owner_id")
    per_client = extract_rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("extract_rows"))
    return gaps.join(per_client, "client_id", "left").select(
        "client_id", "name", "fc_contact_owner_id",
        F.coalesce(F.col("extract_rows"), F.lit(0)).cast("bigint").alias("extract_rows"))


# CRM snapshot and link health.

def latest_contact_snapshot(contacts: DataFrame) -> DataFrame:
    """One row per contact id: greatest modified_at, ties by the remaining columns."""
    return latest_per_key(contacts, ["reference_id"],
                          ["modified_at", "email", "owner_id", "first_name", "last_name", "lead_nurture"],
                          []).select("reference_id", "email", "owner_id", "first_name", "last_name",
                                     "lead_nurture", "modified_at")


def ambiguous_contacts(contacts: DataFrame) -> DataFrame:
    return (contacts.where(F.col("owner_id").isNotNull())
            .groupBy("email", "owner_id")
            .agg(F.count_distinct("reference_id").alias("contacts"))
            .where(F.col("contacts") >= 2))


def contact_owner_mismatch(outcomes: DataFrame, contacts: DataFrame) -> DataFrame:
    """'No data found' keys whose e-mail the CRM holds under other owners."""
    missing = outcomes.where(F.col("status") == F.lit(NO_DATA)).select("lead_email", "fc_contact_owner_id")
    pairs = contacts.where(F.col("email").isNotNull() & F.col("owner_id").isNotNull()) \
        .select(F.col("email").alias("lead_email"), "owner_id").distinct()
    joined = missing.join(pairs, "lead_email").where(F.col("owner_id") != F.col("fc_contact_owner_id"))
    return joined.groupBy("lead_email", "fc_contact_owner_id") \
        .agg(F.count_distinct("owner_id").alias("other_owners"))


def _linked(lead: DataFrame) -> DataFrame:
    return lead.where(F.col("reference_id").isNotNull() & (F.col("reference_id") != 0))


def stale_lead_links(lead: DataFrame, contacts: DataFrame) -> DataFrame:
    known = contacts.select("reference_id").distinct()
    return _linked(lead).select("lead_id", "email", "reference_id").join(known, "reference_id", "left_anti") \
        .select("lead_id", "email", "reference_id")


def lead_link_audit(lead: DataFrame, contacts: DataFrame) -> DataFrame:
    known = _marker(contacts, "reference_id", "reference_id", "_known")
    joined = lead.select("reference_id").join(known, "reference_id", "left")
    state = (F.when(F.col("reference_id").isNull(), F.lit("unlinked"))
             .when(F.col("reference_id") == 0, F.lit("sentinel"))
             .when(F.col("_known").isNotNull(), F.lit("known"))
             .otherwise(F.lit("stale")))
    return joined.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("leads"))


def nurture_flag_backlog(lead: DataFrame, contacts: DataFrame) -> DataFrame:
    current = latest_contact_snapshot(contacts).select("reference_id", "lead_nurture")
    return (_linked(lead).select("lead_id", "reference_id").join(current, "reference_id")
            .where(~F.col("lead_nurture").eqNullSafe(F.lit("Yes")))
            .select("lead_id", "reference_id", "lead_nurture"))


def reference_id_drift(resolved: DataFrame, lead: DataFrame) -> DataFrame:
    success = resolved.where(F.col("status") == F.lit(SUCCESS)) \
        .select("lead_id", F.col("reference_id").alias("resolved_reference_id"))
    stored = _linked(lead).select("lead_id", F.col("reference_id").alias("stored_reference_id"))
    return (success.join(stored, "lead_id")
            .where(F.col("stored_reference_id") != F.col("resolved_reference_id"))
            .select("lead_id", "stored_reference_id", "resolved_reference_id").distinct())


def owner_resolution_rates(outcomes: DataFrame) -> DataFrame:
    return (outcomes.groupBy("fc_contact_owner_id")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.count(F.when(F.col("status") == SUCCESS, 1)).alias("success"),
                 F.count(F.when(F.col("status") == NO_DATA, 1)).alias("no_data"),
                 F.count(F.when(F.col("status") == MULTIPLE, 1)).alias("multiple"))
            .withColumn("success_share", F.col("success") / F.col("keys")))


# Cleaning and resolution progress.

def duplicate_email_groups(labelled: DataFrame) -> DataFrame:
    return (labelled.where(F.col("split") == F.lit(DUPLICATE))
            .groupBy("lead_email")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("lead_id").alias("leads"),
                 F.count_distinct("client_id").alias("clients"),
                 F.count(F.when(F.col("fc_contact_owner_id") == 0, 1)).alias("ownerless_rows")))


def client_reconciliation_summary(labelled: DataFrame, outcomes: DataFrame) -> DataFrame:
    resolved = outcomes.where(F.col("status") == F.lit(SUCCESS)) \
        .select("lead_email", "fc_contact_owner_id", F.lit(True).alias("_resolved"))
    joined = labelled.join(resolved, ["lead_email", "fc_contact_owner_id"], "left")
    is_clean = F.col("split") == F.lit(CLEAN)
    return joined.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("extract_rows"),
        F.count(F.when(is_clean, 1)).alias("clean_rows"),
        F.count(F.when(F.col("split") == DUPLICATE, 1)).alias("duplicate_rows"),
        F.count(F.when(F.col("split") == OWNERLESS, 1)).alias("ownerless_rows"),
        F.count(F.when(is_clean & F.col("_resolved").isNotNull(), 1)).alias("resolved_rows"))


def lookup_status_summary(tracked: DataFrame) -> DataFrame:
    return tracked.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("reference_id") != 0, 1)).alias("linked"))


def lookup_resume_point(tracked: DataFrame) -> DataFrame:
    from leadmend.operators.tracking import is_unresolved
    eligible = is_unresolved()
    return tracked.agg(F.min(F.when(eligible, F.col("lead_id"))).alias("start_lead_id"),
                       F.count(F.when(eligible, 1)).alias("eligible_rows"))


def pending_lookup_requests(tracked: DataFrame, lookup_log: DataFrame) -> DataFrame:
    """Eligible keys with no logged reply: exactly what a restarted run sends."""
    from leadmend.operators.tracking import is_unresolved
    keys = tracked.where(is_unresolved() & F.col("lead_email").isNotNull()) \
        .select("lead_email", "fc_contact_owner_id").distinct()
    logged = lookup_log.select(F.col("lead_email").alias("_l_email"), F.col("owner_id").alias("_l_owner"))
    return keys.join(logged, (keys["lead_email"] == logged["_l_email"])
                     & (keys["fc_contact_owner_id"] == logged["_l_owner"]), "left_anti")


def reconciliation_funnel(email_list: DataFrame, lead: DataFrame, labelled: DataFrame,
                          resolved: DataFrame, linked_leads: DataFrame) -> DataFrame:
    """One row of stage counts, each a scalar subquery over its own plan."""
    keys = requested_keys(email_list)
    matched = lead.join(keys, lead["email"] == keys["_key"], "left_semi")
    split_counts = labelled.agg(
        F.count(F.lit(1)).alias("extract_rows"),
        F.count(F.when(F.col("split") == CLEAN, 1)).alias("clean_rows"),
        F.count(F.when(F.col("split") == DUPLICATE, 1)).alias("duplicate_rows"),
        F.count(F.when(F.col("split") == OWNERLESS, 1)).alias("ownerless_rows"))
    return split_counts.select(
        keys.select(F.count(F.lit(1))).scalar().alias("listed_emails"),
        matched.select(F.count(F.lit(1))).scalar().alias("matched_leads"),
        "extract_rows", "clean_rows", "duplicate_rows", "ownerless_rows",
        resolved.where(F.col("status") == F.lit(SUCCESS)).select(F.count(F.lit(1))).scalar()
        .alias("resolved_rows"),
        linked_leads.where(F.col("reference_id").isNotNull()).select(F.count(F.lit(1))).scalar()
        .alias("linked_leads"))


# Lookup log and queue.

def classify_lookup_responses(lookup_log: DataFrame) -> DataFrame:
    outcome = classify_lookup(F.col("http_status"), F.col("body"))
    return lookup_log.select("request_id", outcome.alias("_o")).select(
        "request_id", F.col("_o.reference_id").alias("reference_id"), F.col("_o.status").alias("status"))


def classify_push_responses(update_log: DataFrame) -> DataFrame:
    from leadmend.functions.payloads import classify_update
    return update_log.select("request_id", classify_update(F.col("http_status"), F.col("body")).alias("status"))


def lookup_error_breakdown(lookup_log: DataFrame) -> DataFrame:
    outcome = classify_lookup(F.col("http_status"), F.col("body"))
    return (lookup_log.select("request_id", "http_status", outcome.getField("status").alias("status"))
            .groupBy("http_status", "status").agg(F.count_distinct("request_id").alias("requests")))


def latest_lookup_response(lookup_log: DataFrame) -> DataFrame:
    from leadmend.operators.resolve import latest_lookup_per_key
    return latest_lookup_per_key(lookup_log).select(
        "lead_email", "owner_id", "request_id", "status", "reference_id", "attempts")


def push_outcome_summary(queue: DataFrame) -> DataFrame:
    return queue.groupBy("load_id", "status").agg(F.count(F.lit(1)).alias("rows"))


def queue_repeat_report(queue: DataFrame) -> DataFrame:
    latest = F.max(F.struct(F.col("load_id"), F.col("status")))
    return (queue.groupBy("lead_id")
            .agg(F.count_distinct("load_id").alias("loads"), latest.alias("_latest"))
            .where(F.col("loads") >= 2)
            .select("lead_id", "loads", F.col("_latest.load_id").alias("latest_load"),
                    F.col("_latest.status").alias("latest_status")))


def stale_queue_entries(queue: DataFrame, lead: DataFrame) -> DataFrame:
    pending = queue.where(F.col("status") == F.lit("pending")) \
        .select("load_id", "lead_id", F.col("reference_id").alias("queued_reference_id"))
    current = lead.select("lead_id", F.col("reference_id").alias("current_reference_id"),
                          F.lit(True).alias("_lead_exists"))
    joined = pending.join(current, "lead_id", "left")
    stale = F.col("_lead_exists").isNull() | ~F.col("current_reference_id").eqNullSafe(F.col("queued_reference_id"))
    return joined.where(stale).select("load_id", "lead_id", "queued_reference_id", "current_reference_id")


# Approximate summaries (sketches with bounded error).

def approx_distinct_emails_per_client(assessment: DataFrame, lead: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate of distinct lead e-mails per client, with a relative error of about 1.04 / 2**(sketch_bits / 2).

    The sketches start small, so clients with few e-mails cost few bytes.
    """
    emails = lead.where(F.col("email").isNotNull()).select("lead_id", F.xxhash64("email").alias("email_hash"))
    return (assessment.select("client_id", "lead_id").join(emails, "lead_id", "left")
            .groupBy("client_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("email_hash", sketch_bits)).cast("double").alias("distinct_emails")))


def approx_heavy_clients(assessment: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clients holding at least ``min_share`` of assessment rows.

    Per-client counts are exact (a combinable count), which is within any
    approximation bound; the total is a scalar subquery.
    """
    total = assessment.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = assessment.groupBy("client_id").agg(F.count(F.lit(1)).cast("double").alias("rows"))
    return (counts.where(F.col("rows") >= F.lit(min_share) * total)
            .select("client_id", "rows", (F.col("rows") / total).alias("share")))


def approx_response_delay_quantiles(lookup_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily p50/p95/p99 of (logged_at - requested_at) in ms, one value per request id.

    ``percentile_approx`` keeps a mergeable quantile sketch per day (rank error
    1/accuracy), so a busy day never gathers its rows in one task.  It rounds ranks up,
    which is far off on a day with few requests; so the sketch is read at every
    thousandth, and each quantile takes the one at its nearest whole rank.
    """
    per_request = lookup_log.groupBy("request_id").agg(
        F.first("requested_at").alias("requested_at"), F.first("logged_at").alias("logged_at"))
    delay = ((F.unix_micros("logged_at") - F.unix_micros("requested_at")) / F.lit(1000.0)).alias("delay_ms")
    steps = [n / 1000 for n in range(1, 1001)]
    days = per_request.select(utc_date("requested_at").alias("day"), delay).groupBy("day").agg(
        F.percentile_approx("delay_ms", steps, accuracy).alias("_at"), F.count(F.lit(1)).alias("_n"))

    def nearest(q: float) -> Column:
        rank = F.greatest(F.round(F.col("_n") * q), F.lit(1))
        return F.element_at("_at", F.floor(rank * 1000 / F.col("_n")).cast("int"))

    return days.select("day", nearest(0.5).alias("p50_ms"), nearest(0.95).alias("p95_ms"), nearest(0.99).alias("p99_ms"))
