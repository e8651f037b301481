"""Estimated distinct e-mails per client against exact counts.  The leads are made up for the test."""

from leadmend.plans.reports import approx_distinct_emails_per_client


def test_estimates_stay_within_five_percent(spark):
    lead = spark.range(40_000).selectExpr("id AS lead_id", "CASE WHEN id % 10 = 0 THEN NULL WHEN id = 1 THEN '' ELSE concat(id div 2, '@x.test') END AS email")
    # Client n covers leads 0 to 10**n, each twice; client 9 only an unknown lead.
    spans = spark.createDataFrame([(n, 10**n) for n in range(5)] * 2 + [(5, 39_999)], "client_id long, last long")
    rows = spans.selectExpr("client_id", "explode(sequence(0L, last)) AS lead_id").union(spark.createDataFrame([(9, -1)], "client_id long, lead_id long"))
    exact = {r.client_id: r.n for r in rows.join(lead, "lead_id", "left").groupBy("client_id").agg({"email": "collect_set"})
             .selectExpr("client_id", "size(`collect_set(email)`) AS n").collect()}
    found = {r.client_id: r.distinct_emails for r in approx_distinct_emails_per_client(rows, lead).collect()}
    assert exact[0] == 1 and exact[9] == 0 and exact[5] > 19_000 and found.keys() == exact.keys()
    assert all(abs(found[c] - n) <= 0.05 * n and (n > 100 or found[c] == n) for c, n in exact.items())
