"""White space, UTC dates, numeric casts and ranks that must not depend on the session or the plan."""

from datetime import date

from pyspark.sql import functions as F
from leadmend.operators.extract import cast_columns
from leadmend.operators.queue import global_rank
from leadmend.plans.reports import case_variant_emails, daily_lead_intake


def test_days_are_utc_in_any_session(spark):
    leads = spark.createDataFrame([("x", 1, "2024-03-01T23:30:00Z"), ("\t", None, "2024-03-02T00:30:00Z")],
                                  "email string, reference_id long, at string").withColumn("created_at", F.to_timestamp("at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = sorted(tuple(r) for r in daily_lead_intake(leads).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == [(date(2024, 3, 1), 1, 1, 1), (date(2024, 3, 2), 1, 0, 0)]


def test_casts_cut_fractions(spark):
    df = spark.createDataFrame([("12.7",), ("-12.7",), ("12",), ("x",), (None,)], "n string")
    assert [r.n for r in cast_columns(df, {"n": "bigint"}).collect()] == [12, -12, 12, None, None]


def test_ranks_do_not_rely_on_shuffle_reuse(spark):
    n = 1_200_000
    df = spark.range(n, numPartitions=8).select(F.pmod(F.col("id") * 7919, F.lit(n)).alias("k"), F.hash("id").alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert global_rank(df, ["k"]).where(F.col("rank") != F.col("k") + 1).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
