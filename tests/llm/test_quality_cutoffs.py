"""Cutoffs of the quality rules, learned from documents and labels made up for the test."""

import math

from pyspark.sql import functions as F

from leadmend.llm.quality import RISK, binomial_tail, judge_quality

CLEAN = " ".join(f"word{i}" for i in range(25)) + " "
NOISY = CLEAN.replace(" ", " ## ")


def judged(spark, rows):
    """Verdicts for (lang, text, quality) rows; quality None leaves the document without a label."""
    docs = spark.createDataFrame([(i, lang, f"{text}{i}") for i, (lang, text, _) in enumerate(rows)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, q) for i, (*_, q) in enumerate(rows) if q is not None], "doc_id long, quality int")
    return {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}


def test_a_proven_cutoff_rejects_bad_documents_only(spark):
    rows = [("en", CLEAN, 1)] * 400 + [("en", NOISY, 0)] * 20 + [("en", CLEAN, None)] * 50 + [("en", NOISY, None)] * 5
    kept = judged(spark, rows)
    assert [kept[i] for i in range(len(rows))] == [text is CLEAN for _, text, _ in rows]


def test_good_documents_beyond_the_risk_stop_a_cutoff(spark):
    rows = [("en", CLEAN, 1)] * 400 + [("en", NOISY, 1)] * math.ceil(400 * RISK) + [("en", NOISY, 0)] * 20
    assert all(judged(spark, rows).values())


def test_few_labels_prove_nothing_alone_but_may_together(spark):
    few = [("en", CLEAN, 1)] * 150 + [("en", NOISY, 0)] * 20
    assert all(judged(spark, few).values())
    rows = few + [("de", CLEAN, 1)] * 150 + [(None, NOISY, None), ("fr", NOISY, None), ("de", NOISY, None)]
    kept = judged(spark, rows)
    # A language without any label is not judged by the cutoffs of others.
    assert [kept[i] for i in (0, 150, len(rows) - 3, len(rows) - 2, len(rows) - 1)] == [True, False, True, True, False]


def test_false_rejections_stay_within_the_risk_on_other_documents(spark):
    """One good document in 200 is noisy, so the cutoff is proven and costs about that share of unseen ones."""
    rows = [("en", NOISY if i % 200 == 0 else CLEAN, 1 if i % 2 else None) for i in range(1, 4001)] + [("en", NOISY, 0)] * 50
    rows += [("en", NOISY, 1)] * 5
    kept = judged(spark, rows)
    unseen = [kept[i] for i, (*_, quality) in enumerate(rows) if quality is None]
    assert 0 < unseen.count(False) <= RISK * len(unseen)


def test_tables_without_rows(spark):
    assert judged(spark, [("en", CLEAN, None)]) == {0: True}
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_binomial_tail_equals_the_plain_sum(spark):
    for n, k, p in ((300, 2, 0.02), (1000, 12, 0.02), (40, 40, 0.1)):
        want = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert math.isclose(got, want, rel_tol=1e-9)
