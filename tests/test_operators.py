"""Edge cases of the table operators on small hand-built tables.

The e-mail addresses and names below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from leadmend.operators.extract import email_semi_join, extract_requested_leads, lead_client_join
from leadmend.operators.quarantine import duplicate_rows, label_extract, split_by_owner, unique_rows, with_key_count
from leadmend.operators.queue import global_rank, next_batch, push_batch_plan, queue_union, resume_offset
from leadmend.operators.resolve import fill_from_snapshot, resolve_by_snapshot
from leadmend.operators.tracking import ensure_tracking_columns, filter_linked, filter_unresolved, reset_tracking
from leadmend.operators.update import stage_conflicts, update_from_join


def values(df, col):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


def test_duplicates_whole_groups_null_equals_null(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "a", "A", "b", None, None]], "k string")
    assert values(duplicate_rows(df, "k"), "k") == ["a", "a", None, None]
    assert values(unique_rows(df, "k"), "k") == ["A", "b"]


def test_key_counts_of_every_row(spark):
    """Keys with NULLs and identical rows count too; only counts above 1 are joined."""
    rows = [("a", 1), ("a", 1), ("a", None), ("b", 1), (None, None), (None, None), (None, 1)]
    counted = with_key_count(spark.createDataFrame(rows, "k string, n int"), ["k", "n"])
    assert sorted(map(tuple, counted.collect()), key=str) == sorted(
        [(*row, rows.count(row)) for row in rows], key=str)
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "> 1)" in plan[plan.index("Join"):]


def test_split_by_owner_keeps_null(spark):
    df = spark.createDataFrame([(0,), (7,), (None,)], "fc_contact_owner_id bigint")
    kept, ownerless = split_by_owner(df)
    assert values(kept, "fc_contact_owner_id") == [7, None]
    assert values(ownerless, "fc_contact_owner_id") == [0]


def test_duplicate_test_runs_before_owner_test(spark):
    df = spark.createDataFrame([(1, "x@a.test", 0), (2, "x@a.test", 7), (3, "y@a.test", 0), (4, "z@a.test", 5)],
                               "lead_id bigint, lead_email string, fc_contact_owner_id bigint")
    out = {r["lead_id"]: r["split"] for r in label_extract(df).collect()}
    assert out == {1: "duplicate", 2: "duplicate", 3: "ownerless", 4: "clean"}


def test_two_assessments_of_one_lead_are_quarantined(spark):
    lead = spark.createDataFrame([(1, "x@a.test", None)], "lead_id bigint, email string, reference_id bigint")
    assessment = spark.createDataFrame([(1, 10), (1, 11)], "lead_id bigint, client_id bigint")
    client = spark.createDataFrame([(10, "c10", None, 5), (11, "c11", "", None)],
                                   "client_id bigint, name string, email string, fc_contact_owner_id bigint")
    keys = spark.createDataFrame([("x@a.test",)], "lead_email string")
    ex = extract_requested_leads(keys, lead, assessment, client)
    assert ex.count() == 2
    assert {r["fc_contact_owner_id"] for r in ex.collect()} == {5, 0}
    assert {r["split"] for r in label_extract(ex).collect()} == {"duplicate"}


def test_semi_join_exact_and_not_multiplied(spark):
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "lead_email string")
    leads = spark.createDataFrame([(1, "a"), (2, "A"), (3, None), (4, " a")], "lead_id bigint, email string")
    assert values(email_semi_join(leads, keys), "lead_id") == [1]
    empty = spark.createDataFrame([], "lead_email string")
    assert email_semi_join(leads, empty).count() == 0


def test_lead_client_join_drops_missing_sides(spark):
    lead = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "lead_id bigint, email string")
    assessment = spark.createDataFrame([(1, 10), (2, 99)], "lead_id bigint, client_id bigint")
    client = spark.createDataFrame([(10, "n", "e", None)],
                                   "client_id bigint, name string, email string, fc_contact_owner_id bigint")
    out = lead_client_join(lead, assessment, client)
    assert [tuple(r) for r in out.collect()] == [(1, "a", 10, "n", "e", None)]


@pytest.fixture()
def lead_table(spark):
    return spark.createDataFrame(
        [(1, "a@x.test", 5), (2, "b@x.test", 6), (3, None, 7), (4, "d@x.test", None)],
        "lead_id bigint, email string, reference_id bigint")


def test_update_requires_both_keys_and_never_inserts(spark, lead_table):
    staged = spark.createDataFrame(
        [(1, "A@x.test", 100),   # e-mail differs: no change
         (2, "b@x.test", None),  # matched NULL overwrites
         (3, None, 300),         # NULL e-mail matches nothing
         (4, "d@x.test", 400),   # matched
         (9, "z@x.test", 900)],  # absent: nothing inserted
        "lead_id bigint, lead_email string, reference_id bigint")
    out = {r["lead_id"]: r["reference_id"] for r in update_from_join(lead_table, staged).collect()}
    assert out == {1: 5, 2: None, 3: 7, 4: 400}
    twice = update_from_join(update_from_join(lead_table, staged), staged)
    assert {r["lead_id"]: r["reference_id"] for r in twice.collect()} == out


def test_conflicting_stage_is_detected(spark):
    staged = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (2, "b", 5), (2, "b", 5)],
                                   "lead_id bigint, lead_email string, reference_id bigint")
    assert [r["lead_id"] for r in stage_conflicts(staged.distinct()).collect()] == [1]


def test_unresolved_and_linked_filters(spark):
    df = spark.createDataFrame([(1, 0, None), (2, 0, ""), (3, 0, "Error"), (4, 5, None), (5, None, None)],
                               "lead_id int, reference_id bigint, status string")
    assert values(filter_unresolved(df), "lead_id") == [1, 2]
    assert values(filter_linked(df), "lead_id") == [1, 2, 3, 4]


def test_tracking_columns_are_idempotent_and_positioned(spark):
    df = spark.createDataFrame([(1, "a@x.test")], "lead_id bigint, lead_email string")
    once = ensure_tracking_columns(df)
    assert once.columns == ["lead_id", "reference_id", "lead_email", "status"]
    assert [tuple(r) for r in once.collect()] == [(1, 0, "a@x.test", None)]
    twice = ensure_tracking_columns(once)
    assert twice.columns == once.columns
    present = spark.createDataFrame([(1, "a", 42)], "lead_id bigint, lead_email string, reference_id bigint")
    kept = ensure_tracking_columns(present)
    assert kept.columns == ["lead_id", "lead_email", "reference_id", "status"]
    assert kept.first()["reference_id"] == 42
    assert reset_tracking(kept).first()["reference_id"] == 0


def test_snapshot_resolution_outcomes(spark):
    tracked = spark.createDataFrame(
        [(1, 0, "one@x.test", 7, None), (2, 0, "many@x.test", 7, None), (3, 0, "none@x.test", 7, None),
         (4, 0, "one@x.test", 7, "Error"), (5, None, "one@x.test", 7, None)],
        "lead_id bigint, reference_id bigint, lead_email string, fc_contact_owner_id bigint, status string")
    contacts = spark.createDataFrame(
        [(10, "one@x.test", 7), (10, "one@x.test", 7), (20, "many@x.test", 7), (21, "many@x.test", 7),
         (30, "none@x.test", None), (31, "ONE@x.test", 7)],
        "reference_id bigint, email string, owner_id bigint")
    outcomes = {r["lead_email"]: (r["status"], r["reference_id"])
                for r in resolve_by_snapshot(tracked, contacts).collect()}
    assert outcomes == {"one@x.test": ("Success", 10), "many@x.test": ("Multiple results", None),
                        "none@x.test": ("No data found", None)}
    filled = {r["lead_id"]: (r["reference_id"], r["status"]) for r in fill_from_snapshot(tracked, contacts).collect()}
    assert filled == {1: (10, "Success"), 2: (0, "Multiple results"), 3: (0, "No data found"),
                      4: (0, "Error"), 5: (None, None)}
    again = fill_from_snapshot(fill_from_snapshot(tracked, contacts), contacts)
    assert {r["lead_id"]: (r["reference_id"], r["status"]) for r in again.collect()} == filled


@pytest.fixture()
def small_queue(spark):
    rows = [(1, "done"), (2, "pending"), (3, "done"), (4, "pending")]
    return spark.createDataFrame([(lead, f"{lead}@x.test", lead * 10, s, 1) for lead, s in rows],
                                 "lead_id bigint, email string, reference_id bigint, status string, load_id bigint")


def test_batches_contiguous_and_pending_only(small_queue):
    assert values(next_batch(small_queue, 2, contiguous=True), "lead_id") == [2, 3]
    assert values(next_batch(small_queue, 2), "lead_id") == [2, 4]
    assert values(next_batch(small_queue, 10, contiguous=True), "lead_id") == [2, 3, 4]


def test_nothing_pending(small_queue):
    done = small_queue.withColumn("status", F.lit("done"))
    assert resume_offset(done).first()["start"] is None
    assert next_batch(done, 5, contiguous=True).count() == 0
    assert next_batch(done, 5).count() == 0


def test_two_batches_equal_one_double_batch(spark):
    rows = [(i, None, i, "pending" if i % 3 else "Updated", 1 + (i % 2)) for i in range(1, 60)]
    q = spark.createDataFrame(rows, "lead_id bigint, email string, reference_id bigint, status string, load_id bigint")
    first = next_batch(q, 7)
    done = first.select("load_id", "lead_id", F.lit(True).alias("_done"))
    marked = q.join(done, ["load_id", "lead_id"], "left").withColumn(
        "status", F.when(F.col("_done"), F.lit("Updated")).otherwise(F.col("status"))).drop("_done")
    second = next_batch(marked, 7)
    both = sorted((r["load_id"], r["lead_id"]) for r in first.unionByName(second).collect())
    assert both == sorted((r["load_id"], r["lead_id"]) for r in next_batch(q, 14).collect())


def test_global_rank_matches_sorted_position(spark):
    rows = [(i % 3, (i * 7919) % 1000) for i in range(300)]
    df = spark.createDataFrame(sorted(set(rows)), "load_id bigint, lead_id bigint")
    ranked = sorted((r["load_id"], r["lead_id"], r["rank"]) for r in global_rank(df, ["load_id", "lead_id"], 5).collect())
    assert [r[2] for r in ranked] == list(range(1, len(ranked) + 1))


def test_push_batch_plan(spark):
    rows = [(i, None, i, "pending", 1) for i in range(1, 26)]
    q = spark.createDataFrame(rows, "lead_id bigint, email string, reference_id bigint, status string, load_id bigint")
    plan = {r["lead_id"]: r["batch_no"] for r in push_batch_plan(q, 10).collect()}
    assert plan == {i: (i - 1) // 10 + 1 for i in range(1, 26)}


def test_queue_union_keeps_repeats(spark, small_queue):
    new = small_queue.drop("load_id")
    out = queue_union(queue_union(small_queue, new, 2), new, 3)
    assert out.count() == 12
    assert values(out.where(F.col("lead_id") == 2), "load_id") == [1, 2, 3]
