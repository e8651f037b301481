"""Versions of the lead table, queue loads and contact lookups by owner.  All rows are made up for the test."""

import pytest

from leadmend.plans import queue_push
from leadmend.plans.link_repair import ContactIndex, relink_stale_leads, resolve_duplicates, update_links
from leadmend.schemas import ASSESSMENTS, CLIENT_ACCOUNTS, CRM_CONTACTS, EXTRACT, LEAD_COLUMNS, LEAD_QUEUE, LEAD_RECORDS, STAGED
from leadmend.sources.table_log import TableLog


def lead_log(spark, folder, rows):
    log = TableLog(spark, folder)
    log.add("given", spark.createDataFrame([(i, email, ref, None, None, None) for i, email, ref in rows], LEAD_RECORDS))
    return log


def test_a_piece_counts_once_and_only_when_complete(spark, scratch):
    log = TableLog(spark, f"{scratch}/log")
    assert log.folders() == {}
    log.add("a", spark.range(3))
    with pytest.raises(Exception):
        log.add("b", spark.range(5).selectExpr("assert_true(id < 4, 'stopped') IS NULL AS id"))
    assert list(log.folders()) == ["a"] and log.read().count() == 3
    log.add("b", spark.range(5))
    log.add("b", spark.range(100))
    assert list(log.folders()) == ["a", "b"] and log.read().count() == 8 and log.latest().count() == 5


def test_update_is_published_whole_and_repeats_change_nothing(spark, scratch):
    leads = lead_log(spark, f"{scratch}/leads", [(1, "a@x", None), (2, "b@x", 5), (3, "c@x", 0), (4, "D@x", 1), (5, None, 8)])
    staged = spark.createDataFrame([(1, "a@x", 11), (2, "b@x", 5), (3, "c@x", 0), (4, "d@x", 44), (5, None, 55), (9, "z@x", 9)], STAGED)
    changes = {tuple(r) for r in update_links(leads, staged, "first").collect()}
    assert changes == {(1, "a@x", None, 11, True), (2, "b@x", 5, 5, False), (3, "c@x", 0, 0, False)}
    assert {r.lead_id: r.reference_id for r in leads.latest().collect()} == {1: 11, 2: 5, 3: 0, 4: 1, 5: 8}
    assert {tuple(r)[0::4] for r in update_links(leads, staged, "second").collect()} == {(1, False), (2, False), (3, False)}


def test_stopped_update_leaves_the_old_version(spark, scratch):
    leads = lead_log(spark, f"{scratch}/leads", [(1, "a@x", 3)])
    broken = spark.createDataFrame([(1, "a@x", 4)], STAGED).selectExpr(
        "lead_id", "lead_email", "reference_id + CAST(raise_error('stopped') AS BIGINT) AS reference_id")
    with pytest.raises(Exception):
        update_links(leads, broken, "run")
    assert [r.reference_id for r in leads.latest().collect()] == [3] and leads.latest().columns == LEAD_COLUMNS


CONTACTS = [(1, "a@x", 10), (1, "a@x", 10), (2, "b@x", 10), (3, "b@x", 20), (4, "c@x", None), (5, "A@x", 10), (6, None, 10), (7, "d@x", 20)]


def contacts(spark):
    return spark.createDataFrame([(i, email, owner, None, "n", None, None) for i, email, owner in CONTACTS], CRM_CONTACTS)


def test_stale_leads_are_looked_up_under_every_owner(spark, scratch):
    leads = lead_log(spark, f"{scratch}/leads", [(1, "a@x", 99), (2, "b@x", 98), (3, "c@x", 97), (4, "d@x", 96), (5, "a@x", 1),
                                                 (6, "a@x", None), (7, "a@x", 0), (8, "a@x", 95), (9, None, 94)])
    owners = {1: 10, 2: 20, 3: None, 4: 0}
    clients = spark.createDataFrame([(c, "n", None, o) for c, o in owners.items()], CLIENT_ACCOUNTS)
    seen = [(1, 1), (1, 1), (1, 3), (2, 1), (2, 2), (3, 1), (4, 1), (4, 2), (8, 4), (9, 1), (77, 1)]
    assessments = spark.createDataFrame([(n, lead, c, None, None, None, None) for n, (lead, c) in enumerate(seen)], ASSESSMENTS)
    found = relink_stale_leads(leads, assessments, clients, contacts(spark), f"{scratch}/out")
    assert {tuple(r) for r in found.collect()} == {
        (1, 99, 1, "Success"), (2, 98, None, "Multiple results"), (3, 97, None, "No data found"), (4, 96, 7, "Success"),
        (8, 95, None, "No data found"), (9, 94, None, "No data found")}
    assert {r.lead_id: r.reference_id for r in leads.latest().where("lead_id < 5").collect()} == {1: 1, 2: 98, 3: 97, 4: 7}


def test_duplicate_emails_share_one_outcome(spark, scratch):
    rows = [(1, "a@x", 10, "duplicate"), (2, "a@x", 0, "duplicate"), (3, "b@x", 10, "duplicate"), (3, "b@x", 20, "duplicate"),
            (4, "c@x", 0, "duplicate"), (5, "c@x", 0, "duplicate"), (6, "d@x", 20, "clean")]
    labelled = spark.createDataFrame([(i, email, 1, "c", None, owner) for i, email, owner, _ in rows], EXTRACT)
    labelled = labelled.selectExpr("*", "CASE WHEN lead_id = 6 THEN 'clean' ELSE 'duplicate' END AS split")
    found = resolve_duplicates(labelled, contacts(spark), f"{scratch}/out")
    assert {tuple(r) for r in found.collect()} == {
        (1, "a@x", 1, "Success"), (2, "a@x", 1, "Success"), (3, "b@x", None, "Multiple results"),
        (4, "c@x", None, "No data found"), (5, "c@x", None, "No data found")}
    assert {r.lead_id for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()} == {3, 4, 5}


def test_lookups_do_not_shuffle_the_stored_contacts(spark, scratch):
    owners = spark.createDataFrame([(1, "a@x", 10)], "lead_id long, email string, owner_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with ContactIndex(contacts(spark), f"{scratch}/index", 4) as index:
            plan = index.find(owners, "lead_id")._jdf.queryExecution().executedPlan().toString()
            assert index.find(owners, "lead_id").collect()[0].reference_id == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange finds the distinct owners and one takes them to the join; the contacts need none.
    assert plan[plan.index("SortMergeJoin"):].count("Exchange hashpartitioning") == 2
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("contact_index")]


def test_failed_pushes_are_queued_again_once(spark, scratch):
    loads = TableLog(spark, f"{scratch}/loads")
    rows = [(1, "old", 5, "Request Error", 1), (1, "new", 6, "Request Error", 2), (2, "b", 7, "Error", 1), (3, "c", 8, "Request Error", 1),
            (3, "c", 8, "pending", 2), (4, "d", 9, None, 2)]
    queue = spark.createDataFrame(rows, LEAD_QUEUE)
    loads.add("given", queue)
    sends = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 2, 1), (4, 1, 2)], "attempt_id long, load_id long, lead_id long")
    for _ in range(2):  # a repeated run adds the load once
        plan = queue_push.push_retry_plan(loads, queue, sends, "tuesday")
        assert {tuple(r) for r in plan.collect()} == {(1, "new", 6, "pending", 3, 3), (3, "c", 8, "pending", 3, 0)}
        assert loads.read().count() == 8
    assert queue_push.push_retry_plan(loads, queue, sends, "wednesday").first().load_id == 4
