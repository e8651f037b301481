"""Clean-up of the push queue, and leads per contact.  All leads and contacts are made up for the test."""

from leadmend.plans.lead_status import contact_lead_states
from leadmend.plans.queue_push import prune_push_queue
from leadmend.schemas import CRM_CONTACTS, LEAD_QUEUE


def contacts(spark, rows):
    return spark.createDataFrame([(i, email, owner, None, "x", flag, None) for i, email, owner, flag in rows], CRM_CONTACTS)


def test_dropped_pushes_have_a_reason_and_a_second_run_drops_nothing(spark, scratch):
    queue = [(1, 10, "pending", 1), (2, 99, "pending", 1), (3, 11, "pending", 1), (4, 12, "pending", 1), (5, 13, "pending", 1),
             (6, 13, "Updated", 1), (7, 14, "pending", 2), (8, 14, "pending", 1), (9, 14, "pending", 1), (10, 14, None, 1),
             (11, 14, "pending", 1), (12, 14, "Pending", 1)]
    queue = spark.createDataFrame([(lead, None, ref, status, load) for lead, ref, status, load in queue], LEAD_QUEUE)
    # Lead 1 has no link, lead 2 is gone, and lead 8 is linked to another contact.
    links = {1: None, 3: 11, 4: 12, 5: 13, 7: 14, 8: 15, 9: 14, 11: 14}
    lead = spark.createDataFrame(list(links.items()), "lead_id long, reference_id long")
    crm = contacts(spark, [(10, None, None, None), (12, None, None, "No"), (12, None, None, "Yes"), (13, None, None, None), (14, None, None, "yes")])
    rows = prune_push_queue(queue, lead, crm, f"{scratch}/first").collect()
    assert {r.lead_id: r.verdict for r in rows} == {1: "outdated", 2: "outdated", 3: "no contact", 4: "done", 5: "done", 7: "repeat",
                                                    8: "outdated", 9: "send", 11: "repeat"}
    pruned = spark.read.parquet(f"{scratch}/first/queue")
    assert sorted(r.lead_id for r in pruned.collect()) == [6, 9, 10, 12]
    assert spark.read.parquet(f"{scratch}/first/dropped").count() == 8
    assert [r.verdict for r in prune_push_queue(pruned, lead, crm, f"{scratch}/second").collect()] == ["send"]


def test_contacts_are_linked_fit_or_miss_a_lead(spark, scratch):
    crm = contacts(spark, [(0, "zero@x.test", 5, None), (1, "a@x.test", 5, None), (1, "a@x.test", 5, None), (2, "a@x.test", 5, None),
                           (3, "a@x.test", 6, None), (4, "A@x.test", 5, None), (5, None, 5, None), (6, "\u00a0", 5, None), (7, "a@x.test", None, None)])
    lead = spark.createDataFrame([(1, "a@x.test", 1), (2, "b@x.test", 1), (3, "\u00a0", 0), (4, None, None)], "lead_id long, email string, reference_id long")
    assessments = spark.createDataFrame([(1, 50), (1, 50), (3, 50)], "lead_id long, client_id long")
    clients = spark.createDataFrame([(50, 5)], "client_id long, fc_contact_owner_id long")
    rows = contact_lead_states(crm, lead, assessments, clients, scratch).collect()
    assert {r.reference_id: (r.state, r.leads) for r in rows} == {
        0: ("no lead", 0), 1: ("linked", 2), 2: ("same owner", 0), 3: ("other owner", 0), 4: ("no lead", 0), 5: ("no lead", 0),
        6: ("no lead", 0), 7: ("other owner", 0)}
    assert len(rows) == 8 and spark.read.parquet(f"{scratch}/without_lead").count() == 4
