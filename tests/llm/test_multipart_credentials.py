"""Linking of multipart credentials.  Every key, name and address here is made up for the test."""

import hashlib

from leadmend.llm.credentials import scan_credentials
from leadmend.llm.queries import document_credentials

SECRET = "Zx9" * 12
ADDRESS = "https://db.example.test"
TEMPORARY = "ASIA" + "EXAMPLE1" * 2


def found(spark, texts):
    """Per text, the kind and text of every span."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in scan_credentials(docs).collect()}


def test_weak_parts_are_reported_only_together(spark):
    alone = [SECRET, ADDRESS, TEMPORARY, "client_id=shop-reader", f"client_id={SECRET}", f"{ADDRESS} client_id=shop-reader", f"{ADDRESS}/{SECRET}"]
    assert not any(found(spark, alone).values())
    together = found(spark, [f"{ADDRESS} {SECRET}", f"{TEMPORARY}, {SECRET}", f"{SECRET} for é client_id: shop-reader at {ADDRESS}",
                             "user_name=reader password=abcdef"])
    assert together == {
        0: [("opaque", SECRET)], 1: [("account", TEMPORARY), ("opaque", SECRET)],
        2: [("opaque", SECRET), ("account", "client_id: shop-reader"), ("endpoint", ADDRESS)],
        3: [("account", "user_name=reader"), ("assign", "password=abcdef")]}


def test_parts_link_within_the_scope_only(spark):
    near, far = (f"{TEMPORARY}{' ' * gap}{SECRET}" for gap in (200, 201))
    assert {i: len(spans) for i, spans in found(spark, [near, far]).items()} == {0: 2, 1: 0}


def test_digest_of_credentials_in_a_table(spark, scratch):
    text = f"é token: abcdef {TEMPORARY} " + "0123456789abcdef" * 2
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    first, second = sorted(document_credentials(spark, scratch).collect())
    base = "assign:2:15,hex:37:69"
    assert tuple(first) == (1, 1, 0, 1, hashlib.sha256(base.encode()).hexdigest(), "assign:2:15,account:16:36,hex:37:69")
    assert tuple(second) == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_table_without_rows(spark):
    assert found(spark, []) == {}


def test_texts_are_not_joined_when_only_spans_are_needed(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, None, "en")], "doc_id long, text string, lang string")
    plan = scan_credentials(docs).select("doc_id", "spans")._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "text#" in line]
