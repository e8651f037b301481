"""Response classification and request rendering.

The reply bodies below are made up for the test; they follow the CRM's JSON shapes.
"""

import pytest
from pyspark.sql import functions as F

from leadmend.functions.payloads import (classify_lookup, classify_update, lookup_filter_xml,
                                         update_xml)

LOOKUP_CASES = [
    (200, '{"fcResponse":{"responseStatus":"Success","responseData":{"cmContact":{"referenceId":"9007199254740993"}}}}',
     "Success", 9007199254740993),
    (200, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":42}}}}', "Success", 42),
    (200, '{"fcResponse":{"responseData":"No data found."}}', "No data found", None),
    (200, '{"fcResponse":{"responseData":"No data found"}}', "Error", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":[{"referenceId":1},{"referenceId":2}]}}}', "Multiple results", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":[{"referenceId":1}]}}}', "Multiple results", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":[]}}}', "Multiple results", None),
    (200, '{"fcResponse":{"responseStatus":"Error","error":"denied"}}', "Error", None),
    (200, '{"fcResponse":{"responseData":{}}}', "Error", None),
    (200, "{}", "Error", None),
    (200, "<html>", "Request Error", None),
    (500, "{}", "Request Error", None),
    (None, None, "Request Error", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":{}}}}', "Error", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":"x"}}}}', "Error", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":"n/a"}}}}', "Error", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":"7\\n"}}}}', "Error", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":4.5}}}}', "Error", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":"99999999999999999999"}}}}', "Error", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":-7}}}}', "Success", -7),
    (200, "", "Request Error", None),
    (200, "null", "Error", None),
    (200, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":42}}}} and more', "Request Error", None),
    (200, "{},{}", "Request Error", None),
    (200, "{},0", "Request Error", None),
    (200, "502 Bad Gateway", "Request Error", None),
    (399, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":5}}}}', "Success", 5),
    (429, '{"fcResponse":{"responseData":{"cmContact":{"referenceId":5}}}}', "Request Error", None),
]

UPDATE_CASES = [
    (200, '{"fcResponse":{"responseData":{"cmContact":{"status":"Updated"}}}}', "Updated"),
    (200, '{"fcResponse":{"responseData":{"cmContact":{}}}}', None),
    (200, '{"fcResponse":{"responseData":{"cmContact":[{"status":"Updated"}]}}}', "Error"),
    (200, '{"fcResponse":{"responseData":"No data found."}}', "Error"),
    (200, '{"fcResponse":{"responseStatus":"Error","responseData":{"error":"denied"}}}', "Error"),
    (200, "<html>", "Request Error"),
    (401, "{}", "Request Error"),
    (None, None, "Request Error"),
    (200, "{}", "Error"),
]


def test_lookup_classification(spark):
    df = spark.createDataFrame([(i, s, b) for i, (s, b, _, _) in enumerate(LOOKUP_CASES)],
                               "case int, http_status int, body string")
    out = df.select("case", classify_lookup(F.col("http_status"), F.col("body")).alias("o")) \
        .select("case", "o.status", "o.reference_id").orderBy("case").collect()
    got = [(r["status"], r["reference_id"]) for r in out]
    assert got == [(status, rid) for _, _, status, rid in LOOKUP_CASES]


def test_update_classification(spark):
    df = spark.createDataFrame([(i, s, b) for i, (s, b, _) in enumerate(UPDATE_CASES)],
                               "case int, http_status int, body string")
    out = df.select("case", classify_update(F.col("http_status"), F.col("body")).alias("s")) \
        .orderBy("case").collect()
    assert [r["s"] for r in out] == [status for _, _, status in UPDATE_CASES]


def test_lookup_filter_escapes_markup_and_keeps_spaces(spark):
    df = spark.createDataFrame([(" R&D<x>@Example.com ", 2147483650), (None, 5)],
                               "email string, owner bigint")
    out = [r[0] for r in df.select(lookup_filter_xml(F.col("email"), F.col("owner"))).collect()]
    assert out[0] == ("<fcRequest><filter><emailIds> R&amp;D&lt;x&gt;@Example.com </emailIds>"
                      "<contactOwnerID>2147483650</contactOwnerID></filter></fcRequest>")
    assert out[1] is None


def test_update_xml(spark):
    df = spark.createDataFrame([(9007199254740993,), (None,)], "rid bigint")
    out = [r[0] for r in df.select(update_xml(F.col("rid"), "nurtureFlag")).collect()]
    assert out == ["<fcRequest><cmContact><referenceId>9007199254740993</referenceId>"
                   "<nurtureFlag>Yes</nurtureFlag></cmContact></fcRequest>", None]


def test_update_xml_rejects_bad_field_name():
    with pytest.raises(ValueError):
        update_xml(F.col("rid"), "bad field")
