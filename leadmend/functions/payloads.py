"""CRM request rendering and response classification as Spark column expressions.

Everything here is a built-in expression evaluated inside whole-stage codegen:
bodies are parsed with ``try_parse_json`` into VARIANT values and inspected with
``try_variant_get`` / ``schema_of_variant``, so a malformed body never fails a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookup outcomes.
SUCCESS = "Success"
NO_DATA = "No data found"
MULTIPLE = "Multiple results"
REQUEST_ERROR = "Request Error"
ERROR = "Error"
PENDING = "pending"
UPDATED = "Updated"

# The CRM's reply when a lookup matches nothing (the full stop is part of it).
NO_DATA_REPLY = "No data found."

# Fixed request parameters of the CRM data service, in the order they are sent.
LOOKUP_PARAMS = {"module": "cm", "subModule": "contact", "responseType": "json"}
UPDATE_PARAMS = {"module": "cm", "subModule": "contact", "responseType": "json"}
LOOKUP_PATH = "/rest/dataservices/retrieve"
UPDATE_PATH = "/rest/dataservices/update"

# Variant type names of JSON integers.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def xml_escape(value: Column) -> Column:
    """Escape &, < and > for an XML text node; nothing else changes."""
    amp = F.replace(value, F.lit("&"), F.lit("&amp;"))
    lt = F.replace(amp, F.lit("<"), F.lit("&lt;"))
    return F.replace(lt, F.lit(">"), F.lit("&gt;"))


def lookup_filter_xml(email: Column, owner: Column) -> Column:
    """``<fcRequest><filter><emailIds>E</emailIds><contactOwnerID>O</contactOwnerID></filter></fcRequest>``.

    NULL when the e-mail is NULL: such a row must not be sent, since an empty
    filter would match every contact of the owner.
    """
    return F.when(email.isNotNull() & owner.isNotNull(), F.concat(
        F.lit("<fcRequest><filter><emailIds>"), xml_escape(email),
        F.lit("</emailIds><contactOwnerID>"), owner.cast("string"),
        F.lit("</contactOwnerID></filter></fcRequest>")))


def update_xml(reference_id: Column, field: str, value: str = "Yes") -> Column:
    """``<fcRequest><cmContact><referenceId>R</referenceId><F>V</F></cmContact></fcRequest>``."""
    if not field or any(ch in field for ch in "<>&/ \t\r\n"):
        raise ValueError(f"not a valid XML element name: {field!r}")
    escaped_value = value.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return F.when(reference_id.isNotNull(), F.concat(
        F.lit("<fcRequest><cmContact><referenceId>"), reference_id.cast("string"),
        F.lit(f"</referenceId><{field}>{escaped_value}</{field}></cmContact></fcRequest>")))


def _whole_value(pair: Column) -> Column:
    """The first of two array elements; NULL unless the array ends with the second, a 0."""
    whole = (F.try_variant_get(pair, "$[1]", "string") == "0") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def _with_parsed(body: Column, use: Callable[[Column], Column]) -> Column:
    """``use(parsed)`` for the body as VARIANT; NULL unless all of it is one JSON value.

    ``try_parse_json`` ignores what follows the first value, so the body is read as
    the first of two array elements.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    return _once(pair, lambda p: _once(_whole_value(p), use))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def _transport_failed(http_status: Column, parsed: Column) -> Column:
    return (http_status.isNull() | http_status.between(400, 599) | parsed.isNull())


def _variant_type(parsed: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def classify_lookup(http_status: Column, body: Column) -> Column:
    """``struct(reference_id BIGINT, status STRING)`` of one lookup response.

    First match wins: transport failure, HTTP 400-599 or a body that is not JSON
    -> 'Request Error'; responseStatus 'Error' -> 'Error'; responseData equal to
    'No data found.' -> 'No data found'; cmContact an array of any length ->
    'Multiple results'; cmContact an object whose referenceId is a JSON integer or
    a string of decimal digits within BIGINT -> 'Success' with that id; anything
    else -> 'Error'.  The id is NULL unless the status is 'Success'.
    """
    return _with_parsed(body, lambda parsed: _lookup_outcome(http_status, parsed))


def _lookup_outcome(http_status: Column, parsed: Column) -> Column:
    response_status = F.try_variant_get(parsed, "$.fcResponse.responseStatus", "string")
    data_type = _variant_type(parsed, "$.fcResponse.responseData")
    data_text = F.try_variant_get(parsed, "$.fcResponse.responseData", "string")
    contact_type = _variant_type(parsed, "$.fcResponse.responseData.cmContact")
    id_path = "$.fcResponse.responseData.cmContact.referenceId"
    id_type = _variant_type(parsed, id_path)
    id_text = F.try_variant_get(parsed, id_path, "string")
    usable_id = F.when(id_type.isin(*_INTEGER_TYPES), F.try_variant_get(parsed, id_path, "bigint")) \
        .when((id_type == "STRING") & id_text.rlike(r"^[0-9]+\z"), id_text.try_cast("bigint"))

    def outcome(status: str, reference_id: Column | None = None) -> Column:
        found = F.lit(None) if reference_id is None else reference_id
        return F.struct(found.cast("bigint").alias("reference_id"), F.lit(status).alias("status"))

    return (F.when(_transport_failed(http_status, parsed), outcome(REQUEST_ERROR))
            .when(response_status.eqNullSafe(F.lit("Error")), outcome(ERROR))
            .when((data_type == "STRING") & (data_text == F.lit(NO_DATA_REPLY)), outcome(NO_DATA))
            .when(contact_type.startswith("ARRAY"), outcome(MULTIPLE))
            .when(contact_type.startswith("OBJECT") & usable_id.isNotNull(), outcome(SUCCESS, usable_id))
            .otherwise(outcome(ERROR)))


def classify_update(http_status: Column, body: Column) -> Column:
    """The queue status written back for one update response.

    Transport failure, HTTP 400-599 or a non-JSON body -> 'Request Error';
    responseStatus 'Error' -> 'Error'; cmContact a JSON object -> its ``status``
    as text (NULL when absent); anything else -> 'Error'.
    """
    return _with_parsed(body, lambda parsed: _update_status(http_status, parsed))


def _update_status(http_status: Column, parsed: Column) -> Column:
    response_status = F.try_variant_get(parsed, "$.fcResponse.responseStatus", "string")
    contact_type = _variant_type(parsed, "$.fcResponse.responseData.cmContact")
    contact_status = F.try_variant_get(parsed, "$.fcResponse.responseData.cmContact.status", "string")
    return (F.when(_transport_failed(http_status, parsed), F.lit(REQUEST_ERROR))
            .when(response_status.eqNullSafe(F.lit("Error")), F.lit(ERROR))
            .when(contact_type.startswith("OBJECT"), contact_status)
            .otherwise(F.lit(ERROR)))
