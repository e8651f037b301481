"""Column lists and Spark schemas of the inputs, stage tables and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
INT = T.IntegerType()
TS = T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Input tables.
LEAD_EMAIL_LIST = struct(("list_row", LONG), ("lead_email", STR))
LEAD_RECORDS = struct(("lead_id", LONG), ("email", STR), ("reference_id", LONG),
                      ("first_name", STR), ("last_name", STR), ("created_at", TS))
ASSESSMENTS = struct(("assessment_id", LONG), ("lead_id", LONG), ("client_id", LONG),
                     ("kind", STR), ("score", INT), ("assessed_at", TS), ("notes", STR))
CLIENT_ACCOUNTS = struct(("client_id", LONG), ("name", STR), ("email", STR),
                         ("fc_contact_owner_id", LONG))
CRM_CONTACTS = struct(("reference_id", LONG), ("email", STR), ("owner_id", LONG),
                      ("first_name", STR), ("last_name", STR), ("lead_nurture", STR),
                      ("modified_at", TS))
LEAD_QUEUE = struct(("lead_id", LONG), ("email", STR), ("reference_id", LONG),
                    ("status", STR), ("load_id", LONG))
LOOKUP_RESPONSES = struct(("request_id", LONG), ("lead_email", STR), ("owner_id", LONG),
                          ("requested_at", TS), ("logged_at", TS), ("http_status", INT),
                          ("body", STR))
UPDATE_RESPONSES = struct(("request_id", LONG), ("load_id", LONG), ("lead_id", LONG),
                          ("reference_id", LONG), ("requested_at", TS), ("logged_at", TS),
                          ("http_status", INT), ("body", STR))
PUSH_ATTEMPTS = struct(("attempt_id", LONG), ("load_id", LONG), ("lead_id", LONG), ("sent_at", TS), ("error", STR))

INPUT_SCHEMAS = {
    "lead_email_list": LEAD_EMAIL_LIST,
    "lead_records": LEAD_RECORDS,
    "assessments": ASSESSMENTS,
    "client_accounts": CLIENT_ACCOUNTS,
    "crm_contacts": CRM_CONTACTS,
    "lead_queue": LEAD_QUEUE,
    "lookup_responses": LOOKUP_RESPONSES,
    "update_responses": UPDATE_RESPONSES,
    "push_attempts": PUSH_ATTEMPTS,
}

# Stage tables.
EXTRACT_COLUMNS = ["lead_id", "lead_email", "client_id", "client_name", "client_email",
                   "fc_contact_owner_id"]
EXTRACT = struct(("lead_id", LONG), ("lead_email", STR), ("client_id", LONG),
                 ("client_name", STR), ("client_email", STR), ("fc_contact_owner_id", LONG))
TRACKED_COLUMNS = ["lead_id", "reference_id", "lead_email", "client_id", "client_name",
                   "client_email", "fc_contact_owner_id", "status"]
TRACKED = struct(("lead_id", LONG), ("reference_id", LONG), ("lead_email", STR),
                 ("client_id", LONG), ("client_name", STR), ("client_email", STR),
                 ("fc_contact_owner_id", LONG), ("status", STR))
QUEUE_COLUMNS = ["lead_id", "email", "reference_id", "status", "load_id"]
LEAD_COLUMNS = ["lead_id", "email", "reference_id", "first_name", "last_name", "created_at"]
STAGED = struct(("lead_id", LONG), ("lead_email", STR), ("reference_id", LONG))

# Split labels of the cleaning step.
CLEAN = "clean"
DUPLICATE = "duplicate"
OWNERLESS = "ownerless"
UNIQUE = "unique"
KEPT = "kept"
