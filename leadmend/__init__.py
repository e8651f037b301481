"""leadmend: lead reconciliation between a lead database and a remote CRM, on Spark.

The library extracts requested leads through relational joins, quarantines
duplicate and ownerless rows, resolves CRM contact ids from a contact snapshot or
from a log of remote lookups, bulk-updates the lead table, and drives the
write-back queue that sets a nurture flag on CRM contacts in resumable batches.

Every operator is a plain ``DataFrame -> DataFrame`` function; only the jobs in
``leadmend.plans`` and the sinks in ``leadmend.sources`` trigger Spark actions.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming"]
