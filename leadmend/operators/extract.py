"""Keyed extraction: requested leads joined to their assessments and clients.

The requested e-mail list is applied as a semi-join after removing repeats and
NULLs, so a list that repeats one address on many lines neither multiplies rows
nor sends one hot key through the shuffle many times.  The client table is small
in practice; adaptive execution turns its join into a broadcast join when its
measured size is below ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and
keeps a sort-merge join (with skewed partitions split) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmend.functions.text import strip
from leadmend.schemas import EXTRACT_COLUMNS


def fill_missing_owner(df: DataFrame, column: str = "fc_contact_owner_id", value: int = 0) -> DataFrame:
    """Replace a NULL owner with the no-owner sentinel (0 by default)."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast("bigint")))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given SQL types; text such as '12.7' goes through a decimal
    and loses its fraction.

    Values that do not convert become NULL instead of failing the job.
    """
    out = df
    for name, dtype in types.items():
        column = F.col(name)
        if dtype in ("bigint", "long", "int", "integer"):
            as_text = column.cast("string")
            converted = F.coalesce(as_text.try_cast(dtype),
                                   as_text.try_cast("decimal(38,18)").try_cast(dtype))
            out = out.withColumn(name, converted)
        else:
            out = out.withColumn(name, column.try_cast(dtype))
    return out


def requested_keys(email_list: DataFrame, column: str = "lead_email") -> DataFrame:
    """Distinct non-NULL requested e-mails (one row per key)."""
    return email_list.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct()


def email_semi_join(df: DataFrame, keys: DataFrame, on: str = "email", key_column: str = "lead_email") -> DataFrame:
    """Rows of ``df`` whose ``on`` equals some requested key exactly.

    Case, white space and Unicode form all count; NULL matches nothing; repeated
    keys do not multiply rows; an empty list gives an empty table.
    """
    distinct_keys = requested_keys(keys, key_column)
    return df.join(distinct_keys, df[on] == distinct_keys["_key"], "left_semi")


def lead_client_join(lead: DataFrame, assessment: DataFrame, client: DataFrame) -> DataFrame:
    """Two inner equi-joins, lead to assessment to client, with no de-duplication.

    One row per assessment row of a lead whose client exists; leads with no
    assessment or only assessments of unknown clients drop out.  Returns the six
    extract columns with the owner exactly as stored (NULL kept).
    """
    lead_side = lead.select("lead_id", F.col("email").alias("lead_email"))
    assessment_side = assessment.select("lead_id", "client_id")
    client_side = client.select("client_id", F.col("name").alias("client_name"),
                                F.col("email").alias("client_email"), "fc_contact_owner_id")
    return (lead_side.join(assessment_side, "lead_id")
            .join(client_side, "client_id")
            .select(*EXTRACT_COLUMNS))


def extract_requested_leads(email_list: DataFrame, lead: DataFrame, assessment: DataFrame,
                            client: DataFrame) -> DataFrame:
    """The extract: requested leads x assessments x clients, missing owner set to 0."""
    requested = email_semi_join(lead.select("lead_id", "email"), email_list)
    joined = lead_client_join(requested, assessment, client)
    return fill_missing_owner(joined)


def order_by_lead_id(df: DataFrame, first: list[str] | None = None) -> DataFrame:
    """Ascending lead_id for export (NULL last); ties in unspecified order.

    Rows are range-partitioned on (lead_id, row position) and sorted within each
    range, so part files in name order ascend by lead_id.  The row position
    breaks ties, so one lead holding a large share of the rows, even identical
    rows, is spread over several ranges instead of landing in one task.  It is
    stable for a file scan, so call this on saved data.  ``first`` columns lead
    the sort within each range, as a write partitioned by them needs; each
    output folder still ascends by lead_id.
    """
    lead = F.col("lead_id").asc_nulls_last()
    tagged = df.withColumn("_row", F.monotonically_increasing_id())
    return (tagged.repartitionByRange(lead, F.col("_row"))
            .sortWithinPartitions(*[F.col(c) for c in (first or [])], lead, F.col("_row"))
            .drop("_row"))


def not_blank(column: Column) -> Column:
    """True when the text is not NULL and not empty without outer white space."""
    return column.isNotNull() & (strip(column) != F.lit(""))
