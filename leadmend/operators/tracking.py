"""Lookup tracking columns and the filters that decide which rows still need work.

A tracked row carries ``reference_id`` (0 = unresolved) as its second column and
``status`` (NULL = not attempted) as its last.  An empty status string counts as
not attempted, the way a re-read spreadsheet cell would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmend.functions.payloads import REQUEST_ERROR


def ensure_tracking_columns(df: DataFrame, id_column: str = "reference_id",
                            status_column: str = "status") -> DataFrame:
    """Add ``reference_id = 0`` as the second column and a NULL ``status`` last.

    Each column is added only when absent, so applying this twice changes nothing.
    """
    columns = list(df.columns)
    exprs = [F.col(c) for c in columns]
    if id_column not in columns:
        exprs.insert(1, F.lit(0).cast("bigint").alias(id_column))
    if status_column not in columns:
        exprs.append(F.lit(None).cast("string").alias(status_column))
    return df.select(*exprs)


def reset_tracking(df: DataFrame, id_column: str = "reference_id", status_column: str = "status") -> DataFrame:
    """Set id 0 and a NULL status on every row; absent columns are appended."""
    return df.withColumns({id_column: F.lit(0).cast("bigint"),
                           status_column: F.lit(None).cast("string")})


def status_is(status: str, column: str = "status") -> Column:
    """Exact, case-sensitive equality; NULL never matches."""
    return F.col(column) == F.lit(status)


def filter_by_status(df: DataFrame, status: str, column: str = "status") -> DataFrame:
    return df.where(status_is(status, column))


def not_attempted(column: str = "status") -> Column:
    """Status NULL or empty."""
    return F.nullif(F.col(column), F.lit("")).isNull()


def is_unresolved(id_column: str = "reference_id", status_column: str = "status") -> Column:
    """Eligible for a lookup: id exactly 0 and no status. A NULL id is not eligible."""
    return F.coalesce(F.col(id_column) == F.lit(0), F.lit(False)) & not_attempted(status_column)


def filter_unresolved(df: DataFrame) -> DataFrame:
    return df.where(is_unresolved())


def filter_linked(df: DataFrame, id_column: str = "reference_id") -> DataFrame:
    """Rows whose id is not NULL; the placeholder 0 counts as linked."""
    return df.where(F.col(id_column).isNotNull())


def reset_failed(df: DataFrame, failed_status: str = REQUEST_ERROR) -> DataFrame:
    """Make rows that failed in transport eligible again; every other outcome stays final."""
    failed = status_is(failed_status)
    return df.withColumns({
        "reference_id": F.when(failed, F.lit(0).cast("bigint")).otherwise(F.col("reference_id")),
        "status": F.when(failed, F.lit(None).cast("string")).otherwise(F.col("status")),
    })
