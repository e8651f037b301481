"""Quarantine of duplicate and ownerless extract rows.

Duplicates follow the uploaded-spreadsheet semantics the job has always had:
every row whose key occurs more than once is quarantined (no representative is
kept), NULL equals NULL, and nothing is trimmed or case-folded.

The occurrence count is a grouped count joined back on the key rather than a
window: the grouped count is pre-aggregated on the map side, so a key holding a
third of all rows costs one partial row per task instead of one giant window
partition, and adaptive execution splits the skewed side of the join back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmend.schemas import CLEAN, DUPLICATE, KEPT, OWNERLESS, UNIQUE


def with_key_count(df: DataFrame, keys: list[str], name: str = "_occurrences") -> DataFrame:
    """Attach, to every row, the number of rows sharing its key (NULL-safe).

    Only the counts of repeated keys go to the join; a row without one is alone with its key.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
    renamed = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], name)
    condition = reduce(lambda acc, k: acc & df[k].eqNullSafe(renamed[f"_k_{k}"]),
                       keys[1:], df[keys[0]].eqNullSafe(renamed[f"_k_{keys[0]}"]))
    return df.join(renamed, condition, "left").drop(*[f"_k_{k}" for k in keys]) \
        .withColumn(name, F.coalesce(name, F.lit(1)))


def label_duplicates(df: DataFrame, keys: list[str] | str = "lead_email",
                     label: str = "split") -> DataFrame:
    """Label each row 'duplicate' when its key occurs more than once, else 'unique'."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    counted = with_key_count(df, keys)
    return (counted.withColumn(label, F.when(F.col("_occurrences") > 1, F.lit(DUPLICATE))
                               .otherwise(F.lit(UNIQUE)))
            .drop("_occurrences"))


def duplicate_rows(df: DataFrame, keys: list[str] | str = "lead_email") -> DataFrame:
    """Every row whose key occurs more than once (whole groups)."""
    return label_duplicates(df, keys, "_split").where(F.col("_split") == DUPLICATE).drop("_split")


def unique_rows(df: DataFrame, keys: list[str] | str = "lead_email") -> DataFrame:
    """Rows whose key occurs exactly once; the complement of ``duplicate_rows``."""
    return label_duplicates(df, keys, "_split").where(F.col("_split") == UNIQUE).drop("_split")


def is_ownerless(column: str = "fc_contact_owner_id") -> Column:
    """Owner equals the sentinel 0. A NULL owner is *not* ownerless."""
    return F.col(column).eqNullSafe(F.lit(0))


def label_owner(df: DataFrame, column: str = "fc_contact_owner_id", label: str = "split") -> DataFrame:
    """Label rows 'ownerless' (owner 0) or 'kept' (anything else, NULL included)."""
    return df.withColumn(label, F.when(is_ownerless(column), F.lit(OWNERLESS)).otherwise(F.lit(KEPT)))


def split_by_owner(df: DataFrame, column: str = "fc_contact_owner_id") -> tuple[DataFrame, DataFrame]:
    """(kept, ownerless) halves of ``df``; together they partition it."""
    return df.where(~is_ownerless(column)), df.where(is_ownerless(column))


def label_extract(extract: DataFrame, key: str = "lead_email",
                  owner: str = "fc_contact_owner_id") -> DataFrame:
    """Label extract rows 'duplicate', else 'ownerless', else 'clean'.

    The duplicate test runs over the whole extract before the owner test, so an
    e-mail on two rows is a duplicate even when one of them has no owner.
    """
    counted = with_key_count(extract, [key])
    split = (F.when(F.col("_occurrences") > 1, F.lit(DUPLICATE))
             .when(is_ownerless(owner), F.lit(OWNERLESS))
             .otherwise(F.lit(CLEAN)))
    return counted.withColumn("split", split).drop("_occurrences")
