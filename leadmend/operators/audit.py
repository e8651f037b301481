"""Counts reported after each step: rows, and non-NULL values per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``rows``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def fill_counts(splits: list[str], columns: list[str], label: str = "split") -> list[Column]:
    """One count per split and column of its non-NULL values, named ``<split>.<column>``."""
    return [F.count(F.when(F.col(label) == F.lit(s), F.col(c))).alias(f"{s}.{c}") for s in splits for c in columns]


def split_fill_counts(labelled: DataFrame, splits: list[str], columns: list[str],
                      label: str = "split") -> DataFrame:
    """Non-NULL values per (split, column), one row for every pair even when a split is empty.

    A single global aggregate with one conditional count per pair, unpivoted
    afterwards: one pass over the data and one partial row per task.
    """
    wide = labelled.agg(*fill_counts(splits, columns, label))
    pairs = F.array(*[F.struct(F.lit(s).alias("split"), F.lit(c).alias("column_name"),
                               F.col(f"`{s}.{c}`").alias("non_null"))
                      for s in splits for c in columns])
    return wide.select(F.inline(pairs)).select("split", "column_name", "non_null")
