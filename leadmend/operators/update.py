"""Set-based update of the lead table from staged (lead_id, lead_email, reference_id) rows.

Parquet tables are immutable, so the joined ``UPDATE ... FROM`` becomes a left
join that produces the next version of the table; a live database applies the
same update itself from a staging table (see ``leadmend.sources.jdbc``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConflictingStageError(ValueError):
    """One (lead_id, lead_email) was staged with two different reference ids."""


def stage_rows(resolved: DataFrame) -> DataFrame:
    """Distinct (lead_id, lead_email, reference_id) of resolved rows."""
    return resolved.select("lead_id", "lead_email", "reference_id").distinct()


def stage_conflicts(staged: DataFrame) -> DataFrame:
    """Keys staged with more than one distinct reference id (NULL counts as a value)."""
    return (staged.groupBy("lead_id", "lead_email")
            .agg(F.count_distinct(F.coalesce(F.col("reference_id").cast("string"), F.lit("\u0000null")))
                 .alias("ids"))
            .where(F.col("ids") > 1))


def update_from_join(target: DataFrame, source: DataFrame, on: dict[str, str] | None = None,
                     columns: dict[str, str] | None = None) -> DataFrame:
    """``UPDATE target SET col = source.col FROM source WHERE keys match``.

    ``on`` maps target key columns to source key columns (default lead_id and
    email = lead_email); ``columns`` maps target columns to the source columns
    that overwrite them (default reference_id).  A matched NULL overwrites; rows
    of ``source`` that match nothing are not inserted.  ``source`` must hold at
    most one row per key (``stage_resolved`` guarantees it).
    """
    on = on or {"lead_id": "lead_id", "email": "lead_email"}
    columns = columns or {"reference_id": "reference_id"}
    src = source.select(*[F.col(s).alias(f"_s_{s}") for s in dict.fromkeys(list(on.values()) + list(columns.values()))],
                        F.lit(True).alias("_matched"))
    condition = None
    for t_col, s_col in on.items():
        term = target[t_col] == src[f"_s_{s_col}"]
        condition = term if condition is None else condition & term
    joined = target.join(src, condition, "left")
    return joined.select(*[
        F.when(F.col("_matched").isNotNull(), F.col(f"_s_{columns[c]}")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c) for c in target.columns])
