"""Reading the reconciliation tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadmend.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet carries its own schema; known tables are checked against the expected
    columns so a renamed or missing column fails at planning time, not mid-job.
    Column pruning and filter pushdown happen in the scan because callers select
    and filter lazily.
    """
    df = spark.read.parquet(table_path(root, name))
    expected = INPUT_SCHEMAS.get(name)
    if expected is not None:
        missing = [f.name for f in expected.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).lead_records``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
