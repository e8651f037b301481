"""Stage files: headed CSV for import and export, Parquet for progress between steps.

CSV keeps every value through a round trip, including 64-bit ids, outer spaces,
commas, double quotes, non-ASCII letters and line breaks; the one change is that
an empty string comes back as NULL, exactly like a spreadsheet cell.

Outputs are directories written once.  Progress is never written over the path
it was read from: a Spark overwrite of its own input deletes the input first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text that spreadsheet tools read as a missing value.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null"]

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed, comma-separated stage file set (no index column).

    Fields with quotes, commas, line breaks or outer spaces are quoted, so they
    survive the read back; NULL and the empty string are both written empty.
    """
    writer = df.write.mode(mode)
    for key, value in _WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def csv_sink_by(df: DataFrame, path: str, column: str) -> None:
    """Write one headed stage file set per value of ``column``, in one pass.

    Rows go to ``<path>/<column>=<value>/`` without the column itself; the row
    order within each task is kept, so a frame sorted by ``column`` first keeps
    its order inside every folder.
    """
    writer = df.write.mode("errorifexists").partitionBy(column)
    for key, value in _WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def csv_append(df: DataFrame, path: str) -> None:
    """Append to a stage file set, creating it when absent; no de-duplication."""
    csv_sink(df, path, mode="append")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True, missing_tokens: list[str] | None = None) -> DataFrame:
    """Read a headed CSV stage file.

    With a ``schema`` the header is checked against it (names and order), so a
    file whose columns moved fails instead of binding values to the wrong
    column.  Without one, types are inferred.  ``multiline`` allows quoted line
    breaks; it keeps each file in one task, so turn it off for large files known
    to hold none.  Values listed in ``missing_tokens`` (default: only the empty
    field) become NULL.
    """
    reader = spark.read
    for key, value in _READ_OPTIONS.items():
        reader = reader.option(key, value)
    reader = reader.option("multiLine", "true" if multiline else "false")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    tokens = [t for t in (missing_tokens or []) if t != ""]
    if tokens:
        from pyspark.sql import functions as F
        string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        df = df.withColumns({c: F.when(F.col(c).isin(*tokens), F.lit(None)).otherwise(F.col(c))
                             for c in string_cols})
    return df


def save_progress(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return the saved table.

    The returned frame reads the written files, which also cuts the lineage of
    whatever computed ``df``.  Fails if ``path`` already exists.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def status_export(df: DataFrame, root: str, status: str | None = None,
                  fmt: str = "parquet") -> str:
    """Write rows to an output named after their status.

    With ``status`` given, only rows whose status equals it exactly go to
    ``<root>/<status>``.  Without it, every status is written in one pass, one
    sub-folder ``status=<value>`` each.  Returns the folder written.
    """
    from pyspark.sql import functions as F
    if status is not None:
        out = f"{root.rstrip('/')}/{status}"
        rows = df.where(F.col("status") == F.lit(status))
        if fmt == "csv":
            csv_sink(rows, out)
        else:
            rows.write.mode("errorifexists").parquet(out)
        return out
    out = root
    df.write.mode("errorifexists").partitionBy("status").format(fmt).save(out)
    return out
