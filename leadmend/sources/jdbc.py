"""The lead database: parallel reads by key ranges, from a server or an exported copy, and the staging table.

A table is read in disjoint ranges of its key that hold about the same number of
rows each, wherever the keys lie.  On a server each range is one query of its own;
filters and column choices reach it as a ``WHERE`` and a select list.  In an
export sorted by key, each range reads only its own row groups.

The bulk update itself can stay in the database: ``jdbc_stage`` replaces the
staging table with the resolved rows, and the database runs its own joined
update from it (``UPDATE lead SET reference_id = s.reference_id FROM staging s
WHERE lead.lead_id = s.lead_id AND lead.email = s.lead_email``).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadmend.sources.files import save_progress
from leadmend.sources.tables import read_table

log = logging.getLogger(__name__)

#: The exported tables: name, source label and key.
EXPORTED = [("lead_records", "lead", "lead_id"), ("assessments", "assessment", "assessment_id"),
            ("client_accounts", "client", "client_id")]
_SCANNED = {"row_key": "bigint", "lead_id": "bigint", "client_id": "bigint", "email": "string", "reference_id": "bigint",
            "name": "string", "fc_contact_owner_id": "bigint"}


def range_filters(column: str, cuts: list[int]) -> list[str]:
    """SQL conditions that part all values of ``column`` at ``cuts``: every row meets exactly one, null the first."""
    cuts = sorted(set(cuts))
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} > {a} AND {column} <= {b}" for a, b in zip(cuts, cuts[1:], strict=False)]
    return [f"{column} <= {cuts[0]} OR {column} IS NULL", *inner, f"{column} > {cuts[-1]}"]


def read_by_ranges(table: DataFrame, key: str, ranges: int) -> DataFrame:
    """All rows of a file-backed ``table``, read in ``ranges`` ranges of ``key`` with about equal row counts."""
    shares = [n / ranges for n in range(1, ranges)]
    cuts = (table.agg(F.percentile_approx(key, shares, 10 * ranges)).first()[0] or []) if shares else []
    return reduce(DataFrame.unionAll, [table.where(part) for part in range_filters(key, cuts)])


def scan_exported_database(spark: SparkSession, root: str, out_dir: str, ranges: int = 8) -> DataFrame:
    """Every row of the exported lead, assessment and client tables, under one set of columns.

    A column that a table lacks is null; values stay as stored.  The rows are saved
    under ``out_dir``, and the number read from each table is counted on the way
    and logged.  Each table is read in ``ranges`` ranges; use 1 for a large export that
    isn't sorted by key, which each range would have to search.
    """
    parts, counts = [], {}
    for name, source, key in EXPORTED:
        table = read_table(spark, root, name)
        kept = [F.lit(source).alias("source"), F.col(key).alias("row_key")]
        kept += [(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in _SCANNED.items() if c != "row_key"]
        counts[name] = Observation(name)
        parts.append(read_by_ranges(table, key, ranges).select(*kept).observe(counts[name], F.count(F.lit(1)).alias("rows")))
    saved = save_progress(reduce(DataFrame.unionAll, parts), f"{out_dir}/scan")
    for name, count in counts.items():
        log.info("read %d rows of %s", count.get["rows"], name)
    return saved


def jdbc_options(url: str, table: str, properties: dict[str, str] | None = None, fetch_size: int = 10000) -> dict[str, str]:
    """Reader options for a table name or ``(subquery) alias``."""
    return {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **(properties or {})}


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str | None = None, properties: dict[str, str] | None = None,
              ranges: int = 32) -> DataFrame:
    """Read a database table; with ``key``, over ``ranges`` connections with about equal row counts.

    The database itself finds where to cut the key.
    """
    if key is None:
        return spark.read.format("jdbc").options(**jdbc_options(url, table, properties)).load()
    tiles = f"(SELECT {key} AS k, NTILE({ranges}) OVER (ORDER BY {key}) AS tile FROM {table} t WHERE {key} IS NOT NULL) tiles"
    query = f"(SELECT MAX(k) AS cut FROM {tiles} GROUP BY tile) cuts"
    cuts = sorted(int(row["cut"]) for row in spark.read.format("jdbc").options(**jdbc_options(url, query, properties)).load().collect())
    return spark.read.jdbc(url, table, predicates=range_filters(key, cuts[:-1]), properties={"fetchsize": "10000", **(properties or {})})


def lead_tables(spark: SparkSession, url: str, tables: dict[str, str] | None = None,
                properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The lead, assessment and client tables, each read in parallel by its key.

    ``tables`` maps ``lead_records``, ``assessments`` and ``client_accounts`` to
    the database's table names (quoted names with dots are passed through).
    """
    names = {"lead_records": "lead", "assessments": "assessment", "client_accounts": "client", **(tables or {})}
    keys = {"lead_records": "lead_id", "assessments": "lead_id", "client_accounts": "client_id"}
    return {name: jdbc_scan(spark, url, names[name], keys[name], properties) for name in keys}


def jdbc_stage(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               columns: tuple[str, ...] = ("lead_id", "lead_email", "reference_id"),
               batch_size: int = 10000, writers: int = 8) -> None:
    """Replace the staging table with ``columns`` of ``df``, written by ``writers`` parallel connections."""
    (df.select(*columns).repartition(writers).write.format("jdbc")
     .options(url=url, dbtable=table, batchsize=str(batch_size), truncate="true", **(properties or {}))
     .mode("overwrite").save())
