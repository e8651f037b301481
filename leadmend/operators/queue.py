"""The write-back queue: loads, batches and outcomes.

Queue order is ascending ``(load_id, lead_id)``; ``(load_id, lead_id)`` identifies
a row.  Finished rows may lie between pending ones after a stop and a partial
retry, so the batch functions never assume the pending rows form the tail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmend.functions.payloads import ERROR, PENDING, REQUEST_ERROR, classify_update
from leadmend.operators.latest import latest_per_key
from leadmend.schemas import QUEUE_COLUMNS
from leadmend.session import checkpoint_root

ORDER = ["load_id", "lead_id"]


def queue_union(queue: DataFrame, new_rows: DataFrame, load_id: int) -> DataFrame:
    """Append ``new_rows`` as load ``load_id``: earlier rows and repeats stay."""
    return queue.select(*QUEUE_COLUMNS).unionByName(
        new_rows.withColumn("load_id", F.lit(load_id).cast("bigint")).select(*QUEUE_COLUMNS))


def linked_leads_as_queue_rows(lead: DataFrame) -> DataFrame:
    """Every lead with a non-NULL reference_id (0 counts) as a pending queue row, no load id yet."""
    return (lead.where(F.col("reference_id").isNotNull())
            .select("lead_id", "email", "reference_id", F.lit(PENDING).alias("status")))


def is_pending():
    return F.col("status") == F.lit(PENDING)


def resume_offset(queue: DataFrame, predicate=None, order: list[str] | None = None) -> DataFrame:
    """One row: the smallest ``order`` tuple among rows satisfying ``predicate`` (NULL if none).

    A global aggregate with partial aggregation, so it never gathers rows.
    """
    predicate = is_pending() if predicate is None else predicate
    order = order or ORDER
    first = F.min(F.when(predicate, F.struct(*[F.col(c) for c in order])))
    return queue.agg(first.alias("start"))


def next_batch(queue: DataFrame, n: int = 10000, contiguous: bool = False) -> DataFrame:
    """The next write-back batch of at most ``n`` rows.

    Default: the first ``n`` pending rows in queue order.  ``contiguous=True``:
    the first pending row and the rows after it in queue order, ``n`` in all,
    whatever their status.  Both are a top-k (``TakeOrderedAndProject``): every
    task keeps only its best ``n`` rows before a single merge.
    """
    order_cols = [F.col(c).asc() for c in ORDER]
    if not contiguous:
        return queue.where(is_pending()).orderBy(*order_cols).limit(n)
    start = resume_offset(queue).select(F.col("start")).scalar()
    return (queue.where(F.struct(*[F.col(c) for c in ORDER]) >= start)
            .orderBy(*order_cols).limit(n))


def global_rank(df: DataFrame, order: list[str], partitions: int | None = None,
                name: str = "rank") -> DataFrame:
    """1-based rank of every row in ascending ``order`` (keys must be unique and non-NULL).

    A window without a partition key would pull every row into one task.
    Instead rows are range-partitioned by ``order``, each range is numbered
    locally, and each range's offset comes from its row count; the offset table
    has one row per range, a bound fixed by ``partitions``.  The ranges come from a
    sample, so they are saved once: counts and numbers must see the same ones.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *[F.col(c) for c in order]) \
        .withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*[F.col(c) for c in order])))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def push_batch_plan(queue: DataFrame, n: int = 10000) -> DataFrame:
    """Batch number of every pending row: ceil(rank / n) in queue order."""
    ranked = global_rank(queue.where(is_pending()).select(*ORDER), ORDER)
    return ranked.select(*ORDER, F.ceil(F.col("rank") / F.lit(n)).cast("bigint").alias("batch_no"))


def latest_update_per_row(log: DataFrame) -> DataFrame:
    """Per (load_id, lead_id): the latest logged update reply and its queue status."""
    latest = latest_per_key(log, ORDER, ["logged_at", "request_id"], ["http_status", "body"])
    return latest.withColumn("status", classify_update(F.col("http_status"), F.col("body")))


def apply_push_results(queue: DataFrame, results: DataFrame) -> DataFrame:
    """Overwrite the status of queue rows with a result, even with NULL."""
    res = results.select(F.col("load_id").alias("_r_load"), F.col("lead_id").alias("_r_lead"),
                         F.col("status").alias("_r_status"), F.lit(True).alias("_matched"))
    joined = queue.join(res, (queue["load_id"] == res["_r_load"]) & (queue["lead_id"] == res["_r_lead"]),
                        "left")
    return joined.select(*[
        F.when(F.col("_matched").isNotNull(), F.col("_r_status")).otherwise(F.col(c)).alias(c)
        if c == "status" else F.col(c) for c in queue.columns])


def apply_push_log(queue: DataFrame, log: DataFrame) -> DataFrame:
    """Apply the latest logged update reply of each queue row."""
    return apply_push_results(queue, latest_update_per_row(log))


def failed_push_rows(queue: DataFrame) -> DataFrame:
    return queue.where(F.col("status").isin(ERROR, REQUEST_ERROR))


def unsent_rows(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Batch rows with no logged update reply yet."""
    return batch.join(log.select(*ORDER), ORDER, "left_anti").select(*batch.columns)
