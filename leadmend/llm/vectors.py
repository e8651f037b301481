"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by its nearest reference vectors (pivots) in order.
Pivots lie apart, so the members of a group of near copies name the same ones,
however large the group is.  Inverted lists hold, per pivot, the vectors that name it; vectors that share a
pivot meet there and are verified by their cosine.  Equal vectors are indexed
once with their number, and long lists are compared in bounded blocks that
return counts and one root per vector instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmend.operators.identity import connected_labels

#: Pivots per square root of the number of vectors, their bounds, and how many describe a vector.
PIVOTS_PER_ROOT, FEWEST_PIVOTS, MOST_PIVOTS, NEAREST = 4, 16, 4096, 10
#: Pivots have a cosine below this to each other.
APART = 0.8
#: Expected vectors per block of an inverted list.
BLOCK = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow or underflow in the norm
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _lying_apart(sample: np.ndarray) -> np.ndarray:
    """The vectors of ``sample``, in order, that are not close to one kept before."""
    kept = np.empty_like(sample)
    n = 0
    for vector in sample:
        if not (kept[:n] @ vector >= APART).any():
            kept[n] = vector
            n += 1
    return kept[:n]


def _nearest_pivots(x: np.ndarray, pivots: np.ndarray, least: float) -> np.ndarray:
    """The ``NEAREST`` pivots of each vector; only the first, repeated, where all its links have the same first pivot.

    A link lies within the angle of cosine ``least``.  It can have another first
    pivot only if the plane halfway between the two pivots is as near as that.
    """
    cosines = x @ pivots.T
    near = np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST]
    first = near[:, :1]
    between = np.sqrt(np.maximum(2 - 2 * pivots[first[:, 0]] @ pivots.T, 0))
    far = np.take_along_axis(cosines, first, axis=1) - cosines > (1 - max(least, 0.0) ** 2) ** 0.5 * between + 1e-9
    np.put_along_axis(far, first, True, axis=1)
    return np.where(far.all(axis=1, keepdims=True), first, near)


def _links_in_block(least: float):
    """Links between the two sides of one block pair of an inverted list, as (class, links, root)."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, i, j = key
        rows = rows.sort_values("class", ignore_index=True)
        x, ids, copies = _unit(rows["vector"]), rows["class"].to_numpy(), rows["copies"].to_numpy()
        nearest = np.stack(rows["pivots"].to_numpy())
        side = rows["part"].to_numpy()
        left, right = np.flatnonzero(side == i), np.flatnonzero(side == j)
        a, b = np.nonzero(x[left] @ x[right].T >= least)
        a, b = left[a], right[b]
        if i == j:
            a, b = a[a < b], b[a < b]
        # Two vectors may share several pivots; only the list of the first shared one reports the link.
        single = (nearest == nearest[:, :1]).all(axis=1)
        mine = single[a] | single[b]
        several = np.flatnonzero(~mine)
        for at in range(0, len(several), 50_000):
            pairs = several[at:at + 50_000]
            p, q = nearest[a[pairs]], nearest[b[pairs]]
            shared = (p[:, :, None] == q[:, None, :]).any(axis=2)
            mine[pairs] = np.where(shared, p, np.iinfo(p.dtype).max).min(axis=1) == pivot
        a, b = a[mine], b[mine]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = np.arange(len(ids))
        while True:
            low = np.minimum(root[a], root[b])
            if (root[a] == low).all() and (root[b] == low).all():
                break
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
        linked = links > 0
        return pd.DataFrame({"class": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors are linked at a cosine of ``least`` or more, in double precision;
    ``component_id`` is the smallest vec_id reachable by links.  Null, empty and
    zero vectors and those with null or non-finite components have no links.
    Only vectors of equal length are compared.  Repeated rows are vectors of
    their own.  The pivots are a sample of at most ``MOST_PIVOTS`` vectors; every
    vector is indexed.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    rows = vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), value).alias("vector")) \
        .withColumn("class", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))).checkpoint()
    classes = rows.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")) \
        .withColumn("dims", F.size("vector")).checkpoint()
    linked = None
    for dims, n in [(r["dims"], r["count"]) for r in classes.groupBy("dims").count().collect()]:
        wanted = int(min(max(PIVOTS_PER_ROOT * n ** 0.5, FEWEST_PIVOTS), MOST_PIVOTS))
        same = classes.where(F.col("dims") == dims)
        sample = same.orderBy(F.xxhash64("class"), "class").limit(wanted).select("vector").toPandas()
        pivots = vectors.sparkSession.sparkContext.broadcast(_lying_apart(_unit(sample["vector"])))

        def describe(batches: Iterator[pd.DataFrame], pivots=pivots) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    part = batch.iloc[at:at + 1000]
                    near = _nearest_pivots(_unit(part["vector"]), pivots.value, least)
                    yield part.assign(pivots=list(near.astype(np.int64)))

        described = same.select("class", "vector", "copies").mapInPandas(
            describe, "class bigint, vector array<double>, copies bigint, pivots array<bigint>").checkpoint()
        named = F.explode(F.array_distinct("pivots"))
        lists = described.select("class", named.alias("pivot"))
        loads = lists.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
        part = F.pmod(F.xxhash64("class", F.lit(1)), F.col("parts"))
        other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
        placed = described.withColumn("pivot", named).join(F.broadcast(loads), "pivot") \
            .withColumn("part", part).withColumn("other", other)
        found = placed.withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")) \
            .groupBy("pivot", "i", "j").applyInPandas(_links_in_block(least), "class bigint, links bigint, root bigint").checkpoint()
        linked = found if linked is None else linked.unionByName(found)
    if linked is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    labels = connected_labels(classes.select(F.col("class").alias("node")),
                              linked.select(F.col("class").alias("node"), F.col("root").alias("key")))
    links = linked.groupBy("class").agg(F.sum("links").alias("links"))
    labelled = classes.select("class", "copies", "first_id").join(labels.withColumnRenamed("node", "class"), "class")
    lowest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(lowest, "label").join(links, "class", "left").select(
        "class", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "class").join(found, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
