"""Near-duplicate documents: a Jaccard join over word shingles by a token-group matrix.

Texts with equal shingle sets form one class, and all later work is on classes.
Classes that agree on a band of min-hashes may be similar, and each joins one group
with others that agree on most bands.  A group is stored as a matrix of its
members and the union of their shingles.  Large groups are cut into parts of
bounded size, and the group's leader takes part in each, which ties them together.

First every part is compared within itself.  Classes that agree on a band may still be
apart, mostly because they share a widespread passage and little else.  Two similar
sets must also share one of their rarest shingles, so only classes that do are
compared further: the smaller side asks the other's groups, and opens a group only
when its overlap with that group's union could reach the similarity asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmend.llm.id_marks import with_marks
from leadmend.llm.shingles import shingle_sets
from leadmend.operators.identity import connected_labels

#: A pair at Jaccard 0.8 shares no band with probability (1 - 0.8**4) ** 28, under one in two million.
BANDS, BAND_ROWS = 28, 4
#: Expected members per stored group and queries per comparison block.
GROUP_SIZE, QUERY_BLOCK = 64, 512
#: Counters that rank shingles by frequency.
COUNTERS = 1 << 18

_RNG = np.random.default_rng(7)
_MULTIPLIERS = _RNG.integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _RNG.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)
_BAND_FACTORS = _RNG.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = 2048


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band: a hash of the band's min-hashes and its number."""
    low = np.full(len(_MASKS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), _CHUNK):
        part = (shingles[at:at + _CHUNK] ^ _MASKS[:, None]) * _MULTIPLIERS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    low ^= low >> np.uint64(29)
    return (low.reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)


def _class_id(shingles: np.ndarray) -> int:
    """Equal for equal sets; two different sets collide with probability 2**-64."""
    spread = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return int((spread ^ (spread >> np.uint64(28))).sum(dtype=np.uint64).astype(np.int64))


def _describe(width: int, with_sets: bool):
    """Arrow batches of (doc_id, text) to (doc_id, n_shingles, class) and the bands or the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                counts, classes, arrays = [], [], []
                for shingles in shingle_sets(part.column(1), width):
                    counts.append(len(shingles))
                    classes.append(_class_id(shingles) if len(shingles) else None)
                    arrays.append((shingles if with_sets else _band_keys(shingles)).view(np.int64)
                                  if len(shingles) else np.empty(0, dtype=np.int64))
                offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(classes, pa.int64()), values],
                    ["doc_id", "n_shingles", "class", "hashes"])

    return run


_DESCRIBED = "doc_id bigint, n_shingles bigint, class bigint, hashes array<bigint>"


def _similar(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


def _matrix(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The union of ``sets``, and which of its shingles (rows) each set (column) holds."""
    union, row = np.unique(np.concatenate(sets), return_inverse=True)
    matrix = np.zeros((len(union), len(sets)), dtype=np.float32)
    matrix[row, np.repeat(np.arange(len(sets)), [len(x) for x in sets])] = 1
    return union, matrix


def _components(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(node, key) for the members of one part that are linked with others: a key for each component."""
    sizes = np.array([len(x) for x in sets])
    if len(sets) == 2:
        common = np.intersect1d(*sets, assume_unique=True).size
        return [(i, ids[0]) for i in ids] if _similar(common, *sizes, percent) else []
    _, matrix = _matrix(sets)
    common = np.rint(matrix.T @ matrix).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    key = np.arange(len(ids))
    while True:
        lower = np.where(linked, key, len(ids)).min(axis=1)
        if (lower == key).all():
            return [(i, ids[k]) for i, k, n in zip(ids, key, linked.sum(axis=1), strict=True) if n > 1]
        key = lower


def _compare_within(percent: int):
    """Batches of (group, class, hashes), sorted by group, to the links (node, key) inside each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []
        for batch in batches:
            found = []
            for i, (own, node) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                if own != group:
                    found += _components(ids, sets, percent) if len(ids) > 1 else []
                    group, ids, sets = own, [], []
                ids.append(node)
                sets.append(batch.column(2)[i].values.to_numpy().copy())  # the batch itself can be freed
            yield _links(found)
        yield _links(_components(ids, sets, percent) if len(ids) > 1 else [])

    return run


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], pa.int64()) for n in (0, 1)], ["node", "key"])


def _rarest(percent: int, counts: np.ndarray):
    """Batches of (class, label, hashes) to (class, label, shingle) for the rarest shingles of each set.

    Two sets of at least ``percent`` similarity share one of these, whatever order
    ranks the shingles, as long as all sets use the same.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [np.empty(0, dtype=np.int64)]
            for hashes in batch.column(2):
                own = hashes.values.to_numpy()
                kept = len(own) - -(-percent * len(own) // 100) + 1
                rare.append(own[np.lexsort((own, counts[own % len(counts)]))[:kept]])
            at = np.repeat(np.arange(batch.num_rows), [len(r) for r in rare[1:]])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                                              pa.array(np.concatenate(rare))], ["class", "label", "shingle"])

    return run


def _open_groups(percent: int):
    """Compare one block of query classes with one group, opening it only for queries the union lets through."""

    def run(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(queries):
            ids, labels, sets = members["class"].to_numpy(), members["label"].to_numpy(), list(members["hashes"])
            sizes = np.array([len(x) for x in sets])
            union, matrix = _matrix(sets)
            for node, label, query in zip(queries["query"], queries["query_label"], queries["query_hashes"], strict=True):
                at = np.minimum(np.searchsorted(union, query), len(union) - 1)
                inside = at[union[at] == query]
                if 100 * len(inside) < percent * max(len(query), sizes.min()):
                    continue
                common = np.rint(matrix[inside].sum(axis=0)).astype(np.int64)
                similar = 100 * common >= percent * (len(query) + sizes - common)
                found += [(node, member) for member in ids[similar & (labels != label)]]  # the others are known to be linked
        return pd.DataFrame(found, columns=["node", "key"], dtype="int64")

    return run


def _with_sets(wanted: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``wanted`` (class, first_doc, ...) with ``hashes``, each class's shingles, read again from its first document.

    The sets are about as large as the texts, so they are made where they are needed and only the wanted ones are moved.
    """
    wanted = wanted.checkpoint()
    texts = with_marks(docs, wanted.select(F.col("first_doc").alias("doc_id"))).where("marked").select("doc_id", "text")
    sets = texts.mapInArrow(_describe(width, with_sets=True), _DESCRIBED).select("class", F.col("doc_id").alias("first_doc"), "hashes")
    return wanted.join(sets, ["class", "first_doc"]).drop("first_doc")


def _labels(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(class, label): the component of every class under links (node, key)."""
    own = links.select(F.col("key").alias("node"), "key")
    nodes = classes.select(F.col("class").alias("node"))
    return connected_labels(nodes, links.unionByName(own)).select(F.col("node").alias("class"), "label")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  Two documents are linked when their sets of ``width``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is
    the smallest doc_id reachable by links.  A text with fewer words is one
    shingle; null and empty texts have none and stay alone.  Repeated rows are
    each returned; a row without doc_id is linked only with exact copies.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = docs.mapInArrow(_describe(width, with_sets=False), _DESCRIBED).checkpoint()
    classes = described.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.min("doc_id").alias("first_doc"), F.first("hashes").alias("bands")).checkpoint()

    bands = classes.select("class", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    shared = bands.join(buckets, "band").checkpoint()
    # The leader is the class that agrees with the most others over all bands: in a group of copies, the one nearest to all.
    central = shared.groupBy("class").agg(F.sum("members").alias("agreement"))
    leaders = shared.select("band", "class").join(central, "class").groupBy("band").agg(
        F.max(F.struct("agreement", "class")).alias("leader"))

    # Each class joins the group of the most central leader it shares a band with, in a part of bounded size.
    homes = shared.select("band", "class").join(leaders, "band").groupBy("class").agg(F.max("leader")["class"].alias("home"))
    sizes = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / GROUP_SIZE).alias("parts"))
    homes = homes.join(sizes, "home").select("class", "home", F.pmod(F.xxhash64("class"), F.col("parts")).alias("part")).checkpoint()
    visits = homes.select(F.col("home").alias("class"), "home", "part").distinct()
    first_docs = classes.select("class", "first_doc")
    links = _with_sets(homes.unionByName(visits).distinct().join(first_docs, "class"), docs, width) \
        .repartition("home", "part").sortWithinPartitions("home", "part") \
        .select(F.struct("home", "part").alias("group"), "class", "hashes") \
        .mapInArrow(_compare_within(percent), "node bigint, key bigint").checkpoint()
    labels = _labels(classes, links)

    open_buckets = shared.select("class", "band").join(labels, "class")
    mixed = open_buckets.groupBy("band").agg(F.min("label").alias("_low"), F.max("label").alias("_high")) \
        .where(F.col("_low") < F.col("_high")).select("band")
    contested = open_buckets.join(mixed, "band", "left_semi").select("class", "label").distinct().join(first_docs, "class")
    contested = _with_sets(contested, docs, width).checkpoint()
    sets = contested.select("class", "hashes")
    # Shingles are ranked by how often their remainder occurs, so the table of counts has a fixed size.
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for at, n in contested.select(F.explode("hashes").alias("h")).groupBy(F.pmod("h", F.lit(COUNTERS)).alias("at")).count().collect():
        counts[at] = n
    rare = contested.select("class", "label", "hashes").mapInArrow(
        _rarest(percent, counts), "class bigint, label bigint, shingle bigint").checkpoint()
    shared_by_more = rare.groupBy("shingle").agg(F.min("label").alias("_low"), F.max("label").alias("_high")) \
        .where(F.col("_low") < F.col("_high")).select("shingle")
    rest = rare.join(shared_by_more, "shingle", "left_semi").checkpoint()
    ranks = rest.select("class", "label").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("_size")) \
        .select("label", F.struct("_size", "label").alias("rank"))
    homes = rest.select("class", "label").distinct().join(homes, "class").join(ranks, "label").select(
        "class", "label", "rank", F.struct("home", "part").alias("group")).checkpoint()
    placed = rest.select("shingle", "class").join(homes.select("class", "label", "rank", "group.home"), "class")
    # Of two components the smaller one asks, so the many members of a large one are only asked.
    asked = placed.groupBy("shingle", "home").agg(F.max("rank").alias("highest"))
    opened = placed.select("shingle", "class", "label", "rank").join(asked, "shingle").where(F.col("rank") < F.col("highest")) \
        .select("class", "label", "rank", "home").distinct()
    parts = homes.groupBy("group").agg(F.max("rank").alias("highest")).select("group", "group.home", "highest")
    opened = opened.join(parts, "home").where(F.col("rank") < F.col("highest")).select("class", "label", "group").checkpoint()
    loads = opened.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("blocks"))
    queries = opened.join(loads, "group").join(sets, "class").select(
        "group", F.pmod(F.xxhash64("class", F.lit(1)), F.col("blocks")).alias("block"),
        F.col("class").alias("query"), F.col("label").alias("query_label"), F.col("hashes").alias("query_hashes"))
    members = homes.join(loads, "group").join(sets, "class").select(
        "group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "class", "label", "hashes")
    key = ["group", "block"]
    more = members.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(
        _open_groups(percent), "node bigint, key bigint").checkpoint()
    if not more.isEmpty():
        labels = _labels(classes, links.unionByName(more))

    labelled = classes.select("class", "first_doc").join(labels, "class")
    lowest = labelled.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    found = labelled.join(lowest, "label").select("class", "component_id")
    return described.select("doc_id", "n_shingles", "class").join(found, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
