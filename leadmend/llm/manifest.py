"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Every row is a leaf.  The leaves of a language form a tree in order of doc_id,
and the roots of these trees form one more tree.  A row's proof holds the digests
beside its way up, so anyone with the published root can check a single row
without the others.

Proofs are found by pointer jumping.  Every inner node starts with the digests
beside it and a pointer to its parent.  Joining the nodes with themselves gives
each node the digests and the pointer of the one it points to, which doubles the
distance covered, until all point past the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmend.operators.queue import global_rank

#: Neighbouring nodes that share a parent.
FANOUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST_BYTES = 32
#: Trees are named after the rank of their first leaf, from 1; this one joins their roots.
_TOP = 0


def leaf_digest(values: dict[str, Column] | None = None) -> Column:
    """The digest of a row's ``LEAF_COLUMNS``, some replaced by ``values``: lowercase hex SHA-256.

    Each value is written as its length in UTF-8 bytes, a colon and its text; null
    is written as ``-``, so null, empty and "null" differ.
    """
    parts = []
    for name in LEAF_COLUMNS:
        value = (values or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to; it equals the published root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda below, beside: F.sha2(
        F.concat(_hex(beside["left"]), below, _hex(beside["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in ``proof``, from the leaf's neighbours up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda b: F.concat(_hex(b["left"]), _hex(b["right"]))), ""), 256)


def _grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the trees above ``nodes`` (tree, at, node, digest, row), where ``at`` counts from 0 in each tree.

    Returns the nodes below a root, each with its parent and the digests beside
    it, and the roots.
    """
    below, roots, level = None, None, 0
    while True:
        level += 1
        families = nodes.groupBy("tree", F.expr(f"at div {FANOUT}").alias("at")).agg(
            F.array_sort(F.collect_list(F.struct("at", "node", "digest", "row"))).alias("children")).checkpoint()
        alone = (F.col("at") == 0) & (F.size("children") == 1)
        found = families.where(alone).select("tree", F.explode("children").alias("child")).select("tree", "child.*")
        roots = found if roots is None else roots.unionByName(found)
        parents = families.where(~alone).select(
            "tree", "at", F.struct("tree", F.lit(level).alias("level"), "at").alias("node"), "children",
            F.array_join(F.transform("children", lambda c: _hex(c["digest"])), "").alias("run"))
        run, before = F.unhex("run"), F.col("place") * _DIGEST_BYTES
        linked = parents.select("run", F.col("node").alias("parent"), F.posexplode("children").alias("place", "child")).select(
            "child.*", "parent", F.struct(
                F.substring(run, F.lit(1), before).alias("left"),
                F.substring(run, before + _DIGEST_BYTES + 1, F.lit(FANOUT * _DIGEST_BYTES)).alias("right")).alias("beside"))
        below = linked if below is None else below.unionByName(linked)
        if parents.isEmpty():
            return below, roots
        nodes = parents.select("tree", "at", "node", F.unhex(F.sha2("run", 256)).alias("digest"),
                               F.lit(None).cast(nodes.schema["row"].dataType).alias("row"))


def _jump(nodes: DataFrame) -> DataFrame:
    """Extend every proof of (node, ancestor, proof, subroot) until it passes the root."""
    while True:
        nodes = nodes.checkpoint()
        if nodes.where(F.col("ancestor").isNotNull()).isEmpty():
            return nodes.drop("ancestor")
        above = nodes.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("_next"),
                             F.col("proof").alias("_proof"), F.col("subroot").alias("_subroot"))
        nodes = nodes.join(above, "ancestor", "left").select(
            "node", F.col("_next").alias("ancestor"), _followed_by("proof", "_proof"),
            F.coalesce("subroot", "_subroot").alias("subroot"))


def _followed_by(proof: str, rest: str) -> Column:
    return F.when(F.col(rest).isNull(), F.col(proof)).otherwise(F.concat(proof, rest)).alias("proof")


def merkle_manifest(docs: DataFrame, observed: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, observed) for every row of ``docs`` with the ``LEAF_COLUMNS``.

    ``leaf`` is the row's digest, ``subroot`` that of its language and ``root``
    that of the dataset.  ``proof`` lists, from the bottom up, the digests left and
    right of the row's way to the root, in binary.  ``observed`` is any text made
    from the row, for instance a digest to check; without it the column is null.

    Leaves ascend by doc_id within a language, null first, and languages by their
    UTF-8 bytes, null first.  Rows that share a doc_id follow by digest, and every
    repeated row has a proof of its own.  An empty table gives an empty result.
    Other columns are ignored.  Only digests are shuffled, never texts.
    """
    observed = F.lit(None) if observed is None else observed
    leaves = docs.select("lang", "doc_id", F.unhex(leaf_digest()).alias("digest"), observed.cast("string").alias("observed"),
                         F.monotonically_increasing_id().alias("position"))  # parts even equal rows
    ranked = global_rank(leaves, ["lang", "doc_id", "digest", "position"])
    first = ranked.groupBy("lang").agg(F.min("rank").alias("tree")).withColumnRenamed("lang", "_lang")
    at = F.col("rank") - F.col("tree")
    below, subroots = _grow(ranked.join(first, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "tree", at.alias("at"), F.struct("tree", F.lit(0).alias("level"), at.alias("at")).alias("node"), "digest",
        F.struct("doc_id", "observed").alias("row")))
    ordered = global_rank(subroots.select("tree", "node", "digest", "row"), ["tree"])
    joined, roots = _grow(ordered.select(F.lit(_TOP).cast("bigint").alias("tree"), (F.col("rank") - 1).alias("at"),
                                         "node", "digest", "row"))
    root = roots.select(F.lower(F.hex("digest"))).first()

    alone = roots.select("node", "digest", "row", F.lit(None).cast(below.schema["parent"].dataType).alias("parent"),
                         F.lit(None).cast(below.schema["beside"].dataType).alias("beside"))
    upper = joined.select(*alone.columns).unionByName(alone)
    nodes = below.select(*alone.columns, F.lit(None).cast("binary").alias("subroot")).unionByName(
        upper.withColumn("subroot", F.when(F.col("node.tree") != _TOP, F.col("digest")))) \
        .withColumn("proof", F.array_compact(F.array("beside")))
    is_leaf = F.col("row").isNotNull()
    above = _jump(nodes.where(~is_leaf).select("node", F.col("parent").alias("ancestor"), "proof", "subroot"))
    above = above.select(F.col("node").alias("parent"), F.col("proof").alias("_proof"), F.col("subroot").alias("_subroot"))
    return nodes.where(is_leaf).join(above, "parent", "left").select(
        "row.doc_id", _hex(F.col("digest")).alias("leaf"), _hex(F.coalesce("subroot", "_subroot")).alias("subroot"),
        F.lit(root[0] if root else None).alias("root"), _followed_by("proof", "_proof"), "row.observed")
