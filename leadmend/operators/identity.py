"""Person identity across leads: connected clusters and likely e-mail typos.

Both avoid comparing all pairs within a group.  Clusters work on the bipartite
graph lead -- key (a normalised e-mail or a shared contact id), so a key held
by k leads costs k membership rows instead of k^2 edges.  Typo candidates are
found by equal one-character deletions of the local part, so only strings that
can be one edit apart ever meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmend.functions.text import strip


def normalised_email(column: Column) -> Column:
    """Outer white space removed, then lower-cased."""
    return F.lower(strip(column))


def identity_keys(lead: DataFrame) -> DataFrame:
    """(lead_id, key) memberships: normalised non-empty e-mail, and reference_id other than NULL or 0."""
    email = normalised_email(F.col("email"))
    by_email = lead.where(F.col("email").isNotNull() & (email != F.lit(""))) \
        .select("lead_id", F.concat(F.lit("e:"), email).alias("key"))
    by_contact = lead.where(F.col("reference_id").isNotNull() & (F.col("reference_id") != 0)) \
        .select("lead_id", F.concat(F.lit("r:"), F.col("reference_id").cast("string")).alias("key"))
    return by_email.unionByName(by_contact)


#: Rows of a saved step that one task reads.
_TASK_ROWS = 1_000_000


def _checkpoint(df: DataFrame) -> DataFrame:
    """Save ``df``.  Later rounds are small, so they get few tasks instead of many empty ones."""
    saved = df.checkpoint(eager=True)
    return saved.coalesce(max(1, -(-saved.count() // _TASK_ROWS)))


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` to the root of every tree, doubling the distance covered per step."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        parents = _checkpoint(parents.join(above, "parent", "left").select(
            "node", F.coalesce("_above", "parent").alias("parent"),
            (F.col("_above") < F.col("parent")).alias("_moved")))
        moved = parents.where("_moved").limit(1).count()
        parents = parents.drop("_moved")
        if not moved:
            return parents


def connected_labels(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    ``nodes`` has ``node``; ``memberships`` has ``node, key``; two nodes are
    connected when they share a key.  Each round hooks every node to the
    smallest node it shares a key with, follows the hooks to their roots and
    merges every tree into its root.  At least half of the nodes that still have
    neighbours vanish per round, so rounds grow with the logarithm of the graph,
    and the loop ends when no key joins different nodes.  Each step is
    checkpointed: a lost executor recomputes one step only.
    """
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    graph = memberships.select("node", "key").distinct()
    while True:
        graph = _checkpoint(graph)
        joined = graph.groupBy("key").agg(F.min("node").alias("_low"), F.max("node").alias("_high")) \
            .where(F.col("_low") < F.col("_high")).select("key", "_low")
        parents = _checkpoint(graph.join(joined, "key").groupBy("node").agg(F.min("_low").alias("parent")))
        if parents.isEmpty():
            return labels
        parents = _roots(parents)
        root_of_label = parents.select(F.col("node").alias("label"), F.col("parent").alias("_root"))
        labels = _checkpoint(labels.join(root_of_label, "label", "left").select(
            "node", F.coalesce("_root", "label").alias("label")))
        graph = graph.join(parents, "node").select(F.col("parent").alias("node"), "key").distinct()


def email_identity_clusters(lead: DataFrame) -> DataFrame:
    """One row per lead: cluster_id (smallest lead_id of its component) and the component size."""
    nodes = lead.select(F.col("lead_id").alias("node"))
    memberships = identity_keys(lead).select(F.col("lead_id").alias("node"), "key")
    labels = connected_labels(nodes, memberships)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("lead_id"), F.col("label").alias("cluster_id"),
                                              "size")


def _domain(email: Column) -> Column:
    """Text after the last '@' (the whole value when there is none)."""
    return F.substring_index(email, "@", -1)


def _local(email: Column) -> Column:
    """Text before the last '@' (empty when there is none), so local + '@' + domain is the e-mail."""
    return F.substring(email, F.lit(1), F.length(email) - F.length(_domain(email)) - 1)


#: Characters of the local part that may differ between the e-mails of one group.
STRETCH = 5


def deletion_keys(emails: DataFrame) -> DataFrame:
    """(email, rest, variant, position): the one-deletion variants of every e-mail's local part, grouped by ``rest``.

    Where two local parts are one edit apart, everything outside a stretch of
    ``STRETCH`` characters around the edit is equal.  So each e-mail is sent once
    per stretch to the task of its ``rest``, a hash of all the other characters,
    and its variants are made there instead of being sent.  Stretches are counted
    along the longer local part of a pair; ``size`` is its length, so an e-mail
    takes part with its own length and with one character more.  A stretch is
    short, so few e-mails have the same ``rest``, even among numbered addresses.

    ``position`` is the 1-based code point deleted, or 0 where the e-mail is the
    shorter one and stays whole.
    """
    local, domain = _local(F.col("email")), _domain(F.col("email"))
    size, start, position = F.col("size"), F.col("start"), F.col("position")
    end = F.least(start + STRETCH, size)
    stretches = (emails.select("email", F.explode(F.array(F.length(local), F.length(local) + 1)).alias("size")).where(size > 0)
                 .select("email", "size", F.explode(F.sequence(F.lit(0), size - 1, F.lit(STRETCH))).alias("start")))
    rest = F.xxhash64(domain, size, start, F.left(local, start), F.right(local, size - end))
    positions = F.when(size > F.length(local), F.array(F.lit(0))).otherwise(F.sequence(start + 1, end))
    variant = F.when(position == 0, local).otherwise(
        F.concat(F.substring(local, F.lit(1), position - 1), F.substring(local, position + 1, F.lit(1 << 30))))
    # Each task makes about three rows of every one it gets, so small partitions aren't merged by their size.
    tasks = int(emails.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (stretches.withColumn("rest", rest).repartition(tasks, "rest")
            .select("email", "rest", F.explode(positions).alias("position"))
            .select("email", "rest", F.concat(variant, F.lit("@"), domain).alias("variant"), "position"))


def one_edit_pairs(keys: DataFrame) -> DataFrame:
    """(email_a, email_b): different e-mails of one domain whose local parts are exactly one edit apart, in both orders.

    ``keys`` is a ``deletion_keys`` output.  Two different strings are one
    insertion, deletion or substitution apart exactly when they share a deletion
    variant where one side deleted nothing (the insertion) or both deleted the
    same position (the substitution); strings that share only variants with
    different deleted positions, such as a transposition, are two edits apart.
    So there is no edit-distance computation, and only strings that can be one
    edit apart ever meet.
    """
    sharing = Window.partitionBy("rest", "variant")
    shared = keys.withColumn("_sharing", F.count(F.lit(1)).over(sharing)).where(F.col("_sharing") > 1)
    met = shared.withColumn("_others", F.collect_list(F.struct("email", "position")).over(sharing)) \
        .select(F.col("email").alias("email_a"), "position", F.explode("_others").alias("_b"))
    one_edit = (F.col("position") == 0) | (F.col("_b.position") == 0) | (F.col("position") == F.col("_b.position"))
    return (met.where((F.col("email_a") != F.col("_b.email")) & one_edit)
            .select("email_a", F.col("_b.email").alias("email_b")).distinct())


def near_duplicate_emails(lead: DataFrame) -> DataFrame:
    """Pairs of distinct normalised e-mails of one domain whose local parts are one edit apart.

    E-mails with other than exactly one '@' are ignored.  Edits count code
    points, as Spark's string functions do.
    """
    emails = (lead.where(F.col("email").isNotNull()).select(normalised_email(F.col("email")).alias("email"))
              .distinct().where(F.size(F.split(F.col("email"), "@", -1)) == 2))
    pairs = one_edit_pairs(deletion_keys(emails)).where(F.col("email_a") < F.col("email_b"))
    return pairs.select("email_a", "email_b", _domain(F.col("email_a")).alias("domain"))
