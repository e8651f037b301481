"""Secret scan: single credentials by pattern, and multipart credentials by linking their parts.

Assigned secrets, access keys and long hexadecimal strings are reported wherever
they occur.  A mixed string of letters and digits, a client or user name, a temporary
access key or a service address is weak evidence alone; it is reported only when
complementary parts lie in the same scope, a stretch of ``SCOPE`` characters: a string
beside an identifier or address, an identifier beside a secret, and an address beside
both.  All steps are SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind -> (pattern, group whose length counts, least length, complementary part).  Order breaks ties of position.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{32,}", 0, 32, "secret"),
    "account": (r"""(?i)(?<![a-z0-9])(?:client_?id|user_?name|account_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[a-z0-9@._-]{3,}"""
                r"""|(?<![a-z0-9])(?-i:ASIA[A-Z0-9]{16,})""", 0, 10, "identifier"),
    "endpoint": (r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 10, "endpoint"),
}
BASE_KINDS = ("assign", "access", "hex")
#: Greatest distance in characters between the parts of one credential.
SCOPE = 200
MASK = "<secret>"


def _matches(kind: str) -> Column:
    """Per match of ``kind``, in order: characters before it since the last match, its length, and whether it counts."""
    pattern, group, least, _ = KINDS[kind]
    regex = F.lit(pattern)
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all("text", regex, F.lit(0)), F.length)
    sized = F.transform(F.regexp_extract_all("text", regex, F.lit(group)), lambda m: F.length(m) >= least)
    zipped = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(lengths)).alias("gap"), lengths.alias("len"), sized.alias("ok"))
    named = F.transform(zipped, lambda m: F.struct(
        F.lit(kind).alias("kind"), F.lit(list(KINDS).index(kind)).alias("rank"),
        m["gap"].alias("gap"), m["len"].alias("len"), m["ok"].alias("ok")))
    return F.when(F.col("text").rlike(pattern), named)


def credential_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, kind, rank, start, end) of every reported span, in code points, end exclusive.

    Spans of one kind are leftmost and do not overlap.  Repeated rows give their
    spans once.
    """
    docs = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.array(*[_matches(k) for k in KINDS]).alias("kinds"))
    found = found.select("doc_id", "text_hash", F.explode("kinds").alias("matches")) \
        .select("doc_id", "text_hash", F.posexplode("matches").alias("pos", "m")) \
        .select("doc_id", "text_hash", "pos", "m.*").dropDuplicates(["doc_id", "text_hash", "kind", "pos"])
    text = ["doc_id", "text_hash"]
    running = Window.partitionBy(*text, "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    spans = found.withColumn("end", F.sum(F.col("gap") + F.col("len")).over(running)).where("ok") \
        .withColumn("start", F.col("end") - F.col("len"))

    part = F.create_map(*[F.lit(x) for k, v in KINDS.items() for x in (k, v[3])])[F.col("kind")]
    order = Window.partitionBy(*text).orderBy("start", "rank")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    spans = spans.withColumn("part", part)

    def near(other: str) -> Column:
        """A part of the other sort ends or begins within the scope."""
        ends = F.max(F.when(F.col("part") == other, F.col("end"))).over(before)
        starts = F.min(F.when(F.col("part") == other, F.col("start"))).over(after)
        return F.coalesce(F.col("start") - ends <= SCOPE, F.lit(False)) | F.coalesce(starts - F.col("end") <= SCOPE, F.lit(False))

    # A mixed string inside another span is that span's value, not a part of its own; so is an identifier's value.
    def inside(*others: str) -> Column:
        ends = F.max(F.when(F.col("kind").isin(*others), F.col("end"))).over(before)
        starts = F.min(F.when(F.col("kind").isin(*others), F.col("start"))).over(after)
        return F.coalesce(ends > F.col("start"), F.lit(False)) | F.coalesce(starts < F.col("end"), F.lit(False))

    parts = spans.withColumns({"in_base": inside(*BASE_KINDS), "in_named": inside("account", "endpoint")}).where(
        F.col("kind").isin(*BASE_KINDS, "endpoint") | ~F.col("in_base") & ((F.col("kind") == "account") | ~F.col("in_named")))
    return parts.select(
        *text, "kind", "rank", "start", "end", near("identifier").alias("by_id"), near("secret").alias("by_secret"),
        near("endpoint").alias("by_endpoint")).where(
            F.col("kind").isin(*BASE_KINDS)
            | ((F.col("kind") == "opaque") & (F.col("by_id") | F.col("by_endpoint")))
            | ((F.col("kind") == "account") & F.col("by_secret"))
            | ((F.col("kind") == "endpoint") & F.col("by_id") & F.col("by_secret"))
        ).select(*text, "kind", "rank", "start", "end")


def scan_credentials(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: all its columns, and ``spans``, an array of (start, rank, end, kind) in text order.

    A text without a finding, or a null one, has an empty array.  A column of
    ``docs`` named spans is replaced.
    """
    spans = credential_spans(docs).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("_spans"))
    found = spans.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "_spans")
    kept = [c for c in docs.columns if c.lower() != "spans"]
    # The hash is a column of its own, so that a caller who doesn't need the text doesn't have it sent to the join.
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    return hashed.join(found, hashed["doc_id"].eqNullSafe(found["_id"]) & (hashed["_text_hash"] == found["_hash"]), "left") \
        .select(*[hashed[c] for c in kept], F.coalesce("_spans", F.expr(
            "cast(array() as array<struct<start:bigint,rank:int,end:bigint,kind:string>>)")).alias("spans"))


def mask_credentials(scanned: DataFrame) -> DataFrame:
    """``scan_credentials`` rows with every reported span of ``text`` replaced by a mask; overlapping spans share one."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))
    text = F.col("text")

    def step(acc: Column, span: Column) -> Column:
        between = F.substring(text, (acc["at"] + 1).cast("int"), (span["start"] - acc["at"]).cast("int"))
        return F.when(span["start"] >= acc["at"], F.struct(
            span["end"].alias("at"), F.concat(acc["done"], between, F.lit(MASK)).alias("done"))) \
            .otherwise(F.struct(F.greatest(acc["at"], span["end"]).alias("at"), acc["done"].alias("done")))

    masked = F.aggregate("spans", start, step, lambda acc: F.concat(
        acc["done"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))
    return scanned.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(text)).drop("spans")
