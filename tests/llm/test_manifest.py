"""The dataset manifest against a tree built by hand.  All rows are made up for the test."""

from hashlib import sha256

from pyspark.sql import functions as F

from leadmend.llm.manifest import folded_root, leaf_digest, merkle_manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, row string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(leaves):
    """The root above ``leaves`` and, for each, the digests beside its way up."""
    nodes, beside = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for a in range(0, len(nodes), 8):
            run = nodes[a:a + 8]
            for j, (_, members) in enumerate(run):
                for i in members:
                    beside[i] += [d for k, (d, _) in enumerate(run) if k != j]
            above.append((digest("".join(d for d, _ in run)), [i for _, members in run for i in members]))
        nodes = above
    return nodes[0][0], beside


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    leaves = {v: [d for _, d in sorted((r[0], leaf(r)) for r in rows if r[2] == v)] for v in langs}
    trees = {v: tree(leaves[v]) for v in langs}
    root, beside = tree([trees[v][0] for v in langs])
    return sorted((d, trees[v][0], root, digest("".join(own + top)))
                  for v, top in zip(langs, beside, strict=True) for d, own in zip(leaves[v], trees[v][1], strict=True))


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    lowered = leaf_digest({"text": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))})
    found = merkle_manifest(docs, lowered).select("*", proof_digest(F.col("proof")).alias("path"),
                                                  folded_root(F.col("observed"), F.col("proof")).alias("folded")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.path) for r in found) == expected(rows)
    changed = {r[0] for r in rows if r[0] % 2 == 0 and r[4] and r[4] != r[4].lower()}
    assert all((r.folded == r.root) == (r.doc_id not in changed) for r in found)


def test_manifest_of_many_languages(spark):
    rows = [(i, None if i % 5 else "s", ["en", "en", "en", None, "é", "z"][i % 6] if i < 100 else "en", i, "Text é" if i % 3 else None)
            for i in range(3, 170)]
    rows += [(1000 + i, "s", f"l{i}", 0, "") for i in range(9)] + [(5, "s", "en", 1, "same"), (5, "s", "en", 1, "same")]
    check(spark, rows)


def test_manifest_of_one_language_and_of_one_row(spark):
    check(spark, [(i, "s", "en", 1, "A") for i in range(9)])
    check(spark, [(1, None, None, None, None)])
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
