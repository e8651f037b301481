"""Near-duplicate texts and vectors against brute force.  All texts and vectors are made up for the test."""

import random
from itertools import combinations

import numpy as np

from leadmend.llm.shingle_groups import near_duplicate_groups
from leadmend.llm.vectors import near_duplicate_vectors


def components(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_text_groups_match_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    texts = [None, "", "  ", "one two", "One\ttwo", "one two three"]
    for _ in range(90):  # copies of one text, many of them near the limit of similarity
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(120)] = "changed" + str(rng.randrange(10**6))
        texts.append(" ".join(words))
    texts += texts[-3:]
    rows = list(enumerate(texts))
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    expected = components(sets, links)
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(60, 16))]
    vectors += [(np.array(vectors[i % 4]) + rng.normal(size=16) * 0.1).tolist() for i in range(40)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [], [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    x = np.array(vectors[:102])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(102), 2) if x[a] @ x[b] >= 0.9]
    root = components(range(len(vectors)), links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(vectors))
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df).collect()}
    assert found == {i: (degree[i], root[i], root[i] == i) for i in range(len(vectors))}
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_large_group_of_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    x = np.vstack([centre + rng.normal(size=(2500, 64)) * 0.2, rng.normal(size=(500, 64))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(rows).agg({"n_links": "sum"}).first()[0]
    links = (x @ x.T >= 0.9).sum() - len(x)
    print(f"{found} of {links} links")
    assert 0.9 * links <= found <= links
