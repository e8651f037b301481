"""Top-k search against scores computed directly from the formula.  All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from leadmend.llm import ranked_search
from leadmend.llm.ranked_search import ranked_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def best_by_formula(docs, items, k):
    counts = [(i, c) for i, t in docs if (c := count_terms(t))]
    n_docs, all_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            load = 25 + (75 * sum(c.values()) * n_docs) // all_terms
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * ((10**9 * c[w]) // (1000 * c[w] + 8 * load)) for w, n in count_terms(text).items() if w in c)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_search_matches_the_formula(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    monkeypatch.setattr(ranked_search, "POSTINGS", 300)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Été", "été", "İ", "x-y_z", "3.14", " "]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 400])))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (7, docs[7][1]), (900, docs[8][1]), (901, docs[8][1])]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(40)] + [(50, None), (51, "absent")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int")
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    assert sorted(tuple(r) for r in ranked_documents(table, queries, 5).collect()) == best_by_formula(docs, items, 5)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK_BYTES", 200)
    assert sorted(tuple(r) for r in ranked_documents(table, queries, 5).collect()) == best_by_formula(docs, items, 5)
    assert ranked_documents(table.limit(0), queries).count() == ranked_documents(table, queries.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_long_texts_are_cut_between_terms(monkeypatch, size):
    monkeypatch.setattr(ranked_search, "_SLICE_BYTES", size)
    text = "One, two; été" + "a" * 200 + " 3"
    assert [w.decode() for words in terms_of(text) for w in words] == ["one", "two", "été" + "a" * 200, "3"]
