"""Exact top-k search: the documents that score highest for each of many query texts.

A document is a vector with one impact for each query term in it, and its score
is the inner product with the query's vector.  Vectors are ordered by length and
cut into buckets.  By the Cauchy-Schwarz inequality no score in a bucket exceeds
the product of its longest vector and the query, so most buckets of short vectors
are skipped.  Inside a bucket, the query's heaviest coordinates and the length of
what remains bound each document's score.  Only documents that could still enter
the top k are scored, in integers.

Both vectors carry the square root of a term's weight.  This leaves the product as
it is, and keeps frequent terms from making every document look long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of query texts searched for in one pass over the documents; only a longer single text exceeds it.
QUERY_BLOCK_BYTES = 4 << 20
#: Documents in a bucket, and postings held at a time by a task.
BUCKET, POSTINGS = 1024, 4_000_000
#: Share of a query's squared length that its focus coordinates hold.
FOCUS = 0.7
_SLICE_BYTES = 1 << 20
_NO_ID = np.iinfo(np.int64).min

#: ASCII digits, ASCII letters in lower case and all bytes of other characters form terms; the rest parts them.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of ``text`` in order, in lists of bounded size."""
    data, at = text.encode(), 0
    while at < len(data):
        part = data[at:at + _SLICE_BYTES].translate(_TERM_BYTES)
        to = at + len(part)
        while to < len(data) and _TERM_BYTES[data[to]] != 0x20:  # never cut a term
            more = data[to:to + 64].translate(_TERM_BYTES).partition(b" ")[0]
            part, to = part + more, to + len(more)
        yield part.split()
        at = to


def _describe(vocabulary: dict[bytes, int]):
    """Arrow batches of (doc_id, text) to (doc_id, n_terms, terms, counts), with the terms in ``vocabulary`` only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
            for text in batch.column(1):
                found, n = [np.empty(0, np.int32)], 0
                for words in terms_of(text.as_py() or ""):
                    n += len(words)
                    ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                    found.append(ids[ids >= 0])
                ids, tf = np.unique(np.concatenate(found), return_counts=True)
                sizes.append(n)
                terms.append(ids)
                counts.append(tf.astype(np.int32))
            offsets = pa.array(np.cumsum([len(t) for t in terms]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(offsets, np.concatenate(c))
                                                                 for c in (terms, counts))],
                ["doc_id", "n_terms", "terms", "counts"])

    return run


class _Query:
    """One query's coordinates, and the best documents found for it so far."""

    def __init__(self, item_id: int | None, counts: dict[int, int], weights: np.ndarray, k: int) -> None:
        self.item_id, self.k = item_id, k
        terms = np.array(list(counts), dtype=np.int64)
        repeats = np.array(list(counts.values()), dtype=np.int64)
        coordinates = repeats * np.sqrt(weights[terms])
        order = np.argsort(-coordinates, kind="stable")
        squares = np.cumsum(coordinates[order] ** 2)
        self.length = float(np.sqrt(squares[-1]))
        focus = order[:np.searchsorted(squares, FOCUS * squares[-1]) + 1]
        self.focus, self.coordinates = terms[focus], coordinates[focus]
        self.rest = float(np.sqrt(max(0.0, squares[-1] - squares[len(focus) - 1])))
        by_term = np.argsort(terms)
        self.terms, self.factors = terms[by_term], (repeats * weights[terms])[by_term]
        self.docs, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)
        self.least = 1  # the lowest score that still counts

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        docs, scores = np.concatenate([self.docs, docs[good]]), np.concatenate([self.scores, scores[good]])
        best = np.lexsort((docs, -scores))[:self.k]
        self.docs, self.scores = docs[best], scores[best]
        if len(best) == self.k:
            self.least = int(self.scores[-1])


class _Bucket:
    """Documents of similar length, with their postings by document and by term."""

    def __init__(self, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
                 values: np.ndarray, lengths: np.ndarray) -> None:
        self.docs, self.starts, self.sizes, self.lengths = docs, starts, sizes, lengths
        self.terms, self.impacts = terms, impacts  # of all documents; ``starts`` and ``sizes`` find those in the bucket
        at = _ranges(starts, sizes)
        order = np.argsort(terms[at], kind="stable")
        self.by_term, self.values = terms[at][order], values[at][order]
        self.owner = np.repeat(np.arange(len(docs)), sizes)[order]

    def candidates(self, query: _Query) -> np.ndarray:
        """The documents whose score could reach ``query.least``."""
        first = np.searchsorted(self.by_term, query.focus)
        sizes = np.searchsorted(self.by_term, query.focus, side="right") - first
        at = _ranges(first, sizes)
        value, owner = self.values[at], self.owner[at]
        seen = np.bincount(owner, value * np.repeat(query.coordinates, sizes), len(self.docs))
        covered = np.bincount(owner, value * value, len(self.docs))
        bound = seen + query.rest * np.sqrt(np.maximum(self.lengths ** 2 - covered, 0.0))
        return np.flatnonzero(bound * (1 + 1e-9) + 1 >= query.least)  # the margin covers rounding

    def score(self, query: _Query, chosen: np.ndarray) -> np.ndarray:
        sizes = self.sizes[chosen]
        at = _ranges(self.starts[chosen], sizes)
        terms = self.terms[at]
        place = np.minimum(np.searchsorted(query.terms, terms), len(query.terms) - 1)
        parts = np.where(query.terms[place] == terms, query.factors[place] * self.impacts[at], 0)
        totals = np.concatenate([[0], np.cumsum(parts)])
        ends = np.cumsum(sizes)
        return totals[ends] - totals[ends - sizes]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of every range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _search(items: list[tuple[int | None, dict[int, int]]], weights: np.ndarray, n_docs: int, all_terms: int, k: int):
    """Batches of described documents to the ``k`` best (item_id, doc_id, score) of each item among a task's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [q for item, counts in items if (q := _Query(item, counts, weights, k)).length > 0]
        root = np.sqrt(weights)
        for batch in batches:
            docs = batch.column(0).fill_null(_NO_ID).to_numpy()
            load = 25 + (75 * batch.column(1).to_numpy() * n_docs) // all_terms
            bounds = batch.column(2).offsets.to_numpy().astype(np.int64)
            row = 0
            while row < len(docs):
                to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + POSTINGS, side="right")) - 1)
                part = slice(bounds[row] - bounds[0], bounds[to] - bounds[0])
                terms = batch.column(2).flatten().to_numpy()[part]
                tf = batch.column(3).flatten().to_numpy()[part].astype(np.int64)
                starts, sizes = bounds[row:to] - bounds[row], np.diff(bounds[row:to + 1])
                impacts = (1_000_000_000 * tf) // (1000 * tf + 8 * np.repeat(load[row:to], sizes))
                values = impacts * root[terms]
                squares = np.concatenate([[0.0], np.cumsum(values * values)])
                # The last term outweighs the rounding of the running sum, so no length is too small.
                lengths = np.sqrt(np.maximum(squares[starts + sizes] - squares[starts], 0.0)) + 1e-6 * np.sqrt(squares[-1])
                _search_part(queries, docs[row:to], starts, sizes, terms, impacts, values, lengths)
                row = to
        for q in queries:
            if len(q.docs):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([q.item_id] * len(q.docs), pa.int64()), pa.array(q.docs, mask=q.docs == _NO_ID), pa.array(q.scores)],
                    ["item_id", "doc_id", "score"])

    return run


def _search_part(queries: list[_Query], docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, terms: np.ndarray,
                 impacts: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> None:
    """Offer each query the documents that may be among its best, longest vectors first."""
    order, active = np.argsort(-lengths, kind="stable"), queries
    for at in range(0, len(order), BUCKET):
        rows = order[at:at + BUCKET]
        active = [q for q in active if q.length * lengths[rows[0]] * (1 + 1e-9) >= q.least]
        if not active:
            return
        bucket = _Bucket(docs[rows], starts[rows], sizes[rows], terms, impacts, values, lengths[rows])
        for q in active:
            chosen = bucket.candidates(q)
            if len(chosen):
                q.offer(bucket.docs[chosen], bucket.score(q, chosen))


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The query items in blocks of bounded size; equal rows count once, and texts with one item_id form one item."""
    items = queries.select(F.col("item_id").cast("bigint"), "text").where(F.col("text").isNotNull()).distinct() \
        .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(text.encode()) > QUERY_BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text.encode())
    yield block


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of ``docs`` (doc_id, text) that score highest for each query.

    Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII, with A-Z
    in lower case.  A document's score adds up, over the terms of the query
    (item_id, text) and their repeats, the term's rarity times its saturating count
    in the document, set off against the document's length.  Scores are integers above 0; equal
    scores rank by ascending doc_id.

    Null and empty texts match nothing.  Repeated documents are ranked as often as
    they occur, and rows without a doc_id come first among equals.  Equal query rows
    count once, and different texts with one item_id form one query.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = None
    for block in _query_blocks(queries):
        counts = [(item_id, Counter(w for words in terms_of(text) for w in words)) for item_id, text in block]
        vocabulary = {word: n for n, word in enumerate(dict.fromkeys(w for _, c in counts for w in c))}
        items = [(item_id, {vocabulary[w]: n for w, n in c.items()}) for item_id, c in counts if c]
        described = docs.mapInArrow(
            _describe(vocabulary), "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>").checkpoint()
        sizes = described.where(F.col("n_terms") > 0).agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        frequency = np.zeros(len(vocabulary), dtype=np.int64)
        for term, n in described.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequency[term] = n
        weights = np.floor(1000 * np.log((2 * sizes[0] + 2) / (2 * frequency + 1))).astype(np.int64)
        best = described.mapInArrow(_search(items, weights, sizes[0], sizes[1] or 1, k),
                                    "item_id bigint, doc_id bigint, score bigint")
        # Tasks are merged in groups first, so no single task reads what all of them found for an item.
        best = _best(best.withColumn("group", F.spark_partition_id() % 64), k, "item_id", "group")
        found = best if found is None else found.unionByName(best)
    return _best(found, k, "item_id").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
