"""Language identification in two steps: the language family, then the language within it.

Both steps are linear support vector machines, one for each pair of families or
languages, over hashed byte n-grams of the lower-cased letters of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Families of closely related languages, by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
#: Size of the feature space, and training texts per language that are expected to be sampled.
FEATURES, SAMPLE_PER_LANGUAGE = 4096, 500
UNDETERMINED = "und"

_KEPT = np.full(256, 32, dtype=np.uint8)
_KEPT[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_KEPT[128:] = np.arange(128, 256)


def _features(texts: list[str | None]) -> np.ndarray:
    """One unit-length row per text: square roots of its hashed 1-, 2- and 3-gram counts."""
    rows = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in zip(rows, texts, strict=True):
        data = _KEPT[np.frombuffer(f" {(text or '').lower()} ".encode(), dtype=np.uint8)]
        letter = data != 32
        data = data[letter | np.concatenate([[True], letter[:-1]])].astype(np.uint32)  # one space between words
        code = data
        for n in range(3):
            if n:
                code = code[:-1] * np.uint32(257) + data[n:]
            row += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
        np.sqrt(row, out=row)
        row /= np.linalg.norm(row) or 1
    return rows


def _train_pair(x: np.ndarray, y: np.ndarray, epochs: int = 30, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear SVM (hinge loss) by dual coordinate descent; ``y`` is +1 or -1."""
    rng = np.random.default_rng(0)
    w, alpha = np.zeros(x.shape[1], dtype=np.float32), np.zeros(len(x))
    for _ in range(epochs):
        for i in rng.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * float(x[i] @ w) - 1), 0.0), cost)
            if new != alpha[i]:
                w += np.float32((new - alpha[i]) * y[i]) * x[i]
                alpha[i] = new
    return w


def _train_all(x: np.ndarray, names: np.ndarray) -> tuple[list[str], list[tuple[int, int]], np.ndarray]:
    """One-versus-one machines for all pairs of ``names``."""
    classes = sorted(set(names))
    pairs = list(combinations(range(len(classes)), 2))
    weights = [_train_pair(x[m], np.where(names[m] == classes[a], 1.0, -1.0))
               for a, b in pairs if (m := np.isin(names, [classes[a], classes[b]])).any()]
    return classes, pairs, np.array(weights, dtype=np.float32).reshape(len(pairs), x.shape[1])


def _decide(model: tuple, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(class index, confidence from 0 to 1) of each row: the class with the greatest mean vote."""
    classes, pairs, weights = model
    if not pairs:
        return np.zeros(len(x), dtype=int), np.ones(len(x))
    votes = np.zeros((len(x), len(classes)))
    for (a, b), margin in zip(pairs, (x @ weights.T).T, strict=True):
        p = 1 / (1 + np.exp(-3 * np.clip(margin, -20, 20)))
        votes[:, a] += p
        votes[:, b] += 1 - p
    votes /= len(classes) - 1
    return votes.argmax(axis=1), votes.max(axis=1)


class LanguageModel:
    """A family classifier and, per family, a language classifier."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
        families = np.array([family_of.get(code, code) for code in langs], dtype=object)
        self.families = _train_all(x, families)
        self.languages = [_train_all(x[families == f], langs[families == f]) for f in self.families[0]]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names, scores = np.full(len(x), UNDETERMINED, dtype=object), np.zeros(len(x))
        if self.languages:
            family, family_score = _decide(self.families, x)
            for f, model in enumerate(self.languages):
                at = np.flatnonzero(family == f)
                if len(at):
                    lang, score = _decide(model, x[at])
                    names[at] = np.array(model[0], dtype=object)[lang]
                    scores[at] = family_score[at] * score
        return names, scores


def train_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), of which about ``sample_per_language`` texts per language.

    The sample depends on the ids only, so a rerun gives the same model.  Only
    feature rows reach the driver.  Rows with a null or empty text or a null
    lang are left out; without any row, every prediction is undetermined.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, n in counts.items():
        share = min(1.0, sample_per_language / n)
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [row.tobytes() for row in _features(part.column(0).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(rows, pa.binary())], ["lang", "row"])

    sample = sorted((r["lang"], bytes(r["row"])) for r in
                    usable.where(chosen).select("text", "lang").mapInArrow(featurise, "lang string, row binary").collect())
    x = np.frombuffer(b"".join(row for _, row in sample), dtype=np.float32).reshape(-1, FEATURES)
    return LanguageModel(x, np.array([lang for lang, _ in sample], dtype=object))


def predict_language(docs: DataFrame, model: LanguageModel, pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the columns ``pred`` and ``score`` (0 to 1) appended, or replaced if present.

    The whole ``text`` is read, and no other column.  A null text, or one without
    a letter, is undetermined ("und") with score 0.
    """
    kept = [c for c in docs.columns if c.lower() not in (pred.lower(), score.lower())]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = [c.lower() for c in kept].index("text")
    schema = T.StructType([*docs.schema.fields, T.StructField(pred, T.StringType()), T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column(text_at)
                names, scores = shared.value.predict(_features(texts.to_pylist()))
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                names[~letters], scores[~letters] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    [*kept, pred, score])

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no language model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with lang_pred and score, by a model learnt from the documents that are not held out."""
    return predict_language(docs, train_language_model(docs.where(~held_out(F.col("doc_id")))))
