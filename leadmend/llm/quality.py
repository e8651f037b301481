"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents whose measure exceeds a cutoff.  Labelled documents
decide the cutoff: an exact binomial test must show that at most ``RISK`` of the good
ones are rejected.  Languages with too few good labels for that are tested together.
Cutoffs are tested from the loosest on, up to the first failure, which needs no
correction; the error level is divided by the number of rules and languages
(Bonferroni), so all guarantees hold together with probability ``1 - ERROR``.  A rule
without a proven cutoff rejects nothing, nor does one that catches few bad documents.
All steps are SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
RISK, ERROR = 0.02, 0.05
#: A rule is worth its false rejections from this share of bad documents on.
LEAST_CAUGHT = 0.1
#: Rule -> cutoffs to test, strictest first.
CUTOFFS = {
    "symbols_per_word": [0.1, 0.25, 0.5, 1.0, 2.0],
    "repeated_line_share": [0.1, 0.2, 0.3, 0.5, 0.8],
    "repeated_word_share": [0.05, 0.1, 0.15, 0.2, 0.25],
    "chars_per_word": [6.0, 6.5, 7.0, 8.0, 10.0, 12.0, 15.0, 20.0],
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside a window of ``WINDOW`` words that occurs at least twice in the text, the first time included."""

    def covered(starts: Column) -> Column:
        """Size of the union of the windows at the ascending ``starts``."""
        begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, begin, lambda acc, s: F.struct(
            (s + WINDOW).alias("end"), (acc["n"] + s + WINDOW - F.greatest(acc["end"], s)).alias("n")), lambda acc: acc["n"])

    def repeats(windows: Column) -> Column:
        """Start positions of the windows that have an equal one."""
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = _let(placed, lambda p: F.filter(p, lambda x, k: (
            (k > 0) & (F.get(p, F.greatest(k - 1, F.lit(0)))["h"] == x["h"])) | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))))
        return F.array_sort(F.transform(same, lambda x: x["i"]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashed, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    counted = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(repeats(w))).otherwise(F.lit(0)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(F.lit(0))


def measure_text(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` with the word, symbol, line and repetition counts of each whole text; null texts count 0."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+", -1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def removed(chars: str) -> Column:
        return F.length(F.translate(text, chars, ""))

    counts = F.struct(
        _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))).alias("w"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("l"))
    return docs.select(*keep, counts.alias("_c"), removed(BLANKS).alias("_chars"), (F.length(text) - removed(SYMBOLS)).alias("_symbols")) \
        .select(*keep, F.col("_c.w.n").cast("bigint").alias("n_words"), F.col("_chars").cast("bigint").alias("word_chars"),
                F.col("_symbols").cast("bigint").alias("n_symbols"), F.col("_c.l.dup").cast("bigint").alias("n_dup_lines"),
                F.col("_c.w.repeated").cast("bigint").alias("n_repeat_words"), F.col("_c.l.n").cast("bigint").alias("n_lines"))


def _rules() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "repeated_line_share": F.col("n_dup_lines") / lines,
            "repeated_word_share": F.col("n_repeat_words") / words, "chars_per_word": F.col("word_chars") / words}


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial (n, p), summed exactly in logarithms so that large n does not underflow."""
    ratio = F.log(F.lit(p / (1 - p)))
    first = n * F.log1p(F.lit(-p))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + ratio
        high = F.greatest(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(F.least(acc["total"], term) - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), F.least(k, n - 1))).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n, F.lit(1.0)).otherwise(F.aggregate(steps, start, add, lambda acc: F.exp(acc["total"])))


def proven_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(language, cutoffs): per labelled language, a map from rule to its strictest proven cutoff.

    ``labels`` (doc_id, quality) marks good documents with quality 1 and bad ones with 0;
    a document with both counts as good.  Other labels and nulls are not used.
    """
    marks = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    rules = _rules()
    tests = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(float(cut)).alias("cutoff"), (rules[name] > cut).alias("rejected"))
                      for name, cuts in CUTOFFS.items() for cut in cuts])

    def total(*keys: str) -> list[Column]:
        return [F.sum(key).alias(key) for key in keys]

    counts = measured.where(~F.col("base_failed")).join(marks, "doc_id").select("language", "good", F.explode(tests).alias("t")) \
        .groupBy("language", "t.rule", "t.cutoff").agg(
            F.count_if("good").alias("good"), F.count_if(F.col("good") & F.col("t.rejected")).alias("good_lost"),
            F.count_if(~F.col("good")).alias("bad"), F.count_if(~F.col("good") & F.col("t.rejected")).alias("bad_caught")).checkpoint()
    level = error / (len(rules) * max(1, counts.select("language").distinct().count()))
    enough = math.log(level) / math.log1p(-risk)  # so many good documents, none of them rejected, prove a cutoff
    strata = counts.withColumn("stratum", F.when(F.col("good") >= enough, F.col("language")))
    proven = (F.col("good_lost") <= risk * F.col("good")) & (binomial_tail(F.col("good_lost"), F.col("good"), risk) <= level)
    looser = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    cutoffs = strata.groupBy("stratum", "rule", "cutoff").agg(*total("good", "good_lost", "bad", "bad_caught")) \
        .withColumn("proven", F.min(proven).over(looser)) \
        .where(F.col("proven") & (F.col("bad_caught") > 0) & (F.col("bad_caught") >= LEAST_CAUGHT * F.col("bad"))) \
        .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")) \
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    members = strata.select("language", F.col("stratum").alias("_stratum")).distinct()
    return members.join(cutoffs, F.col("_stratum").eqNullSafe(F.col("stratum"))).select("language", "cutoffs")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): its counts, ``base_failed`` and ``kept``.

    Texts under 20 words (null ones have none), or with more than 30 % of their words in
    repeated windows, fail at once.  The others are kept unless a measure exceeds a proven
    cutoff of their language; documents without one count as a language of their own.
    """
    measured = measure_text(docs.withColumn("language", F.coalesce("lang", F.lit(""))), "doc_id", "language").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).checkpoint()
    cutoffs = proven_cutoffs(measured, labels)
    broken = reduce(lambda a, b: a | b, [
        F.coalesce(measure > F.col("cutoffs")[name], F.lit(False)) for name, measure in _rules().items()])
    return measured.join(cutoffs, "language", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~broken).alias("kept"))
