"""The duplicate stage of the corpus pipeline on odd rows.  All texts are made up for the test."""

import random
from pathlib import Path

import corpus_pipeline
from leadmend.llm.id_marks import with_marks

COPY = "one two three four five six seven eight nine ten"


def test_duplicate_stage_keeps_rows_without_or_with_repeated_ids(spark):
    rows = [(1, COPY), (2, COPY), (3, "a text of its own"), (3, "another text with the same id"), (3, "a text of its own"),
            (None, "without an id"), (None, "also without an id"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == sorted(
        (i or 0, t or "") for i, t in set(rows) - {(2, COPY)})


def test_few_rows_without_the_ids_are_marked(spark):
    rows = spark.range(-20_000, 20_000).selectExpr("if(id = 7, null, id * 1000003) as doc_id", "'t' as text")
    marked = with_marks(rows, rows.where("doc_id % 4 = 0"))
    assert marked.where("doc_id % 4 = 0 and not marked or doc_id is null and marked").isEmpty()
    assert 10_000 <= marked.where("marked").count() < 10_100
    assert with_marks(rows, rows.limit(0)).where("marked").isEmpty()


def test_texts_without_copies_are_not_shuffled(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.randbytes(8).hex() for _ in range(250)) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate([*texts, texts[0]])],
                                 "doc_id long, text string, lang string, source string, n_chars long").checkpoint()
    folders = [Path(str(d)) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled():
        return {f: f.stat().st_size for d in folders for f in d.rglob("shuffle_*.data")}

    before = shuffled()
    assert corpus_pipeline.keep_one_per_group(spark, docs, "").count() == len(texts)
    assert sum(size for f, size in shuffled().items() if f not in before) < 0.4 * sum(map(len, texts))
