"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables), where
``docs`` is what the step before it kept, and returns a table that is written
and read again before the next step.  All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmend.llm.credentials import mask_credentials, scan_credentials
from leadmend.llm.id_marks import with_marks
from leadmend.llm.language import UNDETERMINED, identify_languages
from leadmend.llm.mixing import repeat_mixed
from leadmend.llm.packing import pack_documents
from leadmend.llm.queries import tokenizer_file
from leadmend.llm.shingle_groups import near_duplicate_groups
from leadmend.session import checkpoint_root, new_run_dir
from leadmend.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Label every document with its predicted language and drop those without one."""
    checkpoint_root(spark)
    found = identify_languages(docs).where(F.col("lang_pred") != UNDETERMINED)
    return found.select(*[F.col("lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Different texts that share this id stay, and so do documents without an id.
    """
    checkpoint_root(spark)
    ids = near_duplicate_groups(docs).where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("first"), F.count(F.lit(1)).alias("rows")).checkpoint()
    # Most documents are alone with their id and stay. Only the others' texts have to meet.
    marked = with_marks(docs, ids.where(~F.col("first") | (F.col("rows") > 1)))
    unsure = marked.where("marked").join(ids.where("first"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return marked.where(~F.col("marked")).unionByName(unsure).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in the texts by a mask; no document is dropped."""
    checkpoint_root(spark)
    masked = mask_credentials(scan_credentials(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as the weighted mix of sources asks for."""
    checkpoint_root(spark)
    return repeat_mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    checkpoint_root(spark)
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("secrets", mask_secrets),
    ("mix", mix_to_weights),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``; each stage's output is saved in the shared work folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
