"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmend.llm.chat_format import format_conversations, read_back
from leadmend.llm.credentials import BASE_KINDS, scan_credentials
from leadmend.llm.html_text import extract_main_text
from leadmend.llm.language import held_out, identify_languages
from leadmend.llm.licenses import scan_licenses
from leadmend.llm.manifest import folded_root, leaf_digest, merkle_manifest, proof_digest
from leadmend.llm.packing import pack_documents
from leadmend.llm.quality import judge_quality
from leadmend.llm.ranked_search import ranked_documents
from leadmend.llm.shingle_groups import near_duplicate_groups
from leadmend.llm.token_counts import section_tokens
from leadmend.llm.vectors import near_duplicate_vectors
from leadmend.session import checkpoint_root
from leadmend.sources.tables import table_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(table_path(tables, name))


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, tables, "pages"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return scan_licenses(_table(spark, tables, "documents"))


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return near_duplicate_vectors(_table(spark, tables, "embeddings"))


def document_section_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens per line of every document."""
    return section_tokens(_table(spark, tables, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts per kind, all spans, and a digest of those found by pattern alone."""
    scanned = scan_credentials(_table(spark, tables, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in BASE_KINDS]
    counts = [(F.size(kinds) - n).cast("bigint").alias(f"n_{kind}") for kind, n in zip(BASE_KINDS, counts, strict=True)]
    return scanned.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    return pack_documents(_table(spark, tables, "documents"), tokenizer_file())


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_groups(_table(spark, tables, "documents"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find leaked test passages."""
    return ranked_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the text under the loss mask."""
    learned = F.array_join("learned_texts", "")
    turn_texts = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit("\n"), t["texts"], F.lit("\n")))
    return read_back(format_conversations(turns, tokenizer_file()), tokenizer_file()).select(
        "conv_id", F.size("roles").cast("bigint").alias("n_turns"), F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")


def manifest_check(docs: DataFrame, received: dict[str, Column]) -> DataFrame:
    """Publish a manifest of ``docs``, then check a copy of each row in which ``received`` replaces some columns."""
    manifest = merkle_manifest(docs, leaf_digest(received))
    checked = manifest.withColumn("folded_root", folded_root(F.col("observed"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
