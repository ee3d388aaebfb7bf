"""Queries that run each corpus operator on a full table and return a compact report.

The data directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``pages.parquet`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.exact_dedup import mark_exact_duplicates
from landfall.llm.html_extraction import extract_main_text
from landfall.llm.jaccard import group_near_duplicates
from landfall.llm.language import identify_language, train_language_model
from landfall.llm.license_scan import scan_licenses
from landfall.llm.line_dedup import dedup_lines
from landfall.llm.mixing import MixPlan, mix_sources
from landfall.llm.packing import pack_documents
from landfall.llm.repetition import check_repetition
from landfall.plans.workspace import load

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def get_default_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE tokenizer path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Build a mix of 1.5x the corpus size, with cyclic source weights 3, 1, 2 and up to 2 epochs."""
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def repetition_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    return check_repetition(docs).drop("text", "repeat_spans")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    return group_near_duplicates(load(spark, sf_dir, "documents"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    docs = load(spark, sf_dir, "documents").withColumn("held_out", is_held_out())
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each chunk's position in the packed 2,048-token sequences and a token id checksum."""
    docs = load(spark, sf_dir, "documents")
    packed = pack_documents(
        docs, get_default_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def mix_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words that the default mix uses from each document."""
    return build_default_mix(load(spark, sf_dir, "documents")).usage()


def shared_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    deduplicated = dedup_lines(
        load(spark, sf_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    texts = extract_main_text(load(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's highest-coverage license, if any, and the spans of all matches."""
    max_coverage = F.array_max("licenses.coverage")
    best_position = F.array_position("licenses.coverage", max_coverage).cast("int")
    return scan_licenses(load(spark, sf_dir, "documents")).select(
        "doc_id",
        F.get("licenses.license", best_position - 1).alias("license"),
        F.coalesce(max_coverage, F.lit(0.0)).alias("coverage"),
        F.size("licenses").cast("long").alias("n_matches"),
        _format_spans(F.col("licenses"), "license").alias("spans"),
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = load(spark, sf_dir, "documents").withColumn("text_sha256", digest)
    return mark_exact_duplicates(docs, carry=["text_sha256"])


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
