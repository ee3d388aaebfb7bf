"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return ``DOCUMENT_COLUMNS``, and extra
input columns are ignored. Any column may contain nulls, and empty input produces empty output.
The job sets one session default, see ``configure_arrow_batch_size``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.exact_dedup import mark_exact_duplicates
from landfall.llm.jaccard import group_near_duplicates
from landfall.llm.language import identify_language, train_language_model
from landfall.llm.packing import pack_documents
from landfall.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    is_held_out,
    build_default_mix,
    get_default_tokenizer_path,
)
from landfall.operators.joins import broadcast_if_small
from landfall.plans.workspace import load
from landfall.session import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.3
MIN_LANGUAGE_MARGIN = 0.2
ARROW_BATCH_BYTES = 4 * 2**20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently identified as one of the corpus's languages.

    Drops text that is null, has no letters, matches no language or mixes several evenly. The model
    is trained on the corpus's own language labels. If there are none, nothing is dropped.
    """
    configure_arrow_batch_size(spark)
    docs = docs.select(DOCUMENT_COLUMNS)
    model = train_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs
    is_confident = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("margin") >= MIN_LANGUAGE_MARGIN
    )
    return identify_language(docs, model).where(is_confident).select(DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    See ``deduplicate_by_id`` for how null and duplicate ids are handled.
    """
    docs = deduplicate_by_id(docs)
    return _exclude_docs(docs, mark_exact_duplicates(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    See ``deduplicate_by_id`` for how null and duplicate ids are handled.
    """
    configure_arrow_batch_size(spark)
    docs = deduplicate_by_id(docs)
    return _exclude_docs(
        docs,
        group_near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")),
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mix, preserving its id.

    Documents are never split, so the one that crosses a source's target is included if at least
    half of it fits. Documents with no words are never sampled. See ``deduplicate_by_id`` for how
    null and duplicate ids are handled.
    """
    docs = deduplicate_by_id(docs)
    repeat_count = F.round(F.try_divide("taken", "size")).cast("int").alias("times")
    usage = build_default_mix(docs).usage()
    sample_counts = materialize(
        usage.select("doc_id", repeat_count).where("times > 0"), docs.count()
    )
    copy_number = F.explode(F.sequence(F.lit(1), "times"))
    sampled_docs = docs.join(broadcast_if_small(sample_counts), "doc_id")
    return sampled_docs.withColumn("copy", copy_number).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return chunks with their sequence positions."""
    configure_arrow_batch_size(spark)
    return pack_documents(
        docs, get_default_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_by_source),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediates as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each task holds several copies of a batch off-heap. Spark only reads the setting when a stage's
    result is written, so it must remain set after the stage returns.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, None) or ARROW_BATCH_BYTES)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` unique and non-null, since the stages use it as their join key.

    Drops rows with a null id. For duplicate ids, keeps the first row ordered by the remaining
    columns, nulls last. The text is only shuffled if there are duplicate ids.
    """
    docs = docs.select(DOCUMENT_COLUMNS).where(F.col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().where(F.col("count") > 1).count():
        return docs
    id_window = Window.partitionBy("doc_id").orderBy(
        *map(F.asc_nulls_last, DOCUMENT_COLUMNS[1:])
    )
    ranked_docs = docs.withColumn("number", F.row_number().over(id_window))
    return ranked_docs.where(F.col("number") == 1).select(DOCUMENT_COLUMNS)


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded_docs.select("doc_id"), docs.count())
    return docs.join(broadcast_if_small(excluded_ids), "doc_id", "left_anti")
