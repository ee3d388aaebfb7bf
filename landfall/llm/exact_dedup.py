"""Exact text deduplication using an extendible hash index on shared storage.

The directory partitions the hash key space into pages of bounded size. Each page is processed by
one task, which resolves hash collisions by chaining (comparing the texts byte for byte) and writes
the page to a file. Matching hashes alone never make two texts duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import column
from landfall.llm.hash_directory import Directory
from landfall.session import materialize

# Per-record overhead added to the text size, so that many empty texts are also spread across pages.
_RECORD_BYTES = 64
_LINK_COLUMNS = ["page", "key", "link"]
_RESULT_COLUMNS = ["keep_id", "group_size", "kept"]


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    page_bytes: int = 128 * 2**20,
    hash_key: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Rows with byte-identical texts, of any length, form a duplicate group. The row with the largest
    id is marked ``kept``, and ``keep_id`` is its id. Null text is treated as empty, and null ids
    sort lowest. Repeated rows all count towards the group size, but exactly one row per group is
    kept; ties on id are broken by the ``carry`` columns. Columns that are not in ``carry``, or that
    share a name with a result column, are dropped. Empty input produces empty output.

    ``page_bytes`` is the target amount of text per task. ``hash_key`` maps a text to a 64-bit hash.
    Neither affects the result.
    """
    carry_cols = [
        name for name in carry if name.lower() not in (id_col.lower(), *_RESULT_COLUMNS)
    ]
    text = F.coalesce(column(text_col), F.lit(""))
    records = docs.select(
        column(id_col).alias("id"),
        text.cast("binary").alias("text"),
        hash_key(text).cast("long").alias("key"),
        *(column(name).alias(f"carried_{i}") for i, name in enumerate(carry_cols)),
    )
    carry_aliases = records.columns[3:]
    sizes = records.select(
        "key", (F.octet_length("text") + _RECORD_BYTES).alias("bytes")
    )
    min_pages = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    directory = Directory.build(sizes, page_bytes, min_pages)
    partitioned = directory.place(records, F.col("id")).repartitionById(
        directory.n_pages, "page"
    )
    pages = materialize(_chain(partitioned, carry_aliases))

    non_overflow = pages.where(~F.col("overflows")).drop("witness")
    entries = non_overflow.unionByName(_merge_overflow(pages.where("overflows")))
    return entries.select("id", *_RESULT_COLUMNS, *carry_aliases).toDF(
        id_col, *_RESULT_COLUMNS, *carry_cols
    )


def _chain(partitioned: DataFrame, carry_aliases: Sequence[str]) -> DataFrame:
    """Number each key's distinct texts as ``link`` and mark duplicates within each page.

    In overflow pages only, each group retains one copy of its text in ``witness``.
    """
    text_window = Window.partitionBy("page", "key").orderBy("text")
    tie_break = [F.to_json(F.struct(*carry_aliases))] if carry_aliases else []
    id_window = Window.partitionBy(*_LINK_COLUMNS).orderBy(F.desc("id"), *tie_break)
    group_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result_columns = {
        "keep_id": F.max("id").over(group_window),
        "group_size": F.count("*").over(group_window),
        "kept": F.row_number().over(id_window) == 1,
    }
    return (
        partitioned.withColumn("link", F.dense_rank().over(text_window))
        .withColumn("witness", F.when(F.col("overflows"), F.col("text")))
        .drop("text")
        .withColumns(result_columns)
        .withColumn("witness", F.when(F.col("kept"), F.col("witness")))
    )


def _merge_overflow(entries: DataFrame) -> DataFrame:
    """Merge groups with identical text across overflow pages, comparing one row per group."""
    text_window = Window.partitionBy("key", "witness")
    totals = entries.where("kept").select(
        *_LINK_COLUMNS,
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
    )
    merged = entries.drop("witness", "keep_id", "group_size").join(
        totals, _LINK_COLUMNS
    )
    return merged.withColumn(
        "kept", F.col("kept") & F.col("id").eqNullSafe(F.col("keep_id"))
    )
