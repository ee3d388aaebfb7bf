"""Deduplicate lines that appear in many documents, such as notices and signatures.

Lines are compared by hash only. The result for each document is a bitmap of the lines to keep,
so the text itself is not shuffled before the bitmaps are applied.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import column, let
from landfall.operators.joins import HotKeys, broadcast_if_small
from landfall.session import materialize

_LINE_KEY = ["line_high", "line_low"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_WORD_BITS = 6
_ALL_KEPT_MASK = -1


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents; see ``build_keep_bitmaps`` and ``apply_bitmaps``."""
    bitmaps = materialize(
        build_keep_bitmaps(docs, min_chars, min_docs, id_col, text_col)
    )
    return apply_bitmaps(docs, bitmaps, id_col, text_col)


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each text with lines to drop.

    Texts are split on line feeds. Each line is normalized by trimming ASCII whitespace and
    lowercasing A-Z, then hashed to 128 bits. A normalized line of at least ``min_chars`` code
    points that appears in at least ``min_docs`` documents is kept only in the document with the
    largest id, which retains all its occurrences.

    ``keep`` maps ``n`` to the 64-bit word for the lines starting at ``64 * n``, least significant
    bit first. The map is sparse: words in which all lines are kept are omitted.

    Rows with the same id count as one document even if their texts differ, and a null id sorts
    lowest. A null or empty text is treated as one empty line. Other columns are ignored.
    """
    occurrences = materialize(
        _extract_line_occurrences(docs, min_chars, id_col, text_col)
    )
    hot_keys = HotKeys.measure(occurrences, _LINE_KEY)
    salted = occurrences.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), hot_keys.pieces())
    )
    line_stats = _with_run_stats(salted.where(hot_keys.pieces() == 1))
    if hot_keys.pieces_by_bucket:
        slice_stats = materialize(_with_run_stats(salted.where(hot_keys.pieces() > 1)))
        line_stats = line_stats.unionByName(_merge_slice_stats(slice_stats, hot_keys))
    is_duplicate = (F.col("n_docs") >= min_docs) & ~F.col("doc_id").eqNullSafe(
        F.col("first_doc")
    )
    return (
        line_stats.where(is_duplicate)
        .groupBy(*_DOCUMENT_KEY, F.shiftright("position", _WORD_BITS).alias("word"))
        .agg(F.expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))
        .withColumn("keep", F.map_from_entries("keep"))
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Filter each text to its kept lines, and add ``n_lines`` (original count) and ``n_dropped``.

    All rows are preserved, including duplicates, and empty input produces empty output. A null text
    becomes an empty string. A text modified since the bitmaps were built is not filtered. Other
    columns pass through unchanged, unless an added column has the same name.
    """
    other_cols = [name for name in docs.columns if name != text_col]
    rows = docs.select(
        F.struct(*map(column, other_cols)).alias("row"), _text(text_col).alias("text")
    )
    same_id = F.col("row")[id_col].eqNullSafe(F.col("doc_id"))
    same_text = F.xxhash64("text") == F.col("text_hash")
    joined = rows.join(broadcast_if_small(bitmaps), same_id & same_text, "left")

    lines = F.split("text", "\n")
    bitmap = F.col("keep")
    n_dropped = F.aggregate(
        F.map_values(bitmap),
        F.lit(0),
        lambda acc, bits: acc + F.bit_count(F.bitwise_not(bits)),
    )
    new_cols = {
        text_col: F.when(bitmap.isNull(), F.col("text")).otherwise(
            _join_kept_lines(lines, bitmap)
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("long"),
    }
    output_cols = [*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped"]
    return joined.select(
        *(new_cols.get(name, F.col("row")[name]).alias(name) for name in output_cols)
    )


def _text(col_name: str) -> Column:
    return F.coalesce(column(col_name), F.lit(""))


def _extract_line_occurrences(
    docs: DataFrame, min_chars: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the hash, document key and position of every line long enough to deduplicate."""
    texts = docs.select(column(id_col).alias("doc_id"), _text(text_col).alias("text"))
    trimmed = F.transform(
        F.split("text", "\n"), lambda s: F.btrim(s, F.lit(string.whitespace))
    )
    lines = texts.withColumn("text_hash", F.xxhash64("text")).select(
        *_DOCUMENT_KEY, F.posexplode(trimmed).alias("position", "line")
    )
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    key = F.when(F.length("line") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    keyed = lines.where(F.length("line") >= min_chars).withColumn("key", key)
    hash_cols = [
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_KEY)
    ]
    return keyed.select(*hash_cols, *_DOCUMENT_KEY, "position")


def _with_run_stats(occurrences: DataFrame) -> DataFrame:
    """Add ``first_doc`` (the largest id) and ``n_docs`` for each line hash and ``slice``.

    Rows are range-partitioned by hash and then sorted by document and position, so the occurrence
    to keep comes first. Hot keys are salted by document id, so no document spans two slices.
    """
    partition_cols = [*_LINE_KEY, "slice"]
    doc_window = Window.partitionBy(*partition_cols).orderBy(F.desc("doc_id"))
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_stats = {
        "first_doc": F.first("doc_id").over(running_window),
        "n_docs": F.dense_rank().over(running_window),
    }
    return (
        occurrences.repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.desc("doc_id"), "position")
        .withColumns(running_stats)
        .withColumn("n_docs", F.max("n_docs").over(Window.partitionBy(*partition_cols)))
    )


def _merge_slice_stats(slice_stats: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace per-slice statistics with the aggregates over all slices of the same line hash."""
    totals = (
        slice_stats.select(*_LINE_KEY, "slice", "first_doc", "n_docs")
        .distinct()
        .groupBy(*_LINE_KEY)
        .agg(F.max("first_doc").alias("first_doc"), F.sum("n_docs").alias("n_docs"))
    )
    return hot_keys.join(slice_stats.drop("first_doc", "n_docs"), totals)


def _join_kept_lines(lines: Column, bitmap: Column) -> Column:
    def filter_lines(words: Column) -> Column:
        return F.filter(
            lines,
            lambda _, i: F.getbit(words[F.shiftright(i, _WORD_BITS)], i % 64) == 1,
        )

    word_indices = F.sequence(F.lit(0), F.shiftright(F.size(lines), _WORD_BITS))
    dense_bitmap = F.transform(
        word_indices, lambda n: F.coalesce(bitmap[n], F.lit(_ALL_KEPT_MASK))
    )
    return F.array_join(let(dense_bitmap, filter_lines), "\n")
