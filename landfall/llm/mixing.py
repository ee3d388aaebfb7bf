"""Mix sources by target weight, keeping the proportions uniform throughout the output.

Each source is randomly ordered, concatenated, repeated up to its target and split into fixed-size
blocks. Output slots are then assigned to sources using a van der Corput sequence, and a source's
n-th slot gets its n-th block. Only ids and sizes are shuffled, never the text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import column
from landfall.operators.joins import lookup_join
from landfall.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Prefix sums and ranks are computed in up to 2**_RANGE_BITS ranges per source, then combined.
_RANGE_BITS = 12

# Either a mapping from source name to weight (unlisted sources get 0), or a sequence of weights
# cycled over all sources in name order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Sizes are word counts.

    ``sources`` has one row per ``source`` with its ``weight``, ``source_size`` and ``target``.
    ``documents`` has each input row's ``doc_id``, ``size`` and ``position`` in its shuffled source.
    ``schedule``, ordered by ``slot`` and ``offset``, defines the mix: each row selects ``length``
    words of ``doc_id``, beginning at word ``start``, in the given ``epoch`` of its source.
    """

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source statistics and words ``taken`` across all epochs."""
        join_keys = ["source_number", "position"]
        words_taken = self.schedule.groupBy(*join_keys).agg(
            F.sum("length").alias("taken")
        )
        non_empty_docs = self.documents.where(F.col("size") > 0).join(
            words_taken, join_keys, "left"
        )
        empty_docs = self.documents.where(F.col("size") == 0)
        all_docs = non_empty_docs.unionByName(
            empty_docs, allowMissingColumns=True
        ).fillna(0, "taken")
        return all_docs.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to the sources by weight.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the
    others by weight. If all sources are capped, the mix is smaller than the budget. Targets are met
    to the nearest word, so a source's last document may be truncated. The result is deterministic
    for the same rows and seed.

    A null source is treated as its own source. A null or empty text has size 0 and is never
    sampled, and a long text spans multiple blocks. Rows with null ids and duplicate rows count as
    separate documents. Other columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = materialize(
        docs.select(
            column(id_col).alias("doc_id"),
            F.array(column(source_col).cast("string")).alias("source_key"),
            F.coalesce(F.regexp_count(column(text_col), F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    sources = materialize(
        _compute_quotas(
            _compute_source_targets(doc_sizes, weights, budget, max_epochs), block_words
        )
    )
    source_stats = sources.drop("weight", "n_blocks", "first_point")
    # Wrapping the source name in a single-element array makes the join key null-safe.
    enriched = lookup_join(doc_sizes, source_stats, ["source_key"]).drop("source_key")
    documents = materialize(_with_shuffled_position(enriched, seed), doc_sizes.count())
    blocks = _blocks(documents, math.ceil(max_epochs), block_words)
    schedule = blocks.join(_assign_slots(sources), ["source_number", "block"])
    return MixPlan(
        sources.select("source", "weight", "source_size", "target"), documents, schedule
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size. The unpartitioned windows only process source totals."""
    name_window = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("source_key")[0])
        .withColumn("source_number", F.row_number().over(name_window) - 1)
        .withColumn("weight", _source_weight(weights))
    )
    # Water-filling: sources reach their cap in order of cap / weight. Capping the first k gives the
    # others a level (words per unit weight) that rises while capping is needed and then falls.
    cap = F.col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_number"
    )
    capped_words = F.sum(cap).over(cap_window) - cap
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_window)
        + F.col("weight")
    )
    budget_words = F.sum("source_size").over(global_window) * float(budget)
    level = F.when(
        F.col("weight") > 0, F.try_divide(budget_words - capped_words, remaining_weight)
    ).otherwise(0.0)
    target = F.least(cap, F.max("level").over(global_window) * F.col("weight"))
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def _source_weight(weights: Weights) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below zero.")
    if not isinstance(weights, Mapping):
        return F.lit(values)[F.col("source_number") % len(values)]
    cases = [
        F.when(F.col("source").eqNullSafe(name), w) for name, w in zip(weights, values)
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Round targets to whole words and blocks.

    Cumulative block counts give each source its interval of van der Corput points.
    """
    cumulative_blocks = F.sum("n_blocks").over(Window.orderBy("source_number"))
    return (
        targets.withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_blocks", _div(F.col("quota") + block_words - 1, block_words))
        .withColumn("first_point", cumulative_blocks - F.col("n_blocks"))
    )


def _with_shuffled_position(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``position``, the word offset of each document in its shuffled source."""
    hashed = documents.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    bucketed = hashed.withColumn("range", F.shiftright("draw", 64 - _RANGE_BITS))
    return _with_prefix_sum(
        bucketed, ["draw", "doc_id", "size"], F.col("size"), "position"
    ).drop("draw")


def _blocks(documents: DataFrame, epochs: int, block_words: int) -> DataFrame:
    """Split documents into the segments that form each ``block`` of a source, up to its quota."""
    doc_start = F.col("epoch") * F.col("source_size") + F.col("position")
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    block_start = F.col("block") * block_words
    segment_start = F.greatest(doc_start, block_start)
    block_indices = F.sequence(
        _div(doc_start, block_words), _div(doc_end - 1, block_words)
    )
    return (
        documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
        )
        .where(doc_start < doc_end)
        .withColumn("block", F.explode(block_indices))
        .select(
            *("source_number", "block", "source", "doc_id", "position", "epoch"),
            (segment_start - block_start).alias("offset"),
            (segment_start - doc_start).alias("start"),
            (F.least(doc_end, block_start + block_words) - segment_start).alias(
                "length"
            ),
        )
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a source, and add its rank within that source as ``block``.

    A slot's van der Corput point is its bit-reversed index. The points are a permutation of the
    integers below a power of two, so each source gets exactly as many slots as it has blocks.
    Slots whose point falls beyond the last source's interval are skipped.
    """
    n_blocks, n_sources = sources.agg(F.sum("n_blocks"), F.count("*")).first()
    n_bits = max(1, ((n_blocks or 1) - 1).bit_length())
    point = sum(
        F.getbit("slot", F.lit(b)).cast("long") * 2 ** (n_bits - 1 - b)
        for b in range(n_bits)
    )
    points = (
        sources.sparkSession.range(2**n_bits).toDF("slot").withColumn("point", point)
    )

    # Run the range join as an equi-join on bins of width ``stride``. A source may span several.
    stride = max(1, (n_blocks or 0) // max(n_sources, 2**_RANGE_BITS))
    last_point = F.col("first_point") + F.col("n_blocks") - 1
    covered_bins = F.sequence(
        _div(F.col("first_point"), stride), _div(last_point, stride)
    )
    intervals = sources.where(F.col("n_blocks") > 0).select(
        "source_number",
        "first_point",
        "n_blocks",
        F.explode(covered_bins).alias("stride"),
    )
    binned_points = points.withColumn("stride", _div(F.col("point"), stride))
    assigned = lookup_join(binned_points, intervals, ["stride"]).where(
        F.col("point").between(F.col("first_point"), last_point)
    )
    slot_range = F.shiftright("slot", max(n_bits - _RANGE_BITS, n_bits // 2))
    bucketed = assigned.select("source_number", "slot", slot_range.alias("range"))
    return _with_prefix_sum(bucketed, ["slot"], F.lit(1), "block")


def _with_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each source, parallelized by ``range``."""
    keys = ["source_number", "range"]
    cumulative_subtotal = F.sum("subtotal").over(
        Window.partitionBy("source_number").orderBy("range")
    )
    range_offsets = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("subtotal"))
        .select(*keys, (cumulative_subtotal - F.col("subtotal")).alias("carried"))
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("carried") + F.sum(value).over(running_window) - value
    return (
        df.join(range_offsets, keys)
        .withColumn(output_col, prefix_sum)
        .drop("range", "carried")
    )


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor).cast("long"))
