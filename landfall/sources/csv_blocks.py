"""Find record boundaries in large CSV files whose blocks are read by different tasks.

A line starts a record unless a quoted field opens before it and closes on or after it, which can
depend on other blocks. Following Ge et al. (SIGMOD 2019), a first pass summarizes each block's
effect on the quote state, from which every block's parsing context is derived. Only records that
cross a block boundary are shuffled; all others are assembled by the task that reads them.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import csv_text
from landfall.functions.csv_text import CLOSES, HAS_LONE_QUOTE, OPENS, REOPENS
from landfall.functions.expressions import strip_carriage_return
from landfall.operators.joins import broadcast_if_small
from landfall.session import checkpointed

_BLOCK_KEYS = ["source_file", "block"]
_LINE_KEYS = [*_BLOCK_KEYS, "position"]
_FRAGMENT_SCHEMA = (
    "block_id bigint, position bigint, line string, is_start boolean, on_edge boolean"
)


class SplitCsvFiles:
    """Extract CSV headers and records from ``FileContents.lines``."""

    def __init__(self, lines: DataFrame):
        self._lines = lines.drop("file_size").withColumn(
            "quoting", csv_text.quoting(F.col("line"))
        )

    @cached_property
    def headers(self) -> DataFrame:
        """The header of each file, as ``source_file`` and ``names``."""
        headers_df = self._blocks.where(F.isnotnull("header_position")).select(
            *_BLOCK_KEYS, "first.*"
        )
        if self._has_multiline_records:
            headers_df = headers_df.drop("line").join(self._joined_edges, _LINE_KEYS)
        return headers_df.select(
            "source_file", csv_text.header_names(_record()).alias("names")
        )

    def records(self, bind: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return each ``record`` (null for the header row) joined with ``bind(headers)``."""
        records_df = self._lines.drop("quoting")
        if self._has_multiline_records:
            interior_df = self._fragments.where("NOT on_edge").select(
                records_df.columns
            )
            records_df = interior_df.unionByName(self._joined_edges)

        # Join by block rather than by file to avoid skew from a single huge file.
        headers_df = self._blocks.select(*_BLOCK_KEYS, "header_position")
        headers_df = checkpointed(headers_df.join(bind(self.headers), "source_file"))
        is_header = F.col("position").eqNullSafe(F.col("header_position"))
        return (
            records_df.where(_is_non_empty_line())
            .join(broadcast_if_small(headers_df), _BLOCK_KEYS)
            .withColumn("record", F.when(~is_header, _record()))
            .drop("block", "position", "header_position", "line")
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        """Whether each block starts inside a quoted field, and whether a later block closes one."""
        file_window = Window.partitionBy("source_file")
        asc_window = file_window.orderBy("block")
        desc_window = file_window.orderBy(F.desc("block"))

        def previous_non_null(value: Column, window: Window) -> Column:
            return F.last(value, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        is_header_block = F.col("block") == F.min(
            F.when(F.isnotnull("first"), F.col("block"))
        ).over(file_window)
        base_parity = F.coalesce(
            previous_non_null(F.col("settled") + F.col("flips_so_far"), asc_window),
            F.lit(0),
        )
        return checkpointed(
            _summarize_blocks(self._lines)
            .withColumn("flips_so_far", F.sum("flips").over(asc_window))
            .select(
                *(*_BLOCK_KEYS, "block_id", "first", "may_open"),
                F.when(is_header_block, F.col("first.position")).alias(
                    "header_position"
                ),
                ((base_parity + F.col("flips_so_far") - F.col("flips")) % 2 == 1).alias(
                    "starts_open"
                ),
                previous_non_null(F.col("closes"), desc_window)
                .eqNullSafe(True)
                .alias("closes_later"),
            )
        )

    @cached_property
    def _has_multiline_records(self) -> bool:
        return not self._blocks.where("may_open").isEmpty()

    @cached_property
    def _fragments(self) -> DataFrame:
        """The complete and partial records assembled within each block.

        Blocks are passed to Python by ID, since a file path on every line can exceed the text size.
        """
        blocks_df = broadcast_if_small(self._blocks.drop("first"))
        lines_df = self._lines.join(blocks_df, _BLOCK_KEYS).drop(*_BLOCK_KEYS)
        fragments_df = lines_df.mapInArrow(
            lambda batches: map(_assemble_records, _group_batches_by_block(batches)),
            _FRAGMENT_SCHEMA,
        )
        return fragments_df.join(blocks_df.select("block_id", *_BLOCK_KEYS), "block_id")

    @cached_property
    def _joined_edges(self) -> DataFrame:
        """Reassembled headers and cross-block records, keyed by their first line's position."""
        line_window = Window.partitionBy("source_file").orderBy("block", "position")
        fragments = F.sort_array(F.collect_list(F.struct("block", "position", "line")))
        return checkpointed(
            self._fragments.where("on_edge")
            .withColumn("number", F.count_if("is_start").over(line_window))
            .groupBy("source_file", "number")
            .agg(
                fragments[0].alias("start"),
                F.array_join(fragments["line"], "\n").alias("line"),
            )
            .select("source_file", "start.block", "start.position", "line")
        )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Summarize each block's effect on the quote state (the first pass).

    A line either preserves the state, toggles it, or resets it to open or closed. ``settled`` is
    odd if the block ends inside a quoted field, and null if that depends on its initial state.
    """
    position = F.col("position")
    has_lone_quote, closes, opens, reopens = (
        F.col("quoting").bitwiseAND(bit) > 0
        for bit in (HAS_LONE_QUOTE, CLOSES, OPENS, REOPENS)
    )
    toggle_positions = F.collect_list(F.when(opens & ~reopens, position))
    last_reset = F.max(
        F.when(has_lone_quote & (opens == reopens), 2 * position + opens.cast("int"))
    )
    first_quote = F.min(F.when(has_lone_quote, 2 * position + closes.cast("int")))
    return lines.groupBy(*_BLOCK_KEYS).agg(
        F.min(position).alias("block_id"),
        F.size(toggle_positions).alias("flips"),
        (
            last_reset % 2
            + F.size(F.filter(toggle_positions, lambda pos: 2 * pos > last_reset))
        ).alias("settled"),
        (first_quote % 2 == 1).alias("closes"),
        F.bool_or(opens).alias("may_open"),
        F.min(F.when(_is_non_empty_line(), F.struct("position", "line"))).alias(
            "first"
        ),
    )


def _is_non_empty_line() -> Column:
    return ~F.col("line").isin("", "\r")


def _record() -> Column:
    return strip_carriage_return(F.col("line"))


def _group_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch["block_id"].to_numpy(), prepend=-1))
        return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    for _, block_chunks in groupby(chunks, lambda chunk: chunk["block_id"][0].as_py()):
        yield pa.concat_batches(list(block_chunks)).sort_by("position")


def _assemble_records(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Assemble one block's lines into records.

    The first and last records may be partial. Partial records and the header are flagged as
    ``on_edge``.
    """
    block = lines[:1].to_pylist()[0]
    quote_flags = lines["quoting"].to_numpy()
    quote_indices = np.flatnonzero(quote_flags)
    open_before = accumulate(
        quote_flags[quote_indices].tolist(),
        lambda is_open, flags: flags & (REOPENS if is_open else OPENS),
        initial=block["starts_open"],
    )
    closes = np.append(quote_flags[quote_indices] & CLOSES > 0, block["closes_later"])
    in_quoted_field = np.fromiter(open_before, bool) & closes
    is_start = ~in_quoted_field[np.searchsorted(quote_indices, np.arange(len(lines)))]

    starts = np.append(0, np.flatnonzero(is_start[1:]) + 1)
    on_edge = ~is_start[starts] | (
        lines["position"].to_numpy()[starts] == block["header_position"]
    )
    on_edge[-1] |= in_quoted_field[-1]
    record_lines = pa.ListArray.from_arrays(
        np.append(starts, len(lines)), lines["line"]
    )
    records = pc.binary_join(
        record_lines, pa.scalar("\n", record_lines.type.value_type)
    )
    record_keys = lines.select(["block_id", "position"]).take(starts)
    columns = [*record_keys.columns, records, is_start[starts], on_edge]
    return pa.record_batch(
        columns, [*record_keys.column_names, "line", "is_start", "on_edge"]
    )
