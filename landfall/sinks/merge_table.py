"""A merge-on-read table with one row per key, where merge cost scales with the batch size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from landfall.functions.expressions import quoted
from landfall.operators.joins import broadcast_if_small
from landfall.schema.model import INGEST_BATCH
from landfall.sinks.batch_table import BatchTable, StagedBatch, StagedBatches
from landfall.sinks.tables import run_ddl
from landfall.storage import Journal

SIGN = "sign"
_MERGES_BETWEEN_FOLDS = 8


def latest_row_aggregates(*names: str) -> dict[str, str]:
    """Return aggregates that keep the most recently merged row for each key (upsert semantics)."""
    return {name: f"max_by({quoted(name)}, {INGEST_BATCH})" for name in names}


def max_row_aggregates(*names: str) -> dict[str, str]:
    """Return aggregates that keep the greatest row, comparing the given columns in order."""
    struct_fields = ", ".join(map(quoted, names))
    return {name: f"max(struct({struct_fields})).{quoted(name)}" for name in names}


def sum_aggregates(*names: str) -> dict[str, str]:
    return {name: f"sum({quoted(name)})" for name in names}


@dataclass(frozen=True)
class _MergeState:
    """The current part range (``base`` to ``last``) and the range as of ``run`` (``run_parts``)."""

    base: int = 1
    last: int = 0
    base_rows: int = 0
    rows: int = 0
    run: int = -1
    run_parts: Sequence[int] = (0, 0)


class MergeTable:
    """A merge-on-read view that aggregates a base part and subsequent delta parts by key.

    ``totals`` maps each non-key column to a SQL aggregate over those same columns, so that it can
    also merge partial aggregates. Keys for which the ``live`` predicate is false are filtered out.

    A merge only appends a new part, with one row per key, to ``<name>_parts``. Once the deltas
    outgrow the base, all parts are compacted into a new base, which keeps write amplification low.
    Old parts are retained for in-flight readers. Merges are atomic, but concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        totals: Mapping[str, str],
        live: str = "true",
    ):
        self.name = name
        self._spark = spark
        self._keys = list(keys)
        self._totals = [
            f"{total} AS {quoted(column)}" for column, total in totals.items()
        ]
        self._live = live
        self._parts = BatchTable(spark, f"{name}_parts")
        self._journal = Journal(spark, f"{self._parts.location}/_merges")
        if (state := self._state()).last and self._parts.exists():
            self._show(state)

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def last_run(self) -> int:
        """Return the latest non-empty run, or -1 if there is none."""
        return self._state().run

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, whose columns must be a subset of the keys."""
        state = self._state()
        parts_df = _filter_by_keys(self._read_parts(state.base, state.last), keys_df)
        return self._combined(parts_df).where(self._live)

    def changes_of(self, run: int) -> DataFrame:
        """Return the latest run's changelog: ``sign`` is -1 for pre-images, 1 for post-images."""
        state = self._state()
        base, last = state.run_parts if run == state.run else _MergeState.run_parts
        changed_keys_df = self._parts.read_batch(last).select(self._keys)
        parts_df = _filter_by_keys(self._read_parts(base, last), changed_keys_df)
        signs = F.when(F.col(INGEST_BATCH) < last, F.lit([-1, 1])).otherwise(F.lit([1]))
        return self._combined(parts_df.withColumn(SIGN, F.explode(signs)), SIGN).where(
            self._live
        )

    @contextmanager
    def staging(self, rows: DataFrame) -> Iterator[StagedBatches]:
        """Stage one batch per run in the ``ingest_batch`` column of ``rows``, in a single job.

        Merging a staged batch triggers no Spark job. Compaction is deferred until the block exits.
        """
        with self._parts.staging() as staged:
            # Range partitioning writes a small run as one file and splits a large one across tasks.
            n_partitions = self._spark.sparkContext.defaultParallelism
            parts_df = self._combined(rows, INGEST_BATCH)
            staged.write(
                parts_df.repartitionByRange(n_partitions, INGEST_BATCH, *self._keys)
            )
            yield staged
        self._fold_if_due(self._state())

    def changes_in(
        self,
        staged: StagedBatches,
        totals_over: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Precompute the ``changes_of`` result for each staged run, tagged with ``ingest_batch``.

        ``totals_over`` returns the table's aggregates, or the required subset, as window functions.
        """
        df = staged.read()
        if self._state().last:
            existing_df = self.read_matching(df.select(self._keys))
            df = df.unionByName(existing_df, allowMissingColumns=True)
        run_window = Window.partitionBy(*self._keys).orderBy(
            F.asc_nulls_first(INGEST_BATCH)
        )
        after = F.struct(
            *(total.alias(name) for name, total in totals_over(run_window).items())
        )
        row_images = (
            F.col(name).withField(SIGN, F.lit(sign))
            for name, sign in (("before", -1), ("after", 1))
        )
        return (
            df.select(*self._keys, INGEST_BATCH, after.alias("after"))
            .withColumn("before", F.lag("after").over(run_window))
            .where(F.isnotnull(INGEST_BATCH))
            .select(
                *self._keys,
                INGEST_BATCH,
                F.inline(F.array_compact(F.array(*row_images))),
            )
            .where(self._live)
        )

    def merge(self, rows: DataFrame | StagedBatch, run: int | None = None) -> None:
        """Merge ``rows`` into the table, creating it on first use.

        Pass an increasing ``run`` number on each call unless the aggregates are idempotent. A run
        is skipped if it, or a later one, has already been merged.
        """
        state = self._state()
        if run is not None and run <= state.run:
            return
        part_id = state.last + 1
        if is_staged := isinstance(rows, StagedBatch):
            self._parts.append(rows, part_id)
            n_rows = rows.n_rows
        else:
            n_rows = self._write_part(
                rows.withColumn(INGEST_BATCH, F.lit(part_id)), part_id
            )
        if state.last and not n_rows:
            return
        state = replace(state, last=part_id, rows=state.rows + n_rows)
        if part_id == state.base:
            state = replace(state, base_rows=n_rows)
        if n_rows and run is not None:
            state = replace(state, run=run, run_parts=(state.base, part_id))
        self._commit(state)
        if not is_staged:
            self._fold_if_due(state)

    def fold(self) -> None:
        """Compact the table into a single part so that reads need no shuffle."""
        state = self._state()
        if state.last > state.base:
            part_id = state.last + 1
            n_rows = self._write_part(self._read_parts(state.base, state.last), part_id)
            self._commit(
                replace(
                    state, base=part_id, last=part_id, base_rows=n_rows, rows=n_rows
                )
            )

    def _fold_if_due(self, state: _MergeState) -> None:
        if (
            state.rows >= 2 * state.base_rows
            and state.last - state.base >= _MERGES_BETWEEN_FOLDS
        ):
            self.fold()

    def _state(self) -> _MergeState:
        entry = self._journal.latest()
        return _MergeState(**entry["state"]) if entry else _MergeState()

    def _read_parts(self, first: int, last: int) -> DataFrame:
        return self._parts.read().where(F.col(INGEST_BATCH).between(first, last))

    def _combined(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        return rows.groupBy(*self._keys, *extra_keys).agg(*map(F.expr, self._totals))

    def _write_part(self, rows: DataFrame, part_id: int) -> int:
        self._parts.append(self._combined(rows), part_id)
        return self._parts.read_batch(part_id).count()

    def _commit(self, state: _MergeState) -> None:
        self._journal.add({"state": asdict(state)})
        self._show(state)

    def _show(self, state: _MergeState) -> None:
        keys = ", ".join(map(quoted, self._keys))
        source = f"{self._parts.name} WHERE {INGEST_BATCH} BETWEEN {state.base} AND {state.last}"
        query = (
            f"SELECT {keys}, {', '.join(self._totals)} FROM {source} GROUP BY {keys}"
        )
        if state.base == state.last:
            query = f"SELECT * EXCEPT ({INGEST_BATCH}) FROM {source}"
        ddl = f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM ({query}) WHERE {self._live}"
        run_ddl(self._spark, ddl)


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    conditions = (
        F.col(f"rows.{key}").eqNullSafe(F.col(f"wanted.{key}"))
        for key in keys_df.columns
    )
    lookup_df = broadcast_if_small(keys_df).alias("wanted")
    return rows.alias("rows").join(lookup_df, reduce(and_, conditions), "left_semi")
