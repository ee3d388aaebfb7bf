"""Group near-duplicate texts with an exact Jaccard self-join on word shingles.

Comparing all texts in a size band would be quadratic in the corpus size. Tiles are therefore built
only within *cells*: candidate groups of texts from adjacent size bands, formed by prefix filtering.
Within a tile, bitmap popcounts give an upper bound on each overlap. Only texts that still have a
candidate match are shingled again and shuffled for an exact intersection.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import column
from landfall.llm.batches import to_valid_utf8
from landfall.llm.link_groups import find_link_components
from landfall.llm.shingles import (
    SimilarityConfig,
    with_shingles,
    with_shingle_signatures,
)
from landfall.llm.tiles import filter_candidate_members, compute_spanning_edges
from landfall.operators.joins import HotKeys, broadcast_if_small, skew_join
from landfall.session import repartition_by_row_count, materialize

# Blocks of long texts get fewer members, which caps their shingle sets at about 16 MB per block.
_SHINGLES_PER_BLOCK = 2_000_000
# A cell is split into up to this many blocks of this many members before the block size increases.
_SPREAD_FACTOR = 64


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 1024,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id``.

    Similar texts are joined by an edge, and ``component_id`` is the smallest id in the connected
    component. Matching is exact, barring a collision of 64-bit shingle hashes between two texts.
    Texts are never truncated; a text that is null or has no words matches nothing.

    Rows with the same id form one node with the edges of all their texts. A row with a null id
    matches nothing and has a null component. Other columns are dropped. Empty input produces empty
    output. Each tile compares two blocks of up to ``block_size`` texts, which affects only speed.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("id"), to_valid_utf8(text_col).alias("text")
    )
    signatures = materialize(with_shingle_signatures(texts, similarity))
    n_texts = signatures.count()
    eligible = signatures.where(F.col("id").isNotNull() & (F.col("size") > 0))
    duplicates = _with_min_id_per_shared_key(
        eligible.select("id", "fingerprint"), "fingerprint"
    )
    duplicates = materialize(duplicates.where(F.col("id") != F.col("first")), n_texts)
    deduplicated = eligible.join(
        broadcast_if_small(duplicates), ["id", "fingerprint"], "left_anti"
    )

    tiled_join = _TiledJoin(texts, eligible, n_texts, similarity, block_size)
    cells = tiled_join.cells(deduplicated)
    duplicate_edges = duplicates.select(
        F.col("id").alias("a"), F.col("first").alias("b")
    )
    edges = tiled_join.links(_build_intra_block_tiles(cells)).union(duplicate_edges)
    components = find_link_components(repartition_by_row_count(edges, n_texts))
    multi_block_cells = cells.where(_compute_block_count(F.col("n_members")) > 1)
    if not multi_block_cells.isEmpty():
        edges = tiled_join.links(
            _build_cross_block_tiles(multi_block_cells, components)
        ).union(components)
        components = find_link_components(repartition_by_row_count(edges, n_texts))

    return signatures.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


class _TiledJoin:
    def __init__(
        self,
        texts: DataFrame,
        signatures: DataFrame,
        n_texts: int,
        similarity: SimilarityConfig,
        block_size: int,
    ):
        self._texts = texts
        self._n_texts = n_texts
        self._bitmaps = signatures.select("id", "size", "bitmap")
        self._similarity = similarity
        self._block_size = block_size
        # Just above the maximum size ratio of similar sets, so matches are at most one band apart.
        self._band_ratio = 1.001 * 100 / similarity.percent

    def cells(self, signatures: DataFrame) -> DataFrame:
        """Assign each ``id`` to a few cells so that any two similar texts share at least one.

        Each prefix shingle is represented by the smallest id that contains it. Near-duplicates
        share many prefix shingles but few representatives, so they are compared a few times
        instead of once per shingle.

        Positional filtering (Xiao et al., 2008): all shingles before the first one that two texts
        share are mismatches. A text is not assigned to a shingle's cell if that rules out even its
        best candidate. This prunes large sets of pages that share a template but are not similar.
        """
        size, position = F.col("size"), F.col("position")
        postings = signatures.select(
            "id", F.posexplode("prefix").alias("position", "shingle")
        )
        members = (
            _with_min_id_per_shared_key(postings, "shingle", earliest=F.min(position))
            .groupBy("first", "id")
            .agg(F.min(position).alias("position"), F.min("earliest").alias("earliest"))
            .join(signatures.select("id", size), "id")
            .where(
                self._similarity.allows(size - position, position + F.col("earliest"))
            )
            .withColumn(
                "band", F.floor(F.log(size) / math.log(self._band_ratio)).cast("int")
            )
        )
        replicated = members.withColumn("step", F.explode(F.lit([0, 1])))
        band = F.col("band") + F.col("step")
        block_capacity = F.ceil(
            _SHINGLES_PER_BLOCK / F.pow(F.lit(self._band_ratio), band + 1)
        )
        assignments = materialize(
            replicated.select(
                F.xxhash64("first", band).alias("cell"),
                "id",
                position,
                (F.col("step") == 0).alias("at_home"),
                F.least(block_capacity, F.lit(self._block_size)).alias("block_size"),
            ),
            self._n_texts,
        )
        cell_stats = assignments.groupBy("cell").agg(
            F.count("*").alias("n_members"),
            F.min("block_size").alias("block_size"),
            F.min(F.struct(position, "id"))["id"].alias("pivot"),
            F.max("at_home").alias("has_host"),
        )
        # Skip cells with only replicas from the band below; those are compared in their own band.
        candidate_cells = cell_stats.where(
            (F.col("n_members") > 1) & F.col("has_host")
        ).drop("has_host")
        cells = skew_join(assignments.select("cell", "id"), candidate_cells, ["cell"])
        return materialize(cells, self._n_texts)

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return edges connecting the similar members of each tile (``tile``, ``id``, ``label``)."""
        members = filter_candidate_members(
            tiles.join(self._bitmaps, "id"), self._similarity
        )
        members = materialize(members, self._n_texts)
        candidate_texts = self._texts.join(
            broadcast_if_small(members.select("id")), "id", "left_semi"
        )
        shingle_sets = with_shingles(candidate_texts, self._similarity)
        return compute_spanning_edges(
            members.join(shingle_sets, "id"), self._similarity
        )


def _with_min_id_per_shared_key(
    df: DataFrame, key: str, **extra_aggs: Column
) -> DataFrame:
    """Return the rows whose ``key`` is not unique, with the smallest id per key as ``first``.

    Regular keys are shuffled once. Hot keys are aggregated first and joined back with salting.
    """
    hot_keys = HotKeys.measure(df, [key])
    aggs = {"first": F.min("id"), "n": F.count("*"), **extra_aggs}
    window_aggs = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggs.items()
    }
    result = df.where(hot_keys.pieces() == 1).withColumns(window_aggs)
    if hot_keys.pieces_by_bucket:
        hot_rows = materialize(df.where(hot_keys.pieces() > 1))
        hot_key_stats = hot_rows.groupBy(key).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        result = result.unionByName(hot_keys.join(hot_rows, hot_key_stats))
    return result.where(F.col("n") > 1).drop("n")


def _build_intra_block_tiles(cells: DataFrame) -> DataFrame:
    """Split each cell into blocks, with one tile per block.

    The pivot, the member with the fewest unshared shingles, is replicated to every block to
    connect them.
    """
    n_blocks = _compute_block_count(F.col("n_members"))
    blocks = F.when(
        F.col("id") == F.col("pivot"), F.sequence(F.lit(0), n_blocks - 1)
    ).otherwise(F.array(_assign_block(n_blocks)))
    return cells.withColumn("block", F.explode(blocks)).select(
        F.xxhash64("cell", "block").alias("tile"), "id", F.col("id").alias("label")
    )


def _build_cross_block_tiles(
    multi_block_cells: DataFrame, components: DataFrame
) -> DataFrame:
    """Build tiles for the pairs in multi-block cells that could still add an edge.

    Members of a cell's largest component are already connected and need not be compared with each
    other. The cost of a large near-duplicate cluster is therefore proportional to its size times
    the number of remaining members, rather than quadratic.
    """
    labelled = materialize(
        multi_block_cells.join(components, F.col("id") == F.col("node"), "left")
        .withColumn("label", F.coalesce("component", "id"))
        .drop("node", "component"),
        multi_block_cells.count(),
    )
    component_sizes = labelled.groupBy("cell", "label").count()
    largest = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "label")).alias("largest")
    )
    n_remaining = F.col("n_members") - F.col("largest.count")
    n_remaining_blocks = F.ceil(n_remaining / F.col("block_size"))
    n_connected_blocks = _compute_block_count(F.col("largest.count"), n_remaining)
    in_largest = F.col("label") == F.col("largest.label")
    block = F.when(in_largest, n_remaining_blocks + _assign_block(n_connected_blocks))
    block = block.otherwise(_assign_block(F.greatest(n_remaining_blocks, F.lit(1))))
    n_partners = F.when(in_largest, n_remaining_blocks).otherwise(
        n_remaining_blocks + n_connected_blocks
    )
    tile = F.xxhash64("cell", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        skew_join(labelled, largest, ["cell"])
        .where(n_remaining_blocks > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(tile.alias("tile"), "id", "label")
    )


def _compute_block_count(n_members: Column, *min_sizes: Column) -> Column:
    target_size = F.greatest(
        n_members / _SPREAD_FACTOR, F.lit(_SPREAD_FACTOR), *min_sizes
    )
    return F.ceil(n_members / F.least(target_size, "block_size"))


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("cell", "id"), n_blocks)
