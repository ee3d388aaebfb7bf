"""Extract the main text of web pages by removing each site's template."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import column, let
from landfall.llm.batches import annotate
from landfall.llm.html_blocks import read_page
from landfall.operators.joins import lookup_join
from landfall.session import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
# Captures the URL path without its last segment, which is the page name even with a trailing slash.
_FOLDER_PATTERN = r"//[^/?#]*+([^?#]*)/[^/?#]"
_PAGE_FIELDS = """
    blocks array<string>, subtrees array<struct<hash: long, first: int, last: int, prose: boolean>>
"""


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and share of pages that must contain a subtree for it to count as template."""

    min_pages: int
    min_share: float

    def is_reached(self, n_pages: Column, total_pages: Column) -> Column:
        return (n_pages >= self.min_pages) & (n_pages >= self.min_share * total_pages)


def extract_main_text(
    pages: DataFrame,
    layout_threshold: TemplateThreshold = TemplateThreshold(
        min_pages=3, min_share=0.05
    ),
    prose_threshold: TemplateThreshold = TemplateThreshold(min_pages=5, min_share=0.8),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's id, URL, extracted ``text`` and ``n_template_blocks``.

    Every element's subtree is hashed and counted across the pages of its host, and recurring
    subtrees are removed. Because articles quote each other, likely prose (a paragraph, part of a
    marked-up article, or most of its page) must reach ``prose_threshold``; other subtrees must
    reach ``layout_threshold``. Each URL folder, at any depth, is also treated as a section, within
    which any subtree that reaches ``prose_threshold`` is removed. If those subtrees make up most of
    the section's text, its pages are treated as versions of one article and the text is retained.

    Frequency cannot detect reader comments, rotating ads or boilerplate on hosts with few pages,
    so blocks that the markup places outside the main content are also dropped.

    The remaining blocks are joined with single spaces in document order, with character references
    decoded and whitespace collapsed. Pages are never truncated. Null or empty HTML produces empty
    text. A page whose URL is null or has no host has no template. Pages with identical subtrees are
    counted once, so duplicate rows are not mistaken for a template, but all rows are returned. Ids
    may be null. Other columns are dropped. Empty input produces empty output.
    """
    host = F.nullif(
        F.lower(F.regexp_extract(column(url_col), _HOST_PATTERN, 1)), F.lit("")
    )
    raw_pages = pages.select(
        column(id_col).alias("id"),
        column(url_col).alias("url"),
        host.alias("host"),
        F.regexp_extract(column(url_col), _FOLDER_PATTERN, 1).alias("folder"),
        column(html_col).alias("html"),
    )
    parsed = annotate(raw_pages, "html", _PAGE_FIELDS, _parse_pages).drop("html")
    parsed = materialize(parsed, compression="zstd")
    host_templates = materialize(
        _find_host_templates(parsed, layout_threshold, prose_threshold)
    )
    marked = lookup_join(parsed, host_templates, ["host"], "left").withColumn(
        "gone", _template_block_indices()
    )
    marked = marked.drop("layout", "prose")
    folder_templates = materialize(_find_folder_templates(marked, prose_threshold))
    marked = lookup_join(
        marked, folder_templates, ["host", "folder"], "left"
    ).withColumn(
        "gone",
        F.array_union("gone", _matching_block_indices(F.col("subtrees"), "shared")),
    )
    content_indices = F.array_except(F.transform("blocks", lambda _, i: i), "gone")
    return marked.select(
        F.col("id").alias(id_col),
        F.col("url").alias(url_col),
        F.array_join(
            F.transform(content_indices, lambda i: F.col("blocks")[i]), " "
        ).alias("text"),
        F.size("gone").cast("long").alias("n_template_blocks"),
    )


def _parse_pages(htmls: pa.Array) -> dict:
    blocks, subtrees = zip(*map(read_page, htmls.to_pylist()))
    return {"blocks": blocks, "subtrees": subtrees}


def _find_host_templates(
    parsed: DataFrame,
    layout_threshold: TemplateThreshold,
    prose_threshold: TemplateThreshold,
) -> DataFrame:
    """Return each host's recurring subtree hashes in ``layout`` and ``prose`` arrays, by threshold.

    Regardless of host size, each array is at most ``1 / min_share`` times the host's average
    number of hashes per page.
    """
    pages = materialize(
        parsed.where(F.col("host").isNotNull() & (F.size("subtrees") > 0))
        .select("host", F.array_distinct("subtrees.hash").alias("hashes"))
        .distinct()
    )
    host_sizes = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    recurring = (
        pages.select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
        .where(
            F.col("count") >= min(layout_threshold.min_pages, prose_threshold.min_pages)
        )
    )
    aggregations = [
        F.collect_list(
            F.when(
                threshold.is_reached(F.col("count"), F.col("host_pages")), F.col("hash")
            )
        ).alias(name)
        for name, threshold in (
            ("layout", layout_threshold),
            ("prose", prose_threshold),
        )
    ]
    return (
        lookup_join(recurring, host_sizes, ["host"]).groupBy("host").agg(*aggregations)
    )


def _find_folder_templates(
    marked: DataFrame, threshold: TemplateThreshold
) -> DataFrame:
    """Return, as ``shared``, the template hashes of all sections that contain each folder."""
    keys = ["host", "section"]
    in_section = (
        F.col("host").isNotNull() & (F.col("folder") != "") & (F.size("subtrees") > 0)
    )
    page_hash = F.xxhash64("subtrees.hash").alias("page")
    pages = materialize(
        marked.where(in_section).select(
            "host", "folder", page_hash, *_remaining_content_columns()
        )
    )
    pages = pages.withColumn("section", F.explode(_section_hashes()))
    distinct_pages = materialize(pages.drop("folder").distinct())
    section_sizes = distinct_pages.groupBy(keys).agg(
        F.count("*").alias("section_pages")
    )
    recurring = (
        distinct_pages.select(
            *keys, F.explode(F.array_distinct("subtrees.hash")).alias("hash")
        )
        .groupBy(*keys, "hash")
        .count()
        .where(F.col("count") >= threshold.min_pages)
    )
    shared_hashes = materialize(
        lookup_join(
            recurring,
            section_sizes.where(F.col("section_pages") >= threshold.min_pages),
            keys,
        )
        .where(threshold.is_reached(F.col("count"), F.col("section_pages")))
        .groupBy(keys)
        .agg(F.collect_list("hash").alias("shared"))
    )
    removed_chars = F.transform(
        _matching_block_indices(F.col("subtrees"), "shared"),
        lambda i: F.col("chars")[i],
    )
    eligible_sections = (
        lookup_join(distinct_pages, shared_hashes, keys)
        .groupBy(keys)
        .agg(
            F.sum(_array_sum(F.col("chars")) - 2 * _array_sum(removed_chars)).alias(
                "surplus"
            )
        )
        .where(F.col("surplus") >= 0)
    )
    templates = materialize(shared_hashes.join(eligible_sections, keys, "left_semi"))
    return (
        lookup_join(pages.select(*keys, "folder").distinct(), templates, keys)
        .groupBy("host", "folder")
        .agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("shared"))
    )


def _section_hashes() -> Column:
    """Return hashes of a page's folder and each of its ancestors, excluding the host root."""
    depths = F.sequence(F.lit(2), F.size(F.split("folder", "/")))
    return F.transform(
        depths, lambda depth: F.xxhash64(F.slice(F.split("folder", "/"), 1, depth))
    )


def _remaining_content_columns() -> list[Column]:
    """Return each block's length as ``chars`` (0 if removed) and the subtrees with text left."""

    def filter_nonempty_subtrees(lengths: Column) -> Column:
        return F.filter(
            "subtrees",
            lambda tree: F.exists(
                _subtree_block_indices(tree), lambda i: lengths[i] > 0
            ),
        )

    block_lengths = F.transform(
        "blocks",
        lambda block, i: F.coalesce(
            F.when(~F.array_contains("gone", i), F.length(block)), F.lit(0)
        ),
    )
    return [
        block_lengths.alias("chars"),
        let(block_lengths, filter_nonempty_subtrees).alias("subtrees"),
    ]


def _template_block_indices() -> Column:
    """Return the indices of a page's blocks that belong to its host's template."""

    def match_template(kind: str) -> Column:
        candidates = F.filter(
            "subtrees", lambda subtree: subtree["prose"] == (kind == "prose")
        )
        return _matching_block_indices(candidates, kind)

    return F.array_union(match_template("layout"), match_template("prose"))


def _matching_block_indices(subtrees: Column, hashes_col: str) -> Column:
    """Return the block indices covered by the ``subtrees`` whose hash is in ``hashes_col``."""
    matched_subtrees = let(
        F.array_intersect("subtrees.hash", hashes_col),
        lambda hashes: F.filter(
            subtrees, lambda tree: F.array_contains(hashes, tree["hash"])
        ),
    )
    return F.array_distinct(
        F.flatten(F.transform(matched_subtrees, _subtree_block_indices))
    )


def _subtree_block_indices(subtree: Column) -> Column:
    return F.sequence(subtree["first"], subtree["last"])


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
