"""Graph analysis of editors and pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.changes.activity import PAGE_KEY
from landfall.functions.expressions import all_present
from landfall.operators.components import connected_components
from landfall.operators.joins import skew_join
from landfall.operators.pagerank import pagerank
from landfall.session import checkpointed

# [[target]] or [[target|label]]
_WIKILINK_PATTERN = r"\[\[([^\[\]|]++)(?:\|[^\[\]]*+)?\]\]"


def find_editor_communities(events: DataFrame) -> DataFrame:
    """Group human editors into connected components based on the pages they share.

    Linking each editor to the page's minimum username gives the same components as linking all
    pairs of its editors.
    """
    is_human_edit = ~F.col("bot") & F.col("type").isin("edit", "new")
    editor_pages = checkpointed(
        events.where(is_human_edit & all_present("user", *PAGE_KEY))
        .select("user", *PAGE_KEY)
        .distinct()
    )
    min_editors = editor_pages.groupBy(*PAGE_KEY).agg(F.min("user").alias("b"))
    edges = skew_join(editor_pages, min_editors, PAGE_KEY).withColumnRenamed(
        "user", "a"
    )
    components = connected_components(edges).withColumnRenamed("node", "user")
    members = checkpointed(
        editor_pages.select("user")
        .distinct()
        .join(components, "user", "left")
        .select("user", F.coalesce("component", "user").alias("community"))
    )
    sizes = members.groupBy("community").agg(F.count("*").alias("community_size"))
    return skew_join(members, sizes, ["community"]).select(
        "user", "community", "community_size"
    )


def extract_page_links(events: DataFrame) -> DataFrame:
    """Extract each page's distinct ``target`` links from edit summaries, excluding self-links."""
    targets = F.regexp_extract_all("comment", F.lit(_WIKILINK_PATTERN), 1)
    return (
        events.where(all_present(*PAGE_KEY) & F.col("comment").contains("[["))
        .select(*PAGE_KEY, F.explode(targets).alias("target"))
        .where(F.col("target") != F.col("title"))
        .distinct()
    )


def compute_page_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for each site's pages, using the links from ``extract_page_links``."""
    ranks = pagerank(
        extract_page_links(events).toDF("graph", "source", "target"), iterations
    )
    return ranks.toDF(*PAGE_KEY, "n_inbound", "score")
