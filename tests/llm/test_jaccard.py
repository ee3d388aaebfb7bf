import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import jaccard, queries
from landfall.llm.jaccard import group_near_duplicates
from landfall.llm.link_groups import find_link_components
from landfall.llm.shingles import SimilarityConfig, bitmap
from landfall.operators.joins import HOT_KEY_ROWS_SETTING
from landfall.session import temporary_setting
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Document,
    ascii_lower,
    make_documents,
    prose,
    split_words,
)
from tests.support.compare import assert_same_rows


def brute_force_clusters(docs, width=5, threshold_pct=80):
    def build_shingles(text):
        words = split_words(ascii_lower(text or ""))
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, any(words)))
        }

    shingle_sets = [(doc.doc_id, build_shingles(doc.text)) for doc in docs]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, x), (b, y) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y)):
            overlap = len(x & y)
            if 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap):
                low, high = sorted((component[a], component[b]))
                component = {
                    node: low if c == high else c for node, c in component.items()
                }
    return [
        (doc_id, len(shingles), component[doc_id]) for doc_id, shingles in shingle_sets
    ]


def make_near_duplicates(seed, n_texts, n_words, max_edits):
    """Yield variants of one text with random word substitutions and truncation."""
    rng = random.Random(seed)
    for text_index in range(n_texts):
        words = prose(seed, n_words).split()
        for edit in range(rng.randint(1, max_edits)):
            words[rng.randrange(n_words)] = f"edit{text_index % 7}.{edit}"
        yield " ".join(words[: n_words - rng.randint(0, 3 * max_edits)])


def test_near_copy_groups_matches_brute_force(spark, corpus_dir, corpus):
    assert_same_rows(
        queries.near_copy_groups(spark, corpus_dir), brute_force_clusters(corpus)
    )


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 92)])
def test_splitting_and_salting_skewed_cells_preserves_links(
    spark, table, width, percent
):
    passage = prose("shared passage", 70)
    texts = [*make_near_duplicates(1, 120, 90, 3), *make_near_duplicates(2, 40, 130, 4)]
    texts += [f"{passage} {prose(n, 5 + n % 12)}" for n in range(60)]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(make_documents(texts), width, percent)
    assert 10 < len({component for _, _, component in expected}) < len(texts) - 10
    with temporary_setting(spark, HOT_KEY_ROWS_SETTING, "20"):
        result = group_near_duplicates(
            table(make_documents(texts)), SimilarityConfig(width, percent), block_size=4
        )
        assert_same_rows(result, expected)


def test_threshold_is_inclusive_at_every_size_and_clustering_is_transitive(table):
    sizes = [
        (n, n_shingles) for n in range(1, 60) for n_shingles in (5 * n, 4 * n, 3 * n)
    ]
    texts = [prose(n, n_shingles + 4) for n, n_shingles in sizes]
    chain_words = prose("chain", 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    assert_same_rows(
        group_near_duplicates(table(make_documents(texts))),
        brute_force_clusters(make_documents(texts)),
    )


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the number of tiled rows in each pass of the join."""
    counts = []
    original_links = jaccard._TiledJoin.links

    def links_spy(self, tiles):
        counts.append(tiles.count())
        return original_links(self, tiles)

    monkeypatch.setattr(jaccard._TiledJoin, "links", links_spy)
    return counts


@pytest.mark.parametrize("shortest_filling", [8, 14])
def test_pages_sharing_a_template_avoid_quadratic_tiling(
    table, tiled_rows, shortest_filling
):
    suffixes = [prose(n, 14 + n % 10) for n in range(600)] + [
        prose("last", shortest_filling)
    ]
    docs = make_documents([f"{prose('template', 104)} {suffix}" for suffix in suffixes])
    assert_same_rows(
        group_near_duplicates(table(docs), block_size=10), brute_force_clusters(docs)
    )
    assert sum(tiled_rows) < 3 * len(docs)


def test_large_near_duplicate_cluster_avoids_quadratic_tiling(table, tiled_rows):
    docs = make_documents([f"{prose('family', 100)} signed{n}" for n in range(1000)])
    result = group_near_duplicates(table(docs), block_size=10)
    assert_same_rows(result, [(doc.doc_id, 97, 0) for doc in docs])
    assert sum(tiled_rows) < 3 * len(docs)


def test_handles_edge_case_rows(odd_docs, table):
    assert_same_rows(
        group_near_duplicates(odd_docs), brute_force_clusters(EDGE_CASE_DOCS)
    )
    assert_same_rows(
        group_near_duplicates(table([Document(None, "")])), [(None, 0, None)]
    )
    assert group_near_duplicates(table([])).collect() == []


@given(*[st.sets(st.integers(0, 2**64 - 1), max_size=80)] * 3)
def test_bitmap_distance_is_lower_bound_on_symmetric_difference(
    shared, only_left, only_right
):
    sets = shared | only_left, shared | only_right
    signatures = [
        np.frombuffer(bitmap(np.array(sorted(s), np.uint64)), np.uint8) for s in sets
    ]
    left, right = (
        np.bitwise_xor.reduce(bits.reshape(-1, min(map(len, signatures))))
        for bits in signatures
    )
    assert np.bitwise_count(left ^ right).sum() <= len(sets[0] ^ sets[1])


def test_connected_components_span_partitions(spark):
    nodes = random.Random(0).sample(range(200), 200)
    links = [*zip(nodes, nodes[1:]), (500, 400), (400, 500), (600, 600)]
    components = find_link_components(
        spark.createDataFrame(links, "a long, b long"), links_per_task=20
    )
    assert_same_rows(components, [*((node, 0) for node in range(1, 200)), (500, 400)])


def test_sparse_cluster_is_linked_across_blocks(table):
    docs = make_documents([*make_near_duplicates(3, 400, 120, 5)])
    assert_same_rows(group_near_duplicates(table(docs)), brute_force_clusters(docs))
