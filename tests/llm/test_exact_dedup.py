from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.llm.exact_dedup import mark_exact_duplicates
from landfall.llm.hash_directory import build_hash_directory
from tests.llm.corpus import EDGE_CASE_DOCS, Document, make_documents
from tests.support.compare import assert_same_rows

HASH_FUNCTIONS = {
    "good": F.xxhash64,
    "colliding": lambda text: F.xxhash64(F.length(text)),
    "constant": lambda text: F.lit(-1),
}


def brute_force_dedup(docs):
    ids_by_text = defaultdict(list)
    for doc in docs:
        ids_by_text[doc.text or ""].append(doc.doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("quality", HASH_FUNCTIONS)
def test_dedup_is_exact_with_hash_collisions_and_overflow_pages(table, quality):
    docs = make_documents(
        ["a third of all" if n % 3 == 0 else f"text {n % 250}" for n in range(600)]
    )
    result = mark_exact_duplicates(
        table(docs), page_bytes=3000, hash_key=HASH_FUNCTIONS[quality]
    )
    assert_same_rows(result, brute_force_dedup(docs))


@given(st.lists(st.integers(0, 50), min_size=16, max_size=16), st.integers(1, 400))
def test_splits_only_buckets_over_capacity(loads, capacity):
    directory = build_hash_directory(loads, capacity)
    global_depth = max(bucket.depth for bucket in directory)
    assert len(directory) == 2**global_depth
    assert sum(bucket.load for bucket in set(directory)) == sum(loads)
    for slot, bucket in enumerate(directory):
        assert bucket.prefix == slot >> (global_depth - bucket.depth)
        assert bucket.load <= capacity or bucket.depth == 4
        shift = 5 - bucket.depth
        parent_loads = [
            n for key, n in enumerate(loads) if key >> shift == bucket.prefix // 2
        ]
        assert bucket.depth == 0 or sum(parent_loads) > capacity


def test_breaks_id_ties_by_carry_columns(table):
    docs = [Document(1, "same", source="b"), Document(1, "same", source="a")]
    result = mark_exact_duplicates(table(docs), carry=["source", "text"])
    assert_same_rows(
        result, [(1, 1, 2, True, "a", "same"), (1, 1, 2, False, "b", "same")]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, table):
    result = mark_exact_duplicates(odd_docs, carry=["key", "page", "kept"])
    assert_same_rows(
        result, [(*row, "extra", "extra") for row in brute_force_dedup(EDGE_CASE_DOCS)]
    )
    assert mark_exact_duplicates(table([])).collect() == []
