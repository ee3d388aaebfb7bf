from collections import Counter, defaultdict
from itertools import cycle

import pytest

from landfall.llm import queries
from landfall.llm.mixing import mix_sources
from tests.llm.corpus import EDGE_CASE_DOCS, Document, split_words
from tests.support.compare import assert_same_rows

# The small source hits its epoch cap, while the large source is only partially sampled.
SKEWED_DOCS = [
    Document(
        n,
        "w " * (5 + n % 30),
        "small" if n % 20 == 0 else "mid" if n % 4 == 1 else "large",
    )
    for n in range(400)
]


def compute_redistributed_targets(sizes, weights, budget):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 2.0 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def assert_is_standard_mix(usage, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    targets = compute_redistributed_targets(sizes, weights, 1.5 * sizes.total())
    rows = usage.collect()
    expected = [
        (d.doc_id, len(split_words(d.text)), sizes[d.source], targets[d.source])
        for d in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
        assert len({row.taken // row.size for row in source_rows} & {0, 2}) <= 1


def test_mix_usage_meets_every_source_target(spark, corpus_dir, corpus):
    assert_is_standard_mix(queries.mix_usage(spark, corpus_dir), corpus)


def test_redistributes_excess_budget_of_capped_source_deterministically(table):
    usage = queries.build_default_mix(table(SKEWED_DOCS)).usage()
    assert_is_standard_mix(usage, SKEWED_DOCS)
    assert_same_rows(queries.build_default_mix(table(SKEWED_DOCS[::-1])).usage(), usage)


def test_schedule_interleaves_fixed_size_blocks_proportionally(table):
    mix = mix_sources(
        table(SKEWED_DOCS), {"large": 5, "mid": 3, "small": 1}, block_words=16
    )
    slot_lengths, block_by_slot = defaultdict(int), {}
    for row in mix.schedule.orderBy("slot", "offset").collect():
        assert row.offset == slot_lengths[row.slot]
        assert block_by_slot.setdefault(row.slot, (row.source, row.block)) == (
            row.source,
            row.block,
        )
        assert (
            0
            <= row.start
            < row.start + row.length
            <= len(split_words(SKEWED_DOCS[row.doc_id].text))
        )
        slot_lengths[row.slot] += row.length
    assert sum(length != 16 for length in slot_lengths.values()) <= 3

    totals = Counter(source for source, _ in block_by_slot.values())
    running_counts = Counter()
    for n_slots, (source, block) in enumerate(block_by_slot.values(), start=1):
        assert block == running_counts[source]
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - n_slots * totals[s] / len(block_by_slot)) < 4
            for s in totals
        )


def test_excludes_unweighted_sources_and_caps_others_at_max_epochs(table):
    usage = mix_sources(table(SKEWED_DOCS), {"small": 1}, max_epochs=3).usage()
    assert all(
        row.taken == 3 * row.size * (row.source == "small") for row in usage.collect()
    )
    with pytest.raises(ValueError, match="below zero"):
        mix_sources(table(SKEWED_DOCS), [1, -1])


def test_handles_edge_case_rows(odd_docs, table):
    assert_is_standard_mix(queries.build_default_mix(odd_docs).usage(), EDGE_CASE_DOCS)
    assert_is_standard_mix(
        queries.build_default_mix(table(EDGE_CASE_DOCS[:3])).usage(), EDGE_CASE_DOCS[:3]
    )
    assert queries.build_default_mix(table([])).usage().collect() == []
