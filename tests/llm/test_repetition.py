from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import queries
from landfall.llm.repetition import RepetitionRules, check_repetition
from landfall.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents, prose, split_words
from tests.support.compare import assert_same_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
SEQUENCES = st.lists(st.integers(0, 2), max_size=40)


def find_repeated_ngram_positions(words, width):
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        i + k
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(width)
    }


def base_counts(doc):
    text = doc.text or ""
    words = split_words(doc.text)
    lines = [line for line in text.split("\n") if split_words(line)]
    n_repeated = len(find_repeated_ngram_positions(words, 3))
    return (
        *(
            doc.doc_id,
            len(words),
            sum(map(len, words)),
            sum(map(text.count, "#*$%&|<>")),
        ),
        *(
            len(lines) - len(set(lines)),
            n_repeated,
            len(words) < 50 or 2 * n_repeated > len(words),
        ),
    )


@given(SEQUENCES)
def test_builds_sorted_suffix_array_and_lcp_array(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.int64))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    for a, b, length in zip(suffix_array, suffix_array[1:], lcp):
        assert symbols[a : a + length] == symbols[b : b + length]
        assert symbols[a : a + length + 1] != symbols[b : b + length + 1]


@given(SEQUENCES)
def test_maximal_repeats_match_brute_force(symbols):
    n = len(symbols)
    spans = [(a, b) for a in range(n) for b in range(a + 1, n + 1)]
    counts = Counter(tuple(symbols[a:b]) for a, b in spans)
    repeats = {(a, b) for a, b in spans if counts[tuple(symbols[a:b])] > 1}
    maximal = [
        (a, b - a) for a, b in sorted(repeats) if not {(a - 1, b), (a, b + 1)} & repeats
    ]
    assert list(zip(*find_maximal_repeats(np.array(symbols, np.int64)))) == maximal


def test_repetition_report_matches_reference_counts(spark, corpus_dir, corpus):
    report = queries.repetition_report(spark, corpus_dir)
    assert_same_rows(report.select(BASE_COLUMNS), map(base_counts, corpus))
    assert report.where("base_failed AND kept").count() == 0
    assert (
        report.where("kept").count() >= 0.99 * report.where("NOT base_failed").count()
    )


def test_repeat_spans_equal_union_of_repeated_ngrams(table):
    docs = make_documents([prose(seed, 80, "a") for seed in range(40)])
    result = check_repetition(table(docs), RepetitionRules(passage_words=4)).collect()
    assert any(len(row.repeat_spans) > 1 for row in result)
    for row in result:
        covered = [i for start, end in row.repeat_spans for i in range(start, end)]
        assert covered == sorted(
            find_repeated_ngram_positions(split_words(row.text), 4)
        )
        assert row.covered_fraction == len(covered) / 80


def test_each_threshold_rejects_text_that_passes_base_rules(table):
    def make_repeated_text(n_repeated, n_between):
        return " ".join(
            [prose("x", n_repeated), prose("y", n_between), prose("x", n_repeated)]
        )

    docs = make_documents(
        [
            make_repeated_text(15, 70),
            make_repeated_text(20, 60),
            make_repeated_text(251, 3000),
        ]
    )
    result = check_repetition(table(docs)).select(
        "base_failed", "longest_repeat", "kept"
    )
    assert_same_rows(
        result, [(False, 15, True), (False, 20, False), (False, 251, False)]
    )


def test_evaluates_edge_case_rows_independently(odd_docs, table):
    result = check_repetition(odd_docs)
    assert_same_rows(result.select(BASE_COLUMNS), map(base_counts, EDGE_CASE_DOCS))
    assert result.where("longest_repeat = 29999 AND size = 'extra'").count() == 1
    assert check_repetition(table([])).collect() == []
