import math
import random
import string
from collections import defaultdict

import pytest

from landfall.llm.line_dedup import dedup_lines, build_keep_bitmaps
from landfall.operators.joins import HOT_KEY_ROWS_SETTING
from landfall.session import temporary_setting
from tests.llm.corpus import EDGE_CASE_DOCS, Document, ascii_lower, make_documents
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def brute_force_line_dedup(docs, min_chars, min_docs):
    def normalize(line):
        return ascii_lower(line.strip(string.whitespace))

    def rank(doc):
        return -math.inf if doc.doc_id is None else doc.doc_id

    ranks_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc.text or "").split("\n"):
            ranks_by_line[normalize(line)].add(rank(doc))
    max_rank = {
        key: max(ranks)
        for key, ranks in ranks_by_line.items()
        if len(key) >= min_chars and len(ranks) >= min_docs
    }
    for doc in docs:
        lines = (doc.text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_rank.get(normalize(line), rank(doc)) == rank(doc)
        ]
        yield doc.doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize("hot_rows", ["50000", "3"])
def test_matches_brute_force_with_and_without_hot_key_splitting(spark, table, hot_rows):
    rng = random.Random(0)
    line_formats = ["{}", " {}\r", "\x0b{}\t", " {}"]
    lines = ["Everywhere", "EVERYWHERE", "Ééééé", "ééééé", "😀😀😀😀", ""] * 30
    lines += [f"line {n}" for n in range(500)]
    texts = [
        "\n".join(
            rng.choice(line_formats).format(line)
            for line in rng.choices(lines, k=n_lines)
        )
        for n_lines in range(150)
    ]
    with temporary_setting(spark, HOT_KEY_ROWS_SETTING, hot_rows):
        result = dedup_lines(table(make_documents(texts)), min_chars=5, min_docs=5)
        assert_same_rows(
            result.select(RESULT_COLUMNS),
            brute_force_line_dedup(make_documents(texts), 5, 5),
        )


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(table):
    lines = [f"line {n}" for n in range(100_000)]
    docs = table(
        [Document(1, "\n".join(lines)), Document(2, "line 1\nline 63\nline 99999")]
    )
    bitmaps = build_keep_bitmaps(docs, min_chars=1, min_docs=2).select("doc_id", "keep")
    assert_same_rows(
        bitmaps, [(1, {0: 2**63 - 1 - 2, 99_999 // 64: ~(1 << 99_999 % 64)})]
    )
    assert (
        dedup_lines(docs, 1, 2)
        .where("doc_id = 1")
        .first()
        .text.endswith("\nline 99998")
    )


def test_handles_edge_case_rows(odd_docs, table):
    result = dedup_lines(odd_docs, min_chars=3, min_docs=2)
    assert_same_rows(
        result.select(RESULT_COLUMNS), brute_force_line_dedup(EDGE_CASE_DOCS, 3, 2)
    )
    assert result.where("keep = 'extra' AND row = 'extra'").count() == len(
        EDGE_CASE_DOCS
    )
    assert dedup_lines(table([])).collect() == []
