from collections import Counter

import pytest

import corpus_pipeline
from landfall.session import materialize
from tests.llm.corpus import EDGE_CASE_DOCS, Document, prose
from tests.support.compare import assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_each_stage_consumes_previous_stage_output(spark, table, tmp_path):
    clean = [Document(n, prose(n, 200), source="ab"[n % 2]) for n in range(100, 140)]
    rejected = [Document(2, "12 34 !?"), Document(3, prose(0, 50, "αβγδ"), lang=None)]
    exact_duplicate = clean[0]._replace(doc_id=4)
    near_duplicate = clean[1]._replace(doc_id=200, text=f"{clean[1].text} and more")
    docs = table([*clean, *rejected, exact_duplicate, near_duplicate])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = []
    for stage in STAGES.values():
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    language_filtered, exact_deduped, near_deduped, mixed, packed = results
    assert_same_rows(language_filtered, [*clean, exact_duplicate, near_duplicate])
    assert_same_rows(exact_deduped, [*clean, near_duplicate])
    assert_same_rows(near_deduped, clean)
    assert_same_rows(mixed, clean + [doc for doc in clean if doc.source == "a"])
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), packed)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("language_id", [4, 5, 7, 7, 8, 8, None, LOWEST, HIGHEST]),
        ("exact_dedup", [2, 3, 4, 5, 6, 7, 8, LOWEST, HIGHEST]),
        ("near_dedup", [1, 2, 3, 4, 6, 7, 8, LOWEST, HIGHEST]),
    ],
)
def test_filter_stage_does_not_modify_retained_edge_case_rows(
    spark, odd_docs, name, ids
):
    result = STAGES[name](spark, odd_docs, "")
    assert result.columns == list(Document._fields)
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert set(map(tuple, rows)) <= set(EDGE_CASE_DOCS)


def test_mixes_and_packs_edge_case_rows(spark, odd_docs):
    mixed = Counter(map(tuple, STAGES["mix_sources"](spark, odd_docs, "").collect()))
    assert (
        mixed.keys() <= set(EDGE_CASE_DOCS[3:])
        and set(mixed.values()) <= {1, 2}
        and len(mixed) > 3
    )
    first_pieces = STAGES["pack_sequences"](spark, odd_docs, "").where("piece = 0")
    assert_same_rows(first_pieces.select("doc_id"), [doc[:1] for doc in EDGE_CASE_DOCS])


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_empty_output(spark, table, name):
    assert STAGES[name](spark, table([]), "").collect() == []


def test_language_id_evaluates_udf_once(spark, odd_docs, capsys):
    STAGES["language_id"](spark, odd_docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
