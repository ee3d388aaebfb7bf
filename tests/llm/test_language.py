import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.language import (
    TrainingConfig,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_DOCS, Document, prose
from tests.support.compare import assert_same_rows

# 70 synthetic languages with disjoint four-letter alphabets.
ALPHABETS = {
    f"x{n:02}": "".join(chr(0x4E00 + 4 * n + i) for i in range(4)) for n in range(70)
}


@pytest.fixture(scope="module")
def model(table):
    rows = [
        Document(1, prose(lang, 400, letters), lang)
        for lang, letters in ALPHABETS.items()
    ]
    return train_language_model(table(rows))


def test_identifies_language_of_held_out_documents(spark, corpus_dir, corpus):
    labels = {doc.doc_id: doc.lang for doc in corpus}
    rows = queries.language_predictions(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    corrupted_lang = F.when(queries.is_held_out(), "wrong").otherwise(F.col("lang"))
    docs.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    relabelled = queries.language_predictions(spark, str(tmp_path))
    assert_same_rows(relabelled, queries.language_predictions(spark, corpus_dir))


def test_each_mask_bit_maps_to_a_distinct_language(model):
    texts = [prose("unseen", 20, letters) for letters in ALPHABETS.values()]
    predicted = model.predict(pa.array([*texts, "latin letters", "123 !?"]))
    assert (
        predicted["lang_pred"][:-2] == list(ALPHABETS)
        and min(predicted["score"][:-2]) > 0.9
    )
    assert (
        predicted["lang_pred"][-2:] == ["x00", "und"]
        and max(predicted["score"][-2:]) == 0
    )


def test_corrects_for_false_positives_of_saturated_bloom_filter(model):
    masks = model.masks.copy()
    rates = model.false_positive_rates.copy()
    masks[0] |= np.random.default_rng(0).random(masks.shape[1]) < 0.9
    half_known = pa.array([f"{prose(1, 300, ALPHABETS['x05'])} {prose(2, 300)}"])
    assert replace(model, masks=masks).predict(half_known)["lang_pred"] == ["x00"]
    rates[0] = 0.9**3
    corrected = replace(model, masks=masks, false_positive_rates=rates)
    assert corrected.predict(half_known)["lang_pred"] == ["x05"]


def test_mixed_language_text_has_small_margin(model):
    first_text, second_text = (
        prose(1, 200, ALPHABETS[lang]) for lang in ("x01", "x02")
    )
    pure, mixed, empty = model.predict(
        pa.array([first_text, f"{first_text} {second_text}", ""])
    )["margin"]
    assert pure > 0.9 and mixed < 0.1 and empty == 0


def test_long_text_is_not_truncated(model):
    text = f"{prose(1, 30_000, ALPHABETS['x01'])} {prose(2, 40_000, ALPHABETS['x69'])}"
    assert model.predict(pa.array([text]))["lang_pred"] == ["x69"]


def test_handles_edge_case_rows(odd_docs):
    result = identify_language(odd_docs, train_language_model(odd_docs))
    expected = [
        (d.doc_id, "en" if (d.text or "").strip() else "und", "extra")
        for d in EDGE_CASE_DOCS
    ]
    assert_same_rows(result.select("doc_id", "lang_pred", "size"), expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in result.collect())


def test_empty_model_predicts_undetermined(table, model):
    empty_model = train_language_model(table([]))
    result = identify_language(table([Document(1, "words")]), empty_model)
    assert_same_rows(result.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_language(table([]), model).collect() == []


def test_rejects_too_many_languages(table):
    docs = table([Document(n, "text", str(n)) for n in range(3)])
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(docs, TrainingConfig(max_languages=2))
