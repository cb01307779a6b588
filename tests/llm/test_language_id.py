"""Tests for language identification: weight sparsity, and accuracy and calibration on held-out texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from wakeline.llm.language_id import (
    TrainingConfig,
    fit_temperature,
    count_hashed_ngrams,
    log_softmax,
    train_language_identifier,
)
from wakeline.llm.queries import document_languages


def generate_multilingual_documents(seed, docs_per_language, n_words):
    rng = random.Random(seed)
    return [
        make_document(doc_id, generate_text(rng, n_words, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * docs_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_multilingual_documents(11, 120, 40) + make_edge_case_rows()
    return train_language_identifier(
        make_documents_df(spark, rows), TrainingConfig(texts_per_language=60)
    )


def test_ngrams_are_counted_per_text():
    vectors = count_hashed_ngrams(pa.array(["AbAb", ""]))
    assert vectors.lengths.tolist() == [3 + 4 + 4, 1 + 1]
    assert vectors.row_sums(vectors.values).tolist() == [6 + 5 + 4, 2 + 1]


def test_classifies_unseen_texts_without_label_column(spark, model):
    rows = generate_multilingual_documents(12, 50, 8)
    predictions = model.predict(
        make_documents_df(spark, rows).select("doc_id", "text")
    ).collect()
    assert sum(
        row.lang_pred == rows[row.doc_id]["lang"] for row in predictions
    ) >= 0.98 * len(rows)


def test_prediction_uses_full_text_not_only_prefix(spark, model):
    rng = random.Random(13)
    text = f"{generate_text(rng, 20, 'aa')} {generate_text(rng, 20_000, 'cc')}"
    assert (
        model.predict(make_documents_df(spark, make_numbered_documents([text])))
        .first()
        .lang_pred
        == "cc"
    )


def test_regularization_zeroes_weights_of_some_seen_ngrams(model):
    seen_mask = model.idf < model.idf.max()
    assert 0.05 < (model.weights[:, seen_mask] == 0).mean() < 1
    assert not model.weights[:, ~seen_mask].any()


def test_edge_case_rows_without_letters_are_undetermined(spark, model):
    predictions = model.predict(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    } == dict.fromkeys([9000, 9001, 9002, -5], 0.0)


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("bb", ("bb", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, lang, expected):
    docs = make_documents_df(spark, [make_document(1, "some text", lang)])
    assert train_language_identifier(docs, TrainingConfig(epochs=1)).predict(
        docs
    ).collect() == [(1, *expected)]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(14)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = (np.exp(log_softmax(logits)).cumsum(axis=1) < rng.random((5000, 1))).sum(
        axis=1
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    labels_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)
    }
    predictions = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels_by_doc_id
    }
    accuracy = np.mean(
        [
            row.lang_pred == labels_by_doc_id[row.doc_id]
            for row in predictions
            if row.held_out
        ]
    )
    assert accuracy > 0.98
    assert np.mean([row.score for row in predictions if row.held_out]) == pytest.approx(
        accuracy, abs=0.03
    )
