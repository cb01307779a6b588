"""Tests for the sharded Kneser-Ney model and the quality classifier's perplexity thresholds."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.building import make_df, values
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from wakeline.llm.kneser_ney import UNKNOWN, train_kneser_ney
from wakeline.llm.quality import train_quality_classifier, select_trusted_documents
from wakeline.llm.queries import document_quality


class ReferenceKneserNey:
    """In-memory reference implementation of the textbook modified Kneser-Ney model."""

    def __init__(self, trigrams, tokens):
        self.tokens = tokens
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(trigrams)
        for order in (3, 2, 1):
            n = Counter(counts.values())
            scale = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[order] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / self.tokens
        followers = self.followers[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        if not followers:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = followers[ngram[-1]]
        backoff_mass = sum(discounts[min(count, 3)] for count in followers.values())
        return (
            ngram_count - discounts[min(ngram_count, 3)] + backoff_mass * backoff_prob
        ) / followers.total()


def test_sharded_scores_match_reference_model(spark):
    rng = random.Random(15)
    train_texts = [generate_text(rng, 60) for _ in range(150)] + [
        "rare! (shapes) 12 (twice) 7,"
    ]
    eval_texts = [
        train_texts[0],
        generate_text(rng, 80),
        generate_text(rng, 30, "bb"),
        "er er er er",
        "",
        "| #",
    ]
    model = train_kneser_ney(
        make_documents_df(spark, make_numbered_documents(train_texts)), max_words=200
    )

    def get_trigrams(text):
        keys = model.vocabulary.trigrams(pa.array([text]))[0].tolist()
        ngrams = [(key >> 16 & 0xFFFF, key >> 32, key & 0xFFFF) for key in keys]
        tokens = [1, 1, *(ngram[2] for ngram in ngrams)]
        assert (
            ngrams == list(zip(tokens, tokens[1:], tokens[2:]))
            and len(ngrams) == len(text.split()) + 1
        )
        return ngrams

    spelling_cost = model.vocabulary.spelling_cost
    reference_model = ReferenceKneserNey(
        [
            ngram
            for text in train_texts
            for ngram in get_trigrams(text)
            if UNKNOWN not in ngram
        ],
        len(spelling_cost),
    )
    assert sum(
        reference_model.probability((2, 3, token))
        for token in range(len(spelling_cost))
    ) == pytest.approx(1)
    scores = (
        model.score(make_documents_df(spark, make_numbered_documents(eval_texts)))
        .orderBy("id_key")
        .collect()
    )
    for text, row in zip(eval_texts, scores, strict=True):
        costs = [
            spelling_cost[ngram[2]] - math.log(reference_model.probability(ngram))
            for ngram in get_trigrams(text)
        ]
        assert (row.n_tokens, row.log_perplexity) == (
            len(costs),
            pytest.approx(sum(costs) / len(costs)),
        )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(16)
    rows = [
        make_document(n, generate_text(rng, 150, lang), lang)
        for n, lang in enumerate(["aa", "aa", "aa", "bb"] * 100)
    ]
    return train_quality_classifier(make_documents_df(spark, rows))


def test_filter_drops_junk_and_keeps_unseen_good_text(spark, classifier):
    rng = random.Random(17)
    good_rows = [
        make_document(n, generate_text(rng, 5 + 9 * n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    words = generate_text(rng, 200).split()
    junk_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        "er " * 200,
        "er " * 30 + "on " * 30,
    ]
    docs_df = make_documents_df(
        spark, good_rows + make_numbered_documents(junk_texts, first=100)
    )
    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and values(
        filtered_df, "doc_id"
    ) == list(range(40))


def test_thresholds_are_per_language(classifier):
    thresholds = dict(classifier.limits.collect())
    assert thresholds.keys() == {"aa", "bb"} and thresholds["aa"] != thresholds["bb"]


def test_classifies_every_edge_case_row_and_rejects_blank_text(spark, classifier):
    predictions = classifier.assess(
        make_documents_df(spark, make_edge_case_rows() + [make_document(9001, "")])
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) + 1
    kept_ids = {row.doc_id for row in predictions if row.kept}
    assert kept_ids >= {9005, 9006, 9007, 9100, 9101, None} and not kept_ids & {
        9000,
        9001,
        9002,
        2**62,
    }


def test_empty_training_set_keeps_all_non_blank_documents(spark):
    docs_df = make_documents_df(spark, make_numbered_documents(["| | |", " ", "words"]))
    assert values(
        train_quality_classifier(docs_df.limit(0)).keep_good(docs_df), "doc_id"
    ) == [0, 2]


def test_trusted_documents_require_good_label_and_no_toxic_flag(spark):
    label_values = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, None, 0),
        (4, 0, 0),
        (None, 1, 0),
    ]
    rows = [dict(zip(("doc_id", "quality", "toxic"), label)) for label in label_values]
    labels_df = make_df(spark, rows, "doc_id bigint, quality int, toxic int")
    assert values(
        select_trusted_documents(
            make_documents_df(spark, make_numbered_documents("abcdef")), labels_df
        ),
        "doc_id",
    ) == [0, 1]


def test_query_predictions_agree_with_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row.kept for row in document_quality(spark, sample_dir).collect()
    }
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]])
        for row in read_sample_rows(sample_dir, "labels")
    )
    assert len(predictions) == len(read_sample_rows(sample_dir))
    assert (
        confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
