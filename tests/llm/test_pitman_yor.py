"""Tests for the Pitman-Yor language model and the distribution of its table count sampler."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_into_words,
)
from wakeline.llm import parcels
from wakeline.llm.pitman_yor import SamplingConfig, train_pitman_yor
from wakeline.llm.pitman_yor_scoring import score_documents
from wakeline.llm.queries import language_model_scores
from wakeline.llm.seating import log_stirling_rows, sample_tables

END_TOKEN = " "
FAST_SAMPLING = SamplingConfig(burn_in=0, samples=1)


def tokenize_text(text):
    return [*split_into_words(text), END_TOKEN]


def get_bigrams(text):
    return list(zip([END_TOKEN, *split_into_words(text)], tokenize_text(text)))


def assert_counts_match_reference(scores, train_rows, eval_rows):
    train_counts = Counter(
        token for row in train_rows for token in tokenize_text(row["text"])
    )
    smoothed_total = train_counts.total() + len(train_counts) + 1
    tokens_by_doc = {}
    for row in eval_rows:
        tokens_by_doc.setdefault(row["doc_id"], []).extend(tokenize_text(row["text"]))
    assert len(scores) == len(tokens_by_doc)
    for row in scores:
        doc_tokens = tokens_by_doc[row.doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in train_counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((train_counts[token] + 1) / smoothed_total)
                for token in doc_tokens
            )
        )
        assert -math.inf < row.score <= 0


def test_stirling_numbers_sum_over_all_seating_arrangements():
    *_, fourth_row = log_stirling_rows(0.5, 4)
    assert np.exp(fourth_row) == pytest.approx(
        [0.5 * 1.5 * 2.5, 4 * 0.5 * 1.5 + 3 * 0.5 * 0.5, 6 * 0.5, 1]
    )


@pytest.mark.parametrize("customers", [2, 30, 257, 3000])
@pytest.mark.parametrize("rate", [0.05, 3.0, 100.0, 5000.0])
@pytest.mark.parametrize("discount", [0.3, 0.8])
def test_sampled_table_counts_follow_conditional_distribution(
    customers, rate, discount
):
    *_, log_stirling = log_stirling_rows(discount, customers)
    table_counts = np.arange(1, customers + 1)
    log_weights = log_stirling + table_counts * np.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    samples = sample_tables(
        np.full(20_000, customers),
        np.full(20_000, rate),
        discount,
        np.random.default_rng(9),
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        (probs @ (table_counts - mean) ** 2) ** 0.5, rel=0.1, abs=0.02
    )


def test_averaged_predictions_approximate_exact_posterior(spark):
    train_texts = ["a a a b a a b", "a a b b a"]
    eval_texts = ["a b", "b b b", "unseen a", ""]
    model = train_pitman_yor(
        make_documents_df(spark, make_numbered_documents(train_texts)),
        SamplingConfig(burn_in=1, samples=12, strength=2.0),
    )
    strength, bigram_discount, unigram_discount, uniform_prob = model.prior
    bigram_counts = Counter(
        bigram for text in train_texts for bigram in get_bigrams(text)
    )

    def seating_weight(customers, tables, discount):
        log_stirling = list(log_stirling_rows(discount, 20))
        stirling_product = math.prod(
            math.exp(log_stirling[count - 1][tables[word] - 1])
            for word, count in customers.items()
        )
        new_table_factor = math.prod(
            strength + discount * i for i in range(sum(tables.values()))
        )
        return (
            stirling_product
            * new_table_factor
            / math.prod(strength + i for i in range(sum(customers.values())))
        )

    def predict(customers, tables, discount, word, backoff_prob):
        mass = (
            customers[word]
            - discount * tables[word]
            + (strength + discount * tables.total()) * backoff_prob
        )
        return mass / (strength + customers.total())

    def filter_by_context(context, counts):
        return Counter(
            {
                word: count
                for (prev_word, word), count in counts.items()
                if prev_word == context
            }
        )

    evidence, weighted_probs = 0.0, Counter()
    for assignment in product(
        *(range(1, count + 1) for count in bigram_counts.values())
    ):
        bigram_tables, unigram_customers = (
            dict(zip(bigram_counts, assignment)),
            Counter(),
        )
        for (_, word), tables in bigram_tables.items():
            unigram_customers[word] += tables
        bigram_weight = math.prod(
            seating_weight(
                filter_by_context(ctx, bigram_counts),
                filter_by_context(ctx, bigram_tables),
                bigram_discount,
            )
            for ctx in unigram_customers
        )
        for unigram_assignment in product(
            *(range(1, count + 1) for count in unigram_customers.values())
        ):
            unigram_tables = Counter(dict(zip(unigram_customers, unigram_assignment)))
            joint_prob = (
                bigram_weight
                * seating_weight(unigram_customers, unigram_tables, unigram_discount)
                * uniform_prob ** unigram_tables.total()
            )
            evidence += joint_prob
            for context, word in {
                bigram for text in eval_texts for bigram in get_bigrams(text)
            }:
                unigram_prob = predict(
                    unigram_customers,
                    unigram_tables,
                    unigram_discount,
                    word,
                    uniform_prob,
                )
                bigram_prob = predict(
                    filter_by_context(context, bigram_counts),
                    filter_by_context(context, bigram_tables),
                    bigram_discount,
                    word,
                    unigram_prob,
                )
                weighted_probs[context, word] += joint_prob * bigram_prob

    for row in score_documents(
        model, make_documents_df(spark, make_numbered_documents(eval_texts))
    ).collect():
        expected_score = sum(
            math.log10(weighted_probs[bigram] / evidence)
            for bigram in get_bigrams(eval_texts[row.doc_id])
        )
        assert row.score == pytest.approx(expected_score, abs=0.08)


def test_edge_case_counts_are_exact_with_many_shared_shards(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    rng = random.Random(10)
    train_rows = (
        make_numbered_documents(
            generate_text(rng, 50) + " very common" * 100 for _ in range(40)
        )
        + make_edge_case_rows()
    )
    eval_rows = train_rows + make_numbered_documents(
        (generate_text(rng, 50, lang) for lang in ("aa", "bb")), first=100
    )
    model = train_pitman_yor(make_documents_df(spark, train_rows), FAST_SAMPLING)
    scores = score_documents(model, make_documents_df(spark, eval_rows)).collect()
    assert_counts_match_reference(scores, train_rows, eval_rows)
    repartitioned_scores_df = score_documents(
        model, make_documents_df(spark, eval_rows).repartition(5), tokens_per_task=6000
    )
    assert {
        row.doc_id: row.score for row in repartitioned_scores_df.collect()
    } == pytest.approx({row.doc_id: row.score for row in scores})


def test_arrow_batches_stay_within_block_size(spark):
    max_batch_bytes = parcels.BLOCK_BYTES

    def enforce_batch_limit(batches):
        for batch in batches:
            if batch.nbytes > max_batch_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    original_conf = spark.conf.getAll
    docs_df = spark.range(0, 600, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 10000) AS text"
    )
    docs_df = docs_df.mapInArrow(enforce_batch_limit, docs_df.schema)
    scores = score_documents(
        train_pitman_yor(docs_df, FAST_SAMPLING), docs_df
    ).collect()
    assert sorted((row.doc_id, row.n_known) for row in scores) == [
        (n, 2) for n in range(600)
    ]
    assert spark.conf.getAll == original_conf


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    rows = make_numbered_documents(["a b", None])
    model = train_pitman_yor(make_documents_df(spark, []), FAST_SAMPLING)
    assert_counts_match_reference(
        score_documents(model, make_documents_df(spark, rows)).collect(), [], rows
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    scores = language_model_scores(spark, sample_dir).collect()
    train_rows = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2
    ]
    assert_counts_match_reference(scores, train_rows, rows)
    assert {row.train_tokens for row in scores} == {
        sum(len(tokenize_text(row["text"])) for row in train_rows)
    }
    held_out = [row for row in scores if row.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
