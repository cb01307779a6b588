"""Train a hierarchical Pitman-Yor language model with Gibbs sampling (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words
that follow it. Each of its tables adds one customer to a parent restaurant shared by all contexts. The
parent's base distribution is uniform over the training vocabulary plus one out-of-vocabulary token.

Each Gibbs sweep resamples the table counts of the parent and then of all contexts. Between those steps
it samples the parent's word probabilities and one auxiliary gamma variable per context. Conditioned on
these, all word pairs are independent, so shards resample in parallel. A pair that occurs once always
has exactly one table and is skipped.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from wakeline.llm import parcels
from wakeline.llm.arrays import factorize, find_runs, sum_by_index
from wakeline.llm.documents import (
    checkpoint_to_storage,
    select_keyed_texts,
    small_buffers,
)
from wakeline.llm.parcels import ShardInput, Parcel
from wakeline.llm.seating import sample_tables
from wakeline.llm.word_pairs import PairLayout, plan_layout
from wakeline.session import union_all


class SamplingConfig(NamedTuple):
    """Gibbs sampler settings: burn-in sweeps, samples to average, and the strength shared by all restaurants."""

    burn_in: int = 3
    samples: int = 3
    strength: float = 10.0
    seed: int = 0
    shard_bytes: int = 12 << 20


class Prior(NamedTuple):
    """Hyperparameters of the context and parent levels, and the uniform base probability of a word."""

    strength: float
    context_discount: float
    parent_discount: float
    uniform: float


class ParentCounts(NamedTuple):
    """Total customer and table counts of the parent restaurant."""

    customers: int
    tables: int


@dataclass(frozen=True)
class PitmanYorModel:
    """Training counts and sampled table counts, stored as parcels in `state`.

    The `pairs` and `words` parcels hold the training counts. For sample i, `seating-i` holds the table
    counts of repeated pairs, `parent-i` holds each word's table count as a context and its customer and
    table counts in the parent, and `parents[i]` holds the parent's totals.
    """

    layout: PairLayout
    prior: Prior
    parents: list[ParentCounts]
    tokens: int
    distinct_tokens: int
    state: DataFrame


def train_pitman_yor(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> PitmanYorModel:
    """Count the word pairs in all texts and sample their table counts.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A null
    text yields only that token, and duplicate rows are each counted. Each level's discount is estimated
    from its singleton and doubleton counts. Training is deterministic for the same texts and seed.
    """
    if sampling.samples < 1 or sampling.strength <= 0:
        raise ValueError("samples and strength must be positive")
    with small_buffers(docs.sparkSession):
        return _fit_model(select_keyed_texts(docs), sampling)


def _fit_model(texts: DataFrame, sampling: SamplingConfig) -> PitmanYorModel:
    layout = plan_layout(texts, sampling.shard_bytes)
    partial_counts = parcels.map_text_blocks(
        texts, layout.shards, partial(_emit_pair_counts, layout)
    )
    pairs = checkpoint_to_storage(
        parcels.shuffle_and_reduce(
            partial_counts, layout.shards, partial(_reduce_pair_counts, layout)
        ),
        "pairs",
    )
    words = checkpoint_to_storage(
        parcels.shuffle_and_reduce(
            parcels.filter_by_kind(pairs, "words"), layout.shards, _reduce_word_counts
        ),
        "words",
    )
    static_inputs = checkpoint_to_storage(
        parcels.filter_by_kind(pairs, "repeated", "subscribers"), "repeated-pairs"
    )
    counts = Counter(parcels.totals(pairs.unionByName(words)))
    prior = Prior(
        sampling.strength,
        _estimate_discount(counts["pairs_once"], counts["pairs_twice"]),
        _estimate_discount(counts["words_once"], counts["words_twice"]),
        1 / (counts["words"] + 1),
    )

    state = [
        parcels.filter_by_kind(pairs, "pairs"),
        parcels.filter_by_kind(words, "words"),
    ]
    parents = []
    parent_inputs = [state[1], parcels.filter_by_kind(static_inputs, "subscribers")]
    size = ParentCounts(counts["pairs"], counts["words"])
    previous_output = static_inputs.limit(0)
    num_sweeps = sampling.burn_in + sampling.samples
    for sweep in range(num_sweeps + 1):
        seed = (sampling.seed, sweep)
        step_input = union_all(
            [*parent_inputs, parcels.filter_by_kind(previous_output, "tables")]
        )
        sweep_output = parcels.shuffle_and_reduce(
            step_input,
            layout.shards,
            partial(_resample_parent_tables, prior, size, seed),
        )
        if sweep < num_sweeps:
            step_input = sweep_output.unionByName(
                parcels.filter_by_kind(static_inputs, "repeated")
            )
            sweep_output = parcels.shuffle_and_reduce(
                step_input,
                layout.shards,
                partial(_resample_context_tables, layout, prior, seed),
            )
        sweep_output = checkpoint_to_storage(sweep_output, "seating")
        sweep_counts = Counter(parcels.totals(sweep_output))
        if sweep > sampling.burn_in:
            sample = parcels.filter_by_kind(previous_output, "seating").unionByName(
                parcels.filter_by_kind(sweep_output, "parent")
            )
            state.append(
                sample.withColumn("kind", concat("kind", lit(f"-{len(parents)}")))
            )
            parents.append(ParentCounts(size.customers, sweep_counts["parent_tables"]))
        size = ParentCounts(
            counts["pairs"] + sweep_counts["further_tables"],
            sweep_counts["parent_tables"],
        )
        previous_output = sweep_output
    return PitmanYorModel(
        layout, prior, parents, counts["tokens"], counts["words"], union_all(state)
    )


def _estimate_discount(singletons: int, doubletons: int) -> float:
    return min(max((singletons + 1) / (singletons + 2 * doubletons + 2), 0.1), 0.95)


def _emit_pair_counts(layout: PairLayout, block: pa.RecordBatch) -> Iterator[Parcel]:
    context, word, count, _ = layout.pairs(block["text"])
    return parcels.partition_by_shard(
        "pairs", layout.shard(context, word), context=context, word=word, count=count
    )


def _index_words(
    context: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word codes in the pairs, and each context's and word's index into them."""
    contexts, context_indices = factorize(context)
    words, word_indices = factorize(word)
    codes, indices = factorize(np.concatenate((contexts, words)))
    return codes, indices[context_indices], indices[len(contexts) :][word_indices]


def _sum_pair_counts(
    partial_counts: SimpleNamespace,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct codes, a composite index key per distinct pair, and its count. Mutates the input."""
    codes, keys, word = _index_words(
        vars(partial_counts).pop("context"), vars(partial_counts).pop("word")
    )
    keys *= len(codes)
    keys += word
    del word
    order = np.argsort(keys)
    keys = keys[order]
    run_starts, _ = find_runs(keys)
    return (
        codes,
        keys[run_starts],
        np.add.reduceat(partial_counts.count[order], run_starts),
    )


def _reduce_pair_counts(layout: PairLayout, inbox: ShardInput) -> Iterator[Parcel]:
    """Aggregate a shard's pair counts, and send word totals and weight subscriptions to the owning shards."""
    codes, keys, count = _sum_pair_counts(inbox.merged("pairs"))
    context, word = np.divmod(keys, len(codes))
    yield parcels.make_parcel(
        "pairs", inbox.shard, context=codes[context], word=codes[word], count=count
    )
    yield parcels.tally(
        inbox.shard,
        pairs=len(keys),
        pairs_once=np.sum(count == 1),
        pairs_twice=np.sum(count == 2),
    )
    yield from parcels.partition_by_shard(
        "words",
        layout.owner(codes),
        code=codes,
        count=sum_by_index(word, count, len(codes)),
        followers=sum_by_index(context, 1, len(codes)),
        contexts=sum_by_index(word, 1, len(codes)),
    )
    is_repeated = count > 1
    if is_repeated.any():
        codes, context, word = _index_words(
            codes[context[is_repeated]], codes[word[is_repeated]]
        )
        yield parcels.make_parcel(
            "repeated",
            inbox.shard,
            code=codes,
            context=context,
            word=word,
            count=count[is_repeated],
        )
        sender = np.full(len(codes), inbox.shard)
        yield from parcels.partition_by_shard(
            "subscribers", layout.owner(codes), code=codes, sender=sender
        )


def _reduce_word_counts(inbox: ShardInput) -> Iterator[Parcel]:
    partial_counts = inbox.merged("words")
    codes, indices = factorize(partial_counts.code)
    count, followers, contexts = (
        sum_by_index(indices, column, len(codes))
        for column in (
            partial_counts.count,
            partial_counts.followers,
            partial_counts.contexts,
        )
    )
    yield parcels.make_parcel(
        "words",
        inbox.shard,
        code=codes,
        count=count,
        followers=followers,
        contexts=contexts,
    )
    singletons = np.sum(contexts == 1)
    doubletons = np.sum(contexts == 2)
    yield parcels.tally(
        inbox.shard,
        tokens=count.sum(),
        words=len(codes),
        words_once=singletons,
        words_twice=doubletons,
    )


def _resample_parent_tables(
    prior: Prior, size: ParentCounts, seed: tuple[int, int], inbox: ShardInput
) -> Iterator[Parcel]:
    """Resample the parent table counts of this shard's words, and send subscribers the context-step weights."""
    words = inbox.merged("words")
    context_tables = words.followers
    customers = words.contexts
    for extra_tables in inbox.each("tables"):
        indices = np.searchsorted(words.code, extra_tables.code)
        np.add.at(context_tables, indices, extra_tables.as_context)
        np.add.at(customers, indices, extra_tables.as_word)
    discount = prior.parent_discount
    # The parent is shared, so every shard must draw the same gamma variable.
    new_table_weight = discount * np.random.default_rng([*seed, 0, 0]).gamma(
        prior.strength / discount + size.tables
    )
    rng = np.random.default_rng([*seed, 1, inbox.shard])
    tables = sample_tables(
        customers,
        np.full(len(customers), new_table_weight * prior.uniform),
        discount,
        rng,
    )
    yield parcels.make_parcel(
        "parent",
        inbox.shard,
        context_tables=context_tables,
        customers=customers,
        tables=tables,
    )
    yield parcels.tally(inbox.shard, parent_tables=tables.sum())

    if subscribers := inbox.merged("subscribers"):
        mass = (
            customers
            - discount * tables
            + (prior.strength + discount * size.tables) * prior.uniform
        )
        word_weights = rng.gamma(mass) / (prior.strength + size.customers)
        context_weights = prior.context_discount * rng.gamma(
            prior.strength / prior.context_discount + context_tables
        )
        indices = np.searchsorted(words.code, subscribers.code)
        yield from parcels.partition_by_shard(
            "weights",
            subscribers.sender,
            code=subscribers.code,
            as_context=context_weights[indices].astype(np.float32),
            as_word=word_weights[indices].astype(np.float32),
        )


def _resample_context_tables(
    layout: PairLayout, prior: Prior, seed: tuple[int, int], inbox: ShardInput
) -> Iterator[Parcel]:
    """Resample the table counts of repeated pairs, and send the counts in excess of one to the owning shards."""
    yield from inbox.unopened("parent", "tally")
    if not (pairs := inbox.merged("repeated")):
        return
    weights = inbox.merged("weights")
    order = np.argsort(weights.code)
    context_weights = weights.as_context[order].astype(float)
    word_weights = weights.as_word[order].astype(float)
    rate = np.maximum(context_weights[pairs.context] * word_weights[pairs.word], 1e-100)
    rng = np.random.default_rng([*seed, 2, inbox.shard])
    tables = sample_tables(pairs.count, rate, prior.context_discount, rng)
    yield parcels.make_parcel("seating", inbox.shard, tables=tables)
    yield parcels.tally(inbox.shard, further_tables=tables.sum() - len(tables))
    yield from parcels.partition_by_shard(
        "tables",
        layout.owner(pairs.code),
        code=pairs.code,
        as_context=sum_by_index(pairs.context, tables - 1, len(pairs.code)),
        as_word=sum_by_index(pairs.word, tables - 1, len(pairs.code)),
    )
