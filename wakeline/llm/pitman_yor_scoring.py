"""Score texts with a trained Pitman-Yor model by joining their word pairs to the model's shards.

A pair's probability depends on its own count and on the statistics (`profiles`) of both words: their
counts and sampled table counts. Either the pair's shard owns one of the words, or both words are common.
Statistics for common words are broadcast; the rest are fetched from their owning shards before the join.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    try_element_at,
)

from wakeline.llm import parcels
from wakeline.llm.arrays import (
    factorize,
    lookup_sorted,
    run_start_mask,
    find_runs,
    sum_by_index,
)
from wakeline.llm.documents import (
    NULL_ID,
    checkpoint_to_storage,
    select_keyed_texts,
    small_buffers,
)
from wakeline.llm.parcels import ShardInput, Parcel
from wakeline.llm.pitman_yor import ParentCounts, PitmanYorModel, Prior
from wakeline.llm.word_pairs import MIN_SHARDS, PairLayout

TOKENS_PER_TASK = 4_000_000

_SUMS_SCHEMA = (
    "id_key bigint, n_tokens bigint, n_known bigint, log_counts double, score double"
)
_SAMPLED_FIELDS = ("context_tables", "customers", "tables")


def score_documents(
    model: PitmanYorModel, docs: DataFrame, tokens_per_task: int = TOKENS_PER_TASK
) -> DataFrame:
    """Return `n_tokens`, `n_known` (seen in training), `score`, `perplexity` and `base_score` per `doc_id`.

    `score` is the log10 probability of the text, with each token's predictive probability averaged
    over the samples. `base_score` is the baseline score under an add-one smoothed unigram model. A null
    text yields only the end-of-text token. Rows that share an id, including a null id, are aggregated
    as one document. The sums are computed eagerly and checkpointed.
    """
    with small_buffers(docs.sparkSession):
        sums = checkpoint_to_storage(
            _compute_document_sums(model, select_keyed_texts(docs), tokens_per_task),
            "scores",
        )
    log_total = float(np.log10(model.tokens + model.distinct_tokens + 1))
    return sums.select(
        nullif("id_key", lit(NULL_ID)).alias("doc_id"),
        "n_tokens",
        "n_known",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
    )


def _compute_document_sums(
    model: PitmanYorModel, texts: DataFrame, tokens_per_task: int
) -> DataFrame:
    layout = model.layout
    requests = parcels.map_text_blocks(
        texts, layout.shards, partial(_request_word_stats, layout)
    )
    is_word_state = (col("kind") == "words") | col("kind").startswith("parent")
    lookup_input = model.state.where(is_word_state).unionByName(requests)
    responses = parcels.shuffle_and_reduce(
        lookup_input,
        layout.shards,
        partial(_emit_word_stats, layout, len(model.parents)),
    )
    word_stats = checkpoint_to_storage(responses, "profiles")
    common = texts.sparkSession.sparkContext.broadcast(
        parcels.filter_by_kind(word_stats, "common").toArrow()
    )

    join_input = parcels.salt_for_join(
        model.state.where(~is_word_state).unionByName(
            parcels.filter_by_kind(word_stats, "profiles")
        ),
        parcels.map_text_blocks(texts, layout.shards, partial(_emit_postings, layout)),
        _shard_replica_count(word_stats, tokens_per_task),
    )
    shards = max(
        MIN_SHARDS, parcels.totals(word_stats).get("tokens", 0) // tokens_per_task
    )
    partial_sums = parcels.shuffle_and_reduce(
        join_input,
        shards,
        partial(_score_shard, model.prior, model.parents, common, shards),
    )
    return parcels.reduce_to_rows(partial_sums, _merge_partial_sums, _SUMS_SCHEMA)


def _request_word_stats(layout: PairLayout, block: pa.RecordBatch) -> Iterator[Parcel]:
    """Request statistics for non-local words from their owning shards, and count the tokens per shard."""
    context, word, count, _ = layout.pairs(block["text"])
    shard = layout.shard(context, word)
    is_remote = ~layout.is_common(word) & (layout.owner(word) != shard)
    yield from parcels.partition_by_shard(
        "requests",
        layout.owner(word[is_remote]),
        code=word[is_remote],
        sender=shard[is_remote],
    )
    target_shards, indices = factorize(shard)
    yield from parcels.partition_by_shard(
        "load", target_shards, tokens=sum_by_index(indices, count, len(target_shards))
    )


def _shard_replica_count(word_stats: DataFrame, tokens_per_task: int) -> Column:
    """Return the number of tasks per `shard`, which exceeds one for shards skewed by very frequent pairs."""
    tasks_per_shard = (
        parcels.extract_counters(word_stats)
        .groupBy("shard")
        .agg(ceil(F.sum("count") / tokens_per_task).alias("tasks"))
    )
    skewed_shards_json = json.dumps(dict(tasks_per_shard.where("tasks > 1").collect()))
    num_tasks = try_element_at(
        from_json(lit(skewed_shards_json), "map<string, int>"),
        col("shard").cast("string"),
    )
    return coalesce(num_tasks, lit(1))


def _emit_word_stats(
    layout: PairLayout, samples: int, inbox: ShardInput
) -> Iterator[Parcel]:
    yield parcels.tally(
        inbox.shard, tokens=sum(load.tokens.sum() for load in inbox.each("load"))
    )
    if not (words := inbox.merged("words")):
        return
    word_stats = {"code": words.code, "count": words.count}
    for sample in range(samples):
        word_stats |= {
            f"{name}{sample}": values
            for name, values in vars(inbox.merged(f"parent-{sample}")).items()
        }

    def select_stats(indexer: np.ndarray) -> dict[str, np.ndarray]:
        return {name: column[indexer] for name, column in word_stats.items()}

    yield parcels.make_parcel(
        "common", inbox.shard, **select_stats(layout.is_common(words.code))
    )
    yield parcels.make_parcel(
        "profiles", inbox.shard, **select_stats(~layout.is_common(words.code))
    )
    if requests := inbox.merged("requests"):
        order = np.lexsort((requests.sender, requests.code))
        indices = lookup_sorted(words.code, requests.code[order])
        senders = requests.sender[order]
        is_distinct_match = run_start_mask(indices, senders) & (indices >= 0)
        yield from parcels.partition_by_shard(
            "profiles",
            senders[is_distinct_match],
            **select_stats(indices[is_distinct_match]),
        )


def _emit_postings(layout: PairLayout, block: pa.RecordBatch) -> Iterator[Parcel]:
    context, word, count, rows = layout.pairs(block["text"])
    shard, context, word = (
        np.repeat(column, count)
        for column in (layout.shard(context, word), context, word)
    )
    return parcels.partition_by_shard(
        "postings",
        shard,
        context=context,
        word=word,
        id_key=block["id_key"].to_numpy()[rows],
    )


class _ShardModel:
    """One shard of the model. The last word entry is an all-zero sentinel for out-of-vocabulary words."""

    def __init__(
        self,
        prior: Prior,
        parents: list[ParentCounts],
        common: ShardInput,
        inbox: ShardInput,
    ):
        words = parcels.concat_parts(
            chain(common.each("common"), inbox.each("profiles"))
        )
        codes = words.code if words else np.empty(0, np.uint64)
        order = np.argsort(codes)

        def get_column(name: str) -> np.ndarray:
            return np.append(getattr(words, name)[order] if words else [], 0)

        self._index = pd.Index(codes[order])
        # Every occurrence of a word is followed by a token, so its count is also its total as a context.
        self._count = get_column("count")
        context_tables, customers, tables = (
            np.stack([get_column(f"{name}{sample}") for sample in range(len(parents))])
            for name in _SAMPLED_FIELDS
        )
        total_customers, total_tables = np.array(parents).T[:, :, None]
        base_mass = (
            prior.strength + prior.parent_discount * total_tables
        ) * prior.uniform
        self._parent = (customers - prior.parent_discount * tables + base_mass) / (
            prior.strength + total_customers
        )
        self._opening = prior.strength + prior.context_discount * context_tables
        self._size = prior.strength + self._count
        self._pairs = np.empty(0, np.int64)
        self._seated = np.zeros(1)
        if pairs := inbox.merged("pairs"):
            mean_tables = np.ones(len(pairs.count))
            if (is_repeated := pairs.count > 1).any():
                table_samples = [
                    inbox.merged(f"seating-{sample}").tables
                    for sample in range(len(parents))
                ]
                mean_tables[is_repeated] = np.mean(table_samples, axis=0)
            _, word, keys = self._locate(pairs)
            self._pairs = keys[word >= 0]
            self._seated = np.append(
                (pairs.count - prior.context_discount * mean_tables)[word >= 0], 0.0
            )

    def predict(self, pairs: SimpleNamespace) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean predictive probability and the training count of each pair's word."""
        context, word, keys = self._locate(pairs)
        backoff_mass = (self._opening[:, context] * self._parent[:, word]).mean(axis=0)
        discounted_count = self._seated[lookup_sorted(self._pairs, keys)]
        return (discounted_count + backoff_mass) / self._size[context], self._count[
            word
        ]

    def _locate(
        self, pairs: SimpleNamespace
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        context = self._index.get_indexer(pairs.context)
        word = self._index.get_indexer(pairs.word)
        return context, word, context * len(self._count) + word


def _score_shard(
    prior: Prior,
    parents: list[ParentCounts],
    common: Broadcast,
    shards: int,
    inbox: ShardInput,
) -> Iterator[Parcel]:
    """Score the tokens in this shard and emit partial sums, partitioned by document."""
    model = _ShardModel(prior, parents, ShardInput(common.value), inbox)

    def score_postings(postings: SimpleNamespace) -> SimpleNamespace:
        run_starts, run_lengths = find_runs(postings.context, postings.word)
        predictions = model.predict(
            SimpleNamespace(
                context=postings.context[run_starts], word=postings.word[run_starts]
            )
        )
        probability, train_count = (
            np.repeat(column, run_lengths) for column in predictions
        )
        return _sum_by_document(
            postings.id_key,
            1,
            (train_count > 0).astype(np.int64),
            np.log10(train_count + 1),
            np.log10(probability),
        )

    if sums := parcels.concat_parts(map(score_postings, inbox.each("postings"))):
        yield from parcels.partition_by_shard(
            "sums", parcels.get_document_shard(sums.id_key, shards), **vars(sums)
        )


def _merge_partial_sums(inbox: ShardInput) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(vars(_sum_by_document(**vars(inbox.merged("sums")))))


def _sum_by_document(
    id_key: np.ndarray,
    n_tokens: np.ndarray | int,
    n_known: np.ndarray,
    log_counts: np.ndarray,
    score: np.ndarray,
) -> SimpleNamespace:
    distinct_ids, indices = factorize(id_key)
    return SimpleNamespace(
        id_key=distinct_ids,
        n_tokens=sum_by_index(indices, n_tokens, len(distinct_ids)),
        n_known=sum_by_index(indices, n_known, len(distinct_ids)),
        log_counts=np.bincount(indices, log_counts),
        score=np.bincount(indices, score),
    )
