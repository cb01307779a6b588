"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed 1- to 3-grams. The weights are trained by FTRL-Proximal
with L1 and L2 penalties (McMahan et al., "Ad Click Prediction", 2013) on several partitions of a sample
in parallel, averaging the optimizer state after each epoch. Probabilities are calibrated by temperature
scaling on held-out texts (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    get,
    lit,
    row_number,
)

from wakeline.llm.arrays import to_list_array, factorize, lengths_to_offsets, find_runs
from wakeline.llm.documents import (
    checkpoint_to_storage,
    hash_fraction,
    select_keyed_texts,
)
from wakeline.llm.words import to_utf8_bytes, iter_text_blocks

UNDETERMINED = "und"
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_SIZE = 3
MAX_LANGUAGES = 256
CALIBRATION_STRIDE = 5

_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class TrainingConfig(NamedTuple):
    """Training hyperparameters.

    Weights and temperature are fitted on at most `texts_per_language` distinct texts per language.
    """

    texts_per_language: int = 2000
    parts: int = 4
    epochs: int = 3
    batch_texts: int = 16
    learning_rate: float = 0.5
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


class SparseVectors(NamedTuple):
    """A CSR-style sparse matrix: row i has `lengths[i]` consecutive entries of `features` and `values`."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` per row. Assumes that no row is empty."""
        return np.add.reduceat(entries, lengths_to_offsets(self.lengths)[:-1])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the transpose of `weights`."""
        return np.stack(
            [self.row_sums(row[self.features] * self.values) for row in weights], axis=1
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier with one row of `weights` per entry of `languages`."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits, with one row per text and one column per language."""
        return (
            tf_idf(texts, self.idf).times(self.weights).astype(np.float64)
            / self.temperature
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and its probability `score` per row, using only the full text.

        Texts that are null or contain no letters are labelled `und` with score 0, as are all texts if
        the model has no languages. Ties are broken alphabetically. Duplicate rows and rows with null
        ids each produce an output row.
        """
        texts = select_keyed_texts(docs).select(
            "doc_id", "text", _has_letter().alias("has_letter")
        )
        if not self.languages:
            return texts.select(
                "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
            )

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lang_codes = pa.array([*self.languages, UNDETERMINED])
            for block in iter_text_blocks(batches):
                probs = np.exp(log_softmax(self.logits(block["text"])))
                has_letter = block["has_letter"].to_numpy(zero_copy_only=False)
                lang_pred = lang_codes.take(
                    np.where(has_letter, probs.argmax(axis=1), len(self.languages))
                )
                score = probs.max(axis=1) * has_letter
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "lang_pred": lang_pred, "score": score}
                )

        return texts.mapInArrow(
            predict_partition, "doc_id bigint, lang_pred string, score double"
        )


def train_language_identifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train a classifier on rows with a non-null `lang` and at least one letter in their text.

    Document frequencies are computed over all such rows, not just the training sample.
    """
    labelled = select_keyed_texts(docs, "lang").filter(
        col("lang").isNotNull() & _has_letter()
    )
    labelled = labelled.withColumn("lang", col("lang").cast("string"))
    lang_counts = dict(
        labelled.groupBy("lang").agg(count_distinct("text_key")).take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageIdentifier(
            [],
            np.ones(NUM_FEATURES, np.float32),
            np.empty((0, NUM_FEATURES), np.float32),
        )
    idf = _compute_idf(labelled)
    sample = checkpoint_to_storage(
        _sample_per_language(labelled, lang_counts, config.texts_per_language),
        "language-sample",
    )
    is_holdout = col("rank") % CALIBRATION_STRIDE == 0
    weights = _fit_weights(sample.filter(~is_holdout), len(lang_counts), idf, config)
    model = LanguageIdentifier(sorted(lang_counts), idf, weights)
    return replace(model, temperature=_calibrate(model, sample.filter(is_holdout)))


def count_hashed_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the hashed character n-grams of each text, lower-cased and padded with a space on each side."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in to_utf8_bytes(texts)
    ]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
    )
    row_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )
    hashes = np.zeros(len(code_points), np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_SIZE):
        num_ngrams = len(code_points) - offset
        hashes = (
            (hashes ^ hashes >> 15)[:num_ngrams] + code_points[offset:]
        ) * _NGRAM_HASH_MULTIPLIER
        keys.append(
            (row_bits[:num_ngrams] | hashes >> (32 - FEATURE_BITS))[
                row_bits[:num_ngrams] == row_bits[offset:]
            ]
        )
    sorted_keys = np.concatenate(keys)
    sorted_keys.sort()
    run_starts, counts = find_runs(sorted_keys)
    unique_keys = sorted_keys[run_starts].astype(np.intp)
    return SparseVectors(
        np.bincount(unique_keys >> FEATURE_BITS),
        unique_keys & (NUM_FEATURES - 1),
        counts,
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    counts = count_hashed_ngrams(texts)
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.features]
    return counts._replace(
        values=values / np.repeat(np.sqrt(counts.row_sums(values**2)), counts.lengths)
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss, or return 1 if there are no examples.

    As in Platt scaling, targets are smoothed to (n + 1) / (n + 2) for n examples, so a perfectly
    classified sample does not drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    label_smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, label_smoothing / max(logits.shape[1] - 1, 1))
    targets[np.arange(len(labels)), labels] = 1 - label_smoothing
    return float(
        min(
            np.geomspace(0.02, 50, 200),
            key=lambda temperature: -(
                targets * log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for block in iter_text_blocks(batches):
            doc_freqs += np.bincount(
                count_hashed_ngrams(block["text"]).features, minlength=NUM_FEATURES
            )
        seen_features = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": seen_features, "texts": doc_freqs[seen_features]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), NUM_FEATURES
    )
    # Every padded text contains a space, so the maximum document frequency is the number of texts.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, lang_counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample each language's distinct texts by lowest hash, returning `label`, `text` and 1-based `rank`."""
    languages = sorted(lang_counts)
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    hashed = labelled.select(
        label.alias("label"),
        "text",
        hash_fraction("text_key", "language").alias("draw"),
    )
    fractions = lit(
        [1.2 * max_per_language / lang_counts[language] for language in languages]
    )
    sampled = hashed.filter(col("draw") < get(fractions, col("label"))).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return sampled.select("label", "text", rank.alias("rank")).filter(
        col("rank") <= max_per_language
    )


def _fit_weights(
    sample: DataFrame, num_languages: int, idf: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Fit the weights with FTRL-Proximal, averaging the partitions' updates after each epoch.

    The state stacks two accumulators: the sums of adjusted gradients (z) and of squared gradients (n).
    """
    state = np.zeros((2, num_languages, NUM_FEATURES), np.float32)
    partitions = sample.withColumn("part", col("rank") % config.parts).groupBy("part")
    for _ in range(config.epochs):
        broadcast_state = sample.sparkSession.sparkContext.broadcast(state)
        deltas = partitions.applyInArrow(
            lambda partition: _train_partition(broadcast_state, idf, config, partition),
            "cell bigint, change double",
        )
        mean_deltas = (
            deltas.groupBy("cell")
            .agg((F.sum("change") / config.parts).alias("change"))
            .toArrow()
        )
        broadcast_state.destroy()
        state.reshape(-1)[mean_deltas["cell"].to_numpy()] += mean_deltas[
            "change"
        ].to_numpy()
    return _compute_ftrl_weights(state, config)


def _compute_ftrl_weights(state: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Compute the closed-form FTRL weights. A weight is exactly zero unless |z| exceeds the L1 penalty."""
    z, n = state
    numerator = np.sign(z) * np.minimum(config.l1 - np.abs(z), 0)
    return numerator / (
        (config.smoothing + np.sqrt(n)) / config.learning_rate + config.l2
    )


def _train_partition(
    broadcast_state: Broadcast,
    idf: np.ndarray,
    config: TrainingConfig,
    partition: pa.Table,
) -> pa.Table:
    """Train for one epoch on a partition, interleaving languages, and return the sparse state delta."""
    state = broadcast_state.value.copy()
    interleaved = partition.sort_by(
        [("rank", "ascending"), ("label", "ascending")]
    ).combine_chunks()
    for batch in interleaved.to_batches(config.batch_texts):
        vectors = tf_idf(batch["text"], idf)
        active_features, local_indices = factorize(vectors.features)
        z, n = active_state = state[:, :, active_features]
        weights = _compute_ftrl_weights(active_state, config)
        errors = np.exp(
            log_softmax(vectors._replace(features=local_indices).times(weights))
        )
        errors[np.arange(batch.num_rows), batch["label"].to_numpy()] -= 1
        gradient = np.stack(
            [
                np.bincount(
                    local_indices, np.repeat(error, vectors.lengths) * vectors.values
                )
                for error in errors.T
            ]
        )
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / config.learning_rate
        state[:, :, active_features] = z + gradient - sigma * weights, n + gradient**2
    delta = (state - broadcast_state.value).reshape(-1)
    changed_indices = np.flatnonzero(delta)
    return pa.table(
        {"cell": changed_indices, "change": delta[changed_indices].astype(np.float64)}
    )


def _calibrate(model: LanguageIdentifier, holdout: DataFrame) -> float:
    num_languages = len(model.languages)

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            logits = to_list_array(
                model.logits(block["text"]).ravel(),
                np.full(block.num_rows, num_languages),
            )
            yield pa.record_batch({"label": block["label"], "logits": logits})

    scored = holdout.mapInArrow(
        compute_logits, "label int, logits array<double>"
    ).toArrow()
    logits = (
        scored["logits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_languages)
    )
    return fit_temperature(logits, scored["label"].to_numpy())
