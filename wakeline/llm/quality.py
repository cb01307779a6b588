"""Filter low-quality text by its perplexity under a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    percentile_approx,
    sqrt,
)

from wakeline.llm.documents import (
    ROW_KEY,
    broadcast_if_small,
    checkpoint_to_storage,
    hash_fraction,
    select_keyed_texts,
    total_text_bytes,
    anti_join_on_row_key,
)
from wakeline.llm.kneser_ney import KneserNeyModel, train_kneser_ney

MIN_TEXTS_PER_LANGUAGE = 20


@dataclass(frozen=True)
class QualityClassifier:
    """A language model with a log-perplexity threshold (`limit`) per `lang` and a default for other languages.

    To allow for sampling noise in the mean, a text of n tokens may exceed its threshold by `leeway` / sqrt(n).
    """

    model: KneserNeyModel
    limits: DataFrame
    general_limit: float | None
    leeway: float

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, row key, `lang`, `n_tokens`, `perplexity`, `max_perplexity` and `kept`.

        Texts that are null or have no words are rejected. Null or rare languages use `general_limit`.
        If there was no held-out text to calibrate it, `max_perplexity` is null and every text with words
        is kept. Thresholds are inclusive. Rows that share an id, including a null id, are scored together.
        """
        scored = (
            select_keyed_texts(docs, "lang")
            .join(self.model.score(docs), "id_key")
            .join(self.limits, "lang", "left")
        )
        threshold = coalesce("limit", lit(self.general_limit)) + self.leeway / sqrt(
            "n_tokens"
        )
        is_within_threshold = coalesce(col("log_perplexity") <= threshold, lit(True))
        return scored.select(
            "doc_id",
            *ROW_KEY,
            "lang",
            "n_tokens",
            exp("log_perplexity").alias("perplexity"),
            exp(threshold).alias("max_perplexity"),
            ((col("n_tokens") > col("n_texts")) & is_within_threshold).alias("kept"),
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality filter, with all their columns."""
        return anti_join_on_row_key(docs, self.assess(docs).filter("NOT kept"))


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows labelled `quality` = 1 and not flagged as `toxic`. Null labels count as unset."""
    trusted_ids = labels.filter("quality = 1 AND NOT toxic <=> 1").select(
        col("doc_id").cast("bigint")
    )
    return docs.join(broadcast_if_small(trusted_ids.distinct()), "doc_id", "left_semi")


def train_quality_classifier(
    trusted_docs: DataFrame,
    quantile: float = 0.99,
    leeway: float = 8.0,
    training_bytes: int = 32 << 20,
) -> QualityClassifier:
    """Train the model on a sample of the trusted texts and calibrate the thresholds on the held-out rest.

    The split is by text hash, so duplicates fall on the same side. The training sample holds half of the
    texts, capped at about `training_bytes`. Each language's threshold is the `quantile` of the log
    perplexities of its held-out texts.
    """
    texts = select_keyed_texts(trusted_docs, "lang")
    is_train = hash_fraction("text_key", "quality") < min(
        0.5, training_bytes / max(total_text_bytes(texts), 1)
    )
    model = train_kneser_ney(
        checkpoint_to_storage(
            texts.filter(is_train).dropDuplicates(["text_key"]), "trusted"
        )
    )
    holdout = texts.filter(~is_train)
    scores = checkpoint_to_storage(
        holdout.select("id_key", "lang").join(model.score(holdout), "id_key"),
        "trusted-scores",
    )
    threshold = percentile_approx("log_perplexity", quantile, 100_000).alias("limit")
    by_language = scores.groupBy("lang").agg(threshold, count("*").alias("texts"))
    thresholds = by_language.filter(col("texts") >= MIN_TEXTS_PER_LANGUAGE).select(
        "lang", "limit"
    )
    return QualityClassifier(
        model, broadcast_if_small(thresholds), scores.agg(threshold).first()[0], leeway
    )
