"""Predefined corpus queries. Each takes a SparkSession and the directory containing the input tables.

Queries with fully specified results are paired with a reference implementation in DuckDB SQL.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wakeline.llm.decontamination import find_contamination
from wakeline.llm.documents import ROW_KEY, read_table
from wakeline.llm.identifier_rules import RULES
from wakeline.llm.language_id import train_language_identifier
from wakeline.llm.minhash import SimilarityConfig
from wakeline.llm.near_duplicates import group_near_duplicates
from wakeline.llm.packing import pack_pieces
from wakeline.llm.personal_data import find_personal_data
from wakeline.llm.pitman_yor import train_pitman_yor
from wakeline.llm.pitman_yor_scoring import score_documents
from wakeline.llm.quality import (
    QualityClassifier,
    train_quality_classifier,
    select_trusted_documents,
)
from wakeline.llm.repeated_passages import remove_repeated_passages
from wakeline.llm.sharding import (
    SlotMap,
    compute_record_stats,
    plan_shards,
    build_shard_manifest,
)
from wakeline.llm.tokenizing import tokenize_documents
from wakeline.storage.scratch import create_scratch_dir

SHARDS = 40
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

_LOWERED_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a hash of the rule-based spans, plus all spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("ruled", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, RULES),
        sha2(format_spans(col("ruled")), 256).alias("base_sha256"),
        format_spans(concat("ruled", "discovered")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose two-word shingles have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=2)).drop(*ROW_KEY)


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
paired AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS follower
           FROM split),
shingles AS (SELECT DISTINCT doc_id, concat_ws(' ', word, follower) AS shingle
             FROM paired WHERE follower IS NOT NULL OR n_words = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
          WHERE 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
          GROUP BY a.doc_id, b.doc_id, a.size, b.size
          HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM documents
                           UNION SELECT doc_id, there FROM reached JOIN links ON here = other),
sizes AS (SELECT DISTINCT doc_id, size FROM sized)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor language model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = train_pitman_yor(docs.filter(~_is_held_out(7)))
    return score_documents(model, docs).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 3/4 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_identifier(docs.filter(~_is_held_out(4))).predict(docs)
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep/drop decision from a model trained on trusted documents."""
    docs = read_table(spark, data_dir, "documents")
    return train_classifier_from_labels(spark, data_dir).assess(docs).drop(*ROW_KEY)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shards balanced by byte size."""
    records = compute_record_stats(read_table(spark, data_dir, "documents"))
    slot_map_dir = create_scratch_dir(spark, "slot-maps")
    plan_shards(records, SHARDS).save(spark, slot_map_dir)
    return build_shard_manifest(records, SlotMap.load(spark, slot_map_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hit_words) AS bigint) AS n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (SELECT doc_id, text FROM documents
               UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark),
split AS (SELECT doc_id, item_id, row_number() OVER () AS text_no,
                 regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE doc_id IS NULL AND len(words) > 0),
placed AS (SELECT * EXCLUDE (words), len(words) AS n, unnest(words) AS word, unnest(range(n)) AS start
           FROM split),
runs AS (SELECT *, list(word) OVER ahead AS run FROM placed
         WINDOW ahead AS (PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
windows AS (SELECT doc_id, item_id, size, start, array_to_string(run[:size], ' ') AS phrase
            FROM runs JOIN sizes ON start + size <= n AND (doc_id IS NOT NULL OR size = least(n, 10))),
hits AS (SELECT own.doc_id, item.item_id, unnest(range(own.start, own.start + own.size)) AS place
         FROM windows own JOIN windows item USING (phrase)
         WHERE own.doc_id IS NOT NULL AND item.doc_id IS NULL),
counted AS (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM counted LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 4096-token training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-grams, returning each document's removed word count and a hash of the rest."""
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D ]{2,}+|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM split),
windows AS (SELECT *, CASE WHEN place + 20 <= n THEN string_agg(word, ' ') OVER ahead END AS phrase
            FROM placed
            WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
marked AS (SELECT *, phrase IS NOT NULL AND row_number() OVER copies > 1 AS is_repeat
           FROM windows WINDOW copies AS (PARTITION BY phrase ORDER BY doc_id, place)),
covered AS (SELECT *, bool_or(is_repeat) OVER recent AS removed
            FROM marked WINDOW recent AS (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def train_classifier_from_labels(
    spark: SparkSession, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier on the documents marked as good in the `labels` table."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality_classifier(select_trusted_documents(docs, labels))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        2
    )
