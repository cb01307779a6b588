"""Tests for the corpus pipeline, where each stage consumes the previous stage's output. All PII is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_arrow_table, values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
)
from wakeline.llm import parcels, queries
from wakeline.llm.documents import checkpoint_to_storage


def write_corpus(data_dir, rows=(), trusted_ids=(), items=()):
    labels = [{"doc_id": doc_id, "quality": 1, "toxic": 0} for doc_id in trusted_ids]
    benchmark = [
        {"item_id": item_id, "text": text} for item_id, text in enumerate(items)
    ]
    pq.write_table(
        make_arrow_table(list(rows), DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table(benchmark, "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_handles_its_bad_document_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(23)
    clean_texts = [generate_text(rng, 200) for _ in range(200)]
    benchmark_item = generate_text(rng, 30)
    bad_text_by_stage = {
        "quality_classifier": " | ".join(generate_text(rng, 200).split()),
        "near_dedup": f"{clean_texts[180]} {generate_text(rng, 5)}",
        "decontamination": f"{generate_text(rng, 100)} {benchmark_item} {generate_text(rng, 100)}",
        "pii_redaction": f"{generate_text(rng, 100)} jo@example.org {generate_text(rng, 100)}",
    }
    rows = (
        make_numbered_documents([*clean_texts, *bad_text_by_stage.values()])
        + make_edge_case_rows()
    )
    data_dir, docs_df = write_corpus(
        tmp_path, rows, range(150), [benchmark_item]
    ), make_documents_df(spark, rows)
    expected_texts = {*clean_texts, *bad_text_by_stage.values()}
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_storage(stage(spark, docs_df, data_dir), name)
        expected_texts.remove(bad_text_by_stage[name])
        if name == "pii_redaction":
            expected_texts.add(
                bad_text_by_stage[name].replace("jo@example.org", "[EMAIL]")
            )
        assert docs_df.dtypes == expected_dtypes
        assert {
            row.text for row in docs_df.filter("doc_id BETWEEN 0 AND 999").collect()
        } == expected_texts
    first_chunks_df = corpus_pipeline.pack(spark, docs_df, data_dir).filter("piece = 0")
    assert values(first_chunks_df, "doc_id") == values(docs_df, "doc_id")


@pytest.mark.parametrize("name", ["near_dedup", "decontamination", "best_fit_packing"])
def test_arrow_batches_stay_within_block_size(spark, tmp_path, name):
    max_batch_bytes = parcels.BLOCK_BYTES

    def enforce_batch_limit(batches):
        for batch in batches:
            if batch.nbytes > max_batch_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    original_conf = spark.conf.getAll
    data_dir = write_corpus(tmp_path, items=[generate_text(random.Random(24), 30)])
    docs_df = spark.range(0, 600, 1, 1).selectExpr(
        "id AS doc_id", "rpad(id, 10000) AS text", "'aa' AS lang"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df.mapInArrow(enforce_batch_limit, docs_df.schema), data_dir
    )
    assert "doc_id" in result_df.columns and spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_spans,
        queries.near_duplicate_groups,
        queries.language_model_scores,
        queries.document_languages,
        queries.document_quality,
        queries.balanced_shards,
        queries.benchmark_contamination,
        queries.packed_sequences,
        queries.repeated_passage_removal,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
