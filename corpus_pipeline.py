"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that later stages process less data. It is followed by
near-duplicate removal, benchmark decontamination, PII redaction and sequence packing.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.documents import checkpoint_to_storage, read_table
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.personal_data import redact_personal_data
from wakeline.llm.queries import train_classifier_from_labels, build_packing_manifest


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality classifier trained on the `labels` table."""
    return train_classifier_from_labels(spark, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, similarity >= 80%)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder labels, keeping all documents."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest that maps each document piece to its position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), stage_name)
    return docs
