"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df
from tests.comparing import run_sql

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id_key text_key shard kind size length count start spans doc row key node kept score rank label"
    " redacted offset digest limit n_tokens starts"
).split()

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at".split(),
    "bb": "ch ei ung ver keit ie sch ü tz ä pf".split(),
    "cc": "ción ll ñ os ra ue ado ez í ja co".split(),
}


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "aa"
) -> dict:
    """Build a `documents` row."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": None,
        "n_chars": n_chars,
    }


def make_numbered_documents(texts: Iterable[str | None], first: int = 0) -> list[dict]:
    """Build `documents` rows with consecutive IDs starting at `first`."""
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first)]


def make_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal column names."""
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    }
    return (
        make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3).withColumns(extra_columns)
    )


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language whose word frequencies follow Zipf's law."""
    syllables = SYLLABLES[lang]
    words, starts_sentence = [], True
    for _ in range(n_words):
        rank = int(5000 ** rng.random())
        word = "".join(syllables[int(digit)] for digit in str(rank))
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.1
        words.append(word + "." if starts_sentence else word)
    return " ".join(words)


def make_edge_case_rows() -> list[dict]:
    """Build rows with null, empty, blank, one-word and very long texts, duplicate texts, rows and IDs, and a null ID."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 80)
    duplicate_row_text = generate_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "Word",
        "x" * 300_000,
        generate_text(rng, 60_000),
        duplicate_text,
        duplicate_text,
        "É\u00a0É 𝒜\x00b",
    ]
    return [
        *make_numbered_documents(texts, first=9000),
        *[make_document(9100, duplicate_row_text, None)] * 2,
        make_document(9101, generate_text(rng, 30)),
        make_document(9101, generate_text(rng, 31)),
        make_document(None, generate_text(rng, 40)),
        make_document(-5, "12345 67"),
        make_document(2**62, duplicate_text.upper()),
    ]


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_corpus_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return its rows."""
    return run_sql(sql, data_dir, ("documents", "benchmark"))[1]


def split_into_words(
    text: str | None, lower: bool = True, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split a text into words with a regex, as a reference implementation."""
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(pattern, text)


def sliding_windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    """Return all n-grams of `size` consecutive words."""
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
