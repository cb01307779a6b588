"""Document fingerprinting with Merkle trees: equal roots mean equal texts, differing subtrees locate edits.

Leaves are paragraphs, delimited by line feeds. They are grouped into sections by content-defined
chunking: a section ends after a blank paragraph or one whose digest meets the boundary condition (about
one in four). Boundaries depend only on content, so inserting or deleting a paragraph affects only its
own section.

Null text is treated as empty, and empty text is a single empty paragraph. Rows are processed
independently: duplicate rows and null ids each produce an output row, and empty input gives empty output.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.llm.documents import text_or_empty
from wakeline.llm.words import iter_text_blocks

MEAN_SECTION_PARAGRAPHS = 4

_SPAN_FIELDS = "start bigint, end bigint"
_SECTIONS_TYPE = f"array<struct<digest binary, {_SPAN_FIELDS}, paragraphs array<struct<digest binary, {_SPAN_FIELDS}>>>>"
_COMPARISON_TYPE = (
    f"struct<fingerprint string, likeness double, edits array<struct<{_SPAN_FIELDS}>>>"
)


class Node(NamedTuple):
    """A tree node for a paragraph, section or whole text, covering code points [`start`, `end`)."""

    digest: bytes
    start: int
    end: int
    children: Sequence["Node"] = ()


def build_tree(text: str) -> Node:
    """Build a text's Merkle tree and return the root.

    Each level is hashed with its own prefix for domain separation, preventing cross-level collisions.
    """
    sections, paragraphs, start = [], [], 0
    for line in text.split("\n"):
        leaf = Node(sha256(b"P" + line.encode()).digest(), start, start + len(line))
        paragraphs.append(leaf)
        start = leaf.end + 1
        if (
            start > len(text)
            or not line.strip()
            or leaf.digest[-1] % MEAN_SECTION_PARAGRAPHS == 0
        ):
            sections.append(_parent(b"S", paragraphs))
            paragraphs = []
    return _parent(b"T", sections)


def compare_trees(base: Node, other: Node) -> tuple[float, list[tuple[int, int]]]:
    """Return the similarity of two trees and the spans of `other` whose paragraphs are not in `base`.

    Only subtrees with differing digests are traversed. Similarity is the fraction of both texts'
    characters that are in shared paragraphs, including line endings. Moved paragraphs count as shared.
    """
    base_nodes, other_nodes = [base], [other]
    for _ in ("sections", "paragraphs"):
        base_nodes, other_nodes = (
            [
                child
                for node in _unmatched_nodes(base_nodes, other_nodes)
                for child in node.children
            ],
            [
                child
                for node in _unmatched_nodes(other_nodes, base_nodes)
                for child in node.children
            ],
        )
    edits: list[tuple[int, int]] = []
    for leaf in _unmatched_nodes(other_nodes, base_nodes):
        start = (
            edits.pop()[0] if edits and edits[-1][1] + 1 == leaf.start else leaf.start
        )
        edits.append((start, leaf.end))
    shared_chars = other.end + 1 - sum(end + 1 - start for start, end in edits)
    return 2 * shared_chars / (base.end + other.end + 2), edits


def build_merkle_trees(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` (the hex root digest) and `sections` with nested `paragraphs`."""

    def fingerprint_text(text: str) -> tuple:
        root = build_tree(text)
        sections = [
            (*section[:3], [leaf[:3] for leaf in section.children])
            for section in root.children
        ]
        return root.digest.hex(), sections

    texts = docs.select("doc_id", text_or_empty(docs).alias("text"))
    return _map_text_columns(
        texts,
        ["text"],
        fingerprint_text,
        f"fingerprint string, sections {_SECTIONS_TYPE}",
    )


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Compare each row's `text` with the other versions of it in `version_cols`.

    Returns `doc_id`, the `keep` columns and `fingerprint`. Each version column is replaced by a struct
    of its own `fingerprint`, its similarity to `text` from 0 to 1 (`likeness`) and the spans of its `edits`.
    """

    def compare_texts(text: str, *versions: str) -> tuple:
        root = build_tree(text)
        trees = map(build_tree, versions)
        return root.digest.hex(), *(
            (tree.digest.hex(), *compare_trees(root, tree)) for tree in trees
        )

    text_cols = ["text", *version_cols]
    texts = docs.select(
        "doc_id",
        *keep,
        *(coalesce(docs[name], lit("")).alias(name) for name in text_cols),
    )
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"`{name}` {_COMPARISON_TYPE}" for name in version_cols),
        ]
    )
    return _map_text_columns(texts, text_cols, compare_texts, schema)


def _parent(prefix: bytes, children: list[Node]) -> Node:
    digest = sha256(prefix + b"".join([child.digest for child in children])).digest()
    return Node(digest, children[0].start, children[-1].end, children)


def _unmatched_nodes(nodes: list[Node], others: list[Node]) -> Iterator[Node]:
    """Yield the multiset difference of `nodes` and `others`, matching by digest."""
    digest_counts = Counter([other.digest for other in others])
    for node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        else:
            yield node


def _map_text_columns(
    df: DataFrame, text_cols: list[str], func: Callable[..., tuple], schema: str
) -> DataFrame:
    """Apply `func` to each row's `text_cols` and replace them with its output, described by `schema`."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            result = block.drop_columns(text_cols)
            columns = zip(*map(func, *(block[name].to_pylist() for name in text_cols)))
            for field, values in zip(arrow_schema, columns):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return df.mapInArrow(
        map_partition, StructType([*df.drop(*text_cols).schema, *output_schema])
    )
