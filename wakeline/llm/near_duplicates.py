"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

Texts with the same word sequence are first collapsed into one node. Within each LSH bucket, every node
is then compared with the leader: the smallest node, which has the fewest shingles beyond those common to
all. This links a duplicate cluster of any size with one comparison per node. Only buckets that still span
multiple components are searched further, in tiles of bounded size that emit one edge for each pair of
components they merge. As a result, no bucket is capped or expanded into all of its pairs.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from wakeline.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    broadcast_if_small,
    checkpoint_to_storage,
    hash_fraction,
    select_keyed_texts,
    row_key_columns,
    row_key_join_condition,
    anti_join_on_row_key,
)
from wakeline.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    fold_bitmap,
    sketch_texts,
)
from wakeline.llm.words import to_utf8_bytes
from wakeline.operators.components import connected_components

TILE_SIZE = 256

_PAIR_SCHEMA = "a bigint, b bigint"
_TILE_KEY = ["bucket", "tile"]
_SIZE_SORT_KEYS = [("n_shingles", "ascending"), ("node", "ascending")]


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, the row key, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the minimum `doc_id` in the connected component, and the row with that id is kept.
    Texts that are null or contain no words have no shingles and no edges. Duplicate rows get identical
    results. `component_id` is null only if every id in the component is null.
    """
    texts = select_keyed_texts(docs)
    sketch_schema = f"doc_id bigint, {ROW_KEY_SCHEMA}, {SKETCH_SCHEMA}"
    sketches = checkpoint_to_storage(
        texts.mapInArrow(partial(sketch_texts, likeness), sketch_schema), "sketches"
    )
    nodes = _build_distinct_nodes(sketches)
    followers = _find_bucket_followers(nodes)

    leader_pairs = followers.selectExpr("leader AS a", "node AS b").distinct()
    candidate_pairs = _join_pair_nodes(
        leader_pairs, nodes, "n_shingles", "bitmap"
    ).mapInArrow(partial(_filter_by_bitmaps, likeness), _PAIR_SCHEMA)
    components = connected_components(
        _verify_candidate_pairs(candidate_pairs, nodes, texts, likeness)
    )

    candidate_nodes = _find_candidate_nodes(
        _with_component(followers.filter("size > 2"), components),
        nodes,
        likeness,
        tile_size,
    )
    extra_edges = _link_candidate_nodes(
        candidate_nodes, nodes, texts, likeness, tile_size // 2
    )
    if not extra_edges.isEmpty():
        components = connected_components(extra_edges.union(components))

    labelled = _with_component(nodes.select("node", "digest", "least_id"), components)
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    # Spark splits a skewed join only if neither side comes directly from an aggregation on the join key.
    grouped = sketches.join(
        labelled.join(checkpoint_to_storage(component_ids, "groups"), "component"),
        "digest",
    )
    row_components = grouped.select(*ROW_KEY, "n_shingles", "component_id").distinct()
    component_id = coalesce("component_id", "doc_id")
    return texts.join(row_components, ROW_KEY, "left").select(
        "doc_id",
        *ROW_KEY,
        coalesce("n_shingles", lit(0)).alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept rows with all their columns, deduplicating rows with the same id and text."""
    key_counts = group_near_duplicates(docs, likeness).groupBy(*ROW_KEY, "kept").count()
    duplicate_keys = checkpoint_to_storage(
        key_counts.filter("NOT kept OR count > 1"), "surplus"
    )
    unique_docs = anti_join_on_row_key(docs, duplicate_keys)
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    kept_keys = broadcast_if_small(duplicate_keys.filter("kept").select(*ROW_KEY))
    duplicate_docs = docs.join(
        kept_keys, row_key_join_condition(docs, kept_keys), "left_semi"
    )
    docs_by_key = duplicate_docs.select(
        *row_key_columns(docs), struct("*").alias("doc")
    ).groupBy(*ROW_KEY)
    return unique_docs.union(
        docs_by_key.agg(min_by("doc", to_json("doc")).alias("doc")).select("doc.*")
    )


def _build_distinct_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct `digest`, with its sketch, `least_id` and one row's key."""
    representative = F.min(struct(*ROW_KEY, "n_shingles", "bands", "bitmap"))
    deduplicated = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("least_id"), representative.alias("row")
    )
    node_id = monotonically_increasing_id().alias("node")
    return checkpoint_to_storage(
        deduplicated.select(node_id, "digest", "least_id", "row.*"), "distinct-texts"
    )


def _find_bucket_followers(nodes: DataFrame) -> DataFrame:
    """Return `band`, `node` and the bucket's `leader` and `size` for each non-leader bucket member."""
    members = nodes.select("node", "n_shingles", explode("bands").alias("band"))
    # The hash fraction breaks ties consistently across bands, so a duplicate cluster has few leaders.
    leader = min_by("node", col("n_shingles") + hash_fraction("node", "leader")).alias(
        "leader"
    )
    shared_buckets = broadcast_if_small(
        members.groupBy("band").agg(leader, count("*").alias("size")).filter("size > 1")
    )
    return checkpoint_to_storage(
        members.drop("n_shingles")
        .join(shared_buckets, "band")
        .filter("node != leader"),
        "buckets",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    for side in ("a", "b"):
        renamed = (col(column).alias(f"{column}_{side}") for column in columns)
        pairs = pairs.join(nodes.select(col("node").alias(side), *renamed), side)
    return pairs


def _filter_by_bitmaps(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hamming_distance(left: bytes, right: bytes) -> int:
        width = min(len(left), len(right))
        return np.bitwise_count(
            fold_bitmap(left, width) ^ fold_bitmap(right, width)
        ).sum()

    for pairs in batches:
        distances = map(
            hamming_distance,
            pairs["bitmap_a"].to_pylist(),
            pairs["bitmap_b"].to_pylist(),
        )
        total_sizes = (
            pairs["n_shingles_a"].to_numpy() + pairs["n_shingles_b"].to_numpy()
        )
        yield pairs.select(["a", "b"]).filter(
            likeness.allows(total_sizes, np.fromiter(distances, np.int64))
        )


def _get_node_texts(
    node_ids: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return `node` and `text` for each node in `node_ids`."""
    keys = broadcast_if_small(
        nodes.select("node", *ROW_KEY).join(
            node_ids.select("node").distinct(), "node", "semi"
        )
    )
    return checkpoint_to_storage(
        texts.join(keys, ROW_KEY).select("node", "text").distinct(), "candidate-texts"
    )


def _verify_candidate_pairs(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    pairs = checkpoint_to_storage(candidates, "candidates")
    if pairs.isEmpty():
        return pairs
    node_texts = _get_node_texts(
        pairs.select(explode(array("a", "b")).alias("node")), nodes, texts
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=8)(likeness.shingles)
        for batch in batches:
            shingle_sets = zip(
                map(get_shingles, to_utf8_bytes(batch["text_a"])),
                map(get_shingles, to_utf8_bytes(batch["text_b"])),
            )
            is_match = [likeness.holds(left, right) for left, right in shingle_sets]
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    return checkpoint_to_storage(
        _join_pair_nodes(pairs, node_texts, "text").mapInArrow(
            verify_partition, _PAIR_SCHEMA
        ),
        "links",
    )


def _find_candidate_nodes(
    members: DataFrame, nodes: DataFrame, likeness: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Find nodes that may match another component in their bucket, using only their sketches.

    Buckets with the same leader are merged here to avoid shuffling each text once per band.
    """
    tiles = _assign_tiles(
        members.selectExpr("band AS bucket", "leader", "node", "component"),
        nodes,
        tile_size,
    )
    pruned = tiles.groupBy(_TILE_KEY).applyInArrow(
        lambda tile: _prune_tile(likeness, tile), tiles.schema
    )
    return checkpoint_to_storage(
        pruned.selectExpr("leader AS bucket", "node", "component").distinct(),
        "suspects",
    )


def _link_candidate_nodes(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Return verified edges that merge components within each tile of candidate nodes."""
    if candidates.isEmpty():
        return candidates.selectExpr("node AS a", "node AS b")
    tiles = _assign_tiles(
        candidates,
        nodes.join(_get_node_texts(candidates, nodes, texts), "node"),
        tile_size,
    ).groupBy(_TILE_KEY)
    return checkpoint_to_storage(
        tiles.applyInArrow(lambda tile: _link_tile(likeness, tile), _PAIR_SCHEMA),
        "links",
    )


def _assign_tiles(members: DataFrame, nodes: DataFrame, tile_size: int) -> DataFrame:
    """Tile each multi-component `bucket` so that any two nodes from different components share a tile.

    The bucket's largest component and the remaining nodes are each hash-partitioned into parts of about
    `tile_size` nodes. A tile pairs one part of the remaining nodes with any other part, so the largest
    component is never compared with itself.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component")).alias("largest"),
        F.sum("count").alias("total"),
    )
    mixed_buckets = bucket_stats.filter("total > largest.count").selectExpr(
        "bucket",
        "largest.component AS largest",
        f"ceil((total - largest.count) / {tile_size}) AS outer_parts",
        f"ceil(largest.count / {tile_size}) AS inner_parts",
    )
    part_expr = """IF(component = largest, outer_parts + pmod(hash(node), inner_parts),
                 pmod(hash(node), outer_parts))"""
    partners_expr = (
        "sequence(0, outer_parts + IF(component = largest, 0, inner_parts) - 1)"
    )
    return (
        members.join(checkpoint_to_storage(mixed_buckets, "divided-buckets"), "bucket")
        .join(nodes.drop(*ROW_KEY, "digest", "least_id", "bands"), "node")
        .selectExpr("*", f"{part_expr} AS part", f"explode({partners_expr}) AS partner")
        .filter("part != partner")
        .withColumn(
            "tile",
            expr("shiftleft(least(part, partner), 32) + greatest(part, partner)"),
        )
        .drop("part", "partner", *mixed_buckets.columns[1:])
    )


def _prune_tile(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by(_SIZE_SORT_KEYS)
    has_candidate = np.zeros(tile.num_rows, bool)
    for row, candidates in _iter_candidate_matches(
        likeness, tile, tile["component"].to_numpy()
    ):
        has_candidate[row] = has_candidate[candidates] = True
    return tile.filter(has_candidate)


def _link_tile(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by(_SIZE_SORT_KEYS)
    components = tile["component"].to_numpy().copy()
    edges = []
    get_shingles = lru_cache(maxsize=32)(
        lambda row: likeness.shingles(tile["text"][row].as_buffer().to_pybytes())
    )
    for row, candidates in _iter_candidate_matches(likeness, tile, components):
        for other in candidates.tolist():
            if components[other] != components[row] and likeness.holds(
                get_shingles(row), get_shingles(other)
            ):
                edges.append((components[row], components[other]))
                components[components == components[other]] = components[row]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))


def _iter_candidate_matches(
    likeness: SimilarityConfig, tile: pa.Table, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the later rows in other components that pass the size and bitmap filters.

    `tile` must be sorted by `n_shingles`. Rows with no candidates are skipped.
    """
    sizes, bitmaps, width = tile["n_shingles"].to_numpy(), tile["bitmap"].to_pylist(), 0
    window_ends = np.searchsorted(sizes * likeness.percent, sizes * 100, side="right")
    for row in np.flatnonzero(window_ends > np.arange(len(sizes)) + 1).tolist():
        if len(bitmaps[row]) != width:
            width, base_row = len(bitmaps[row]), row
            folded = np.stack([fold_bitmap(bitmap, width) for bitmap in bitmaps[row:]])
        others = row + np.flatnonzero(
            components[row : window_ends[row]] != components[row]
        )
        distances = np.bitwise_count(
            folded[others - base_row] ^ folded[row - base_row]
        ).sum(axis=1, dtype=np.int64)
        if len(
            candidates := others[likeness.allows(sizes[row] + sizes[others], distances)]
        ):
            yield row, candidates
