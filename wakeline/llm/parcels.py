"""Shuffle word-level data as compressed arrays.

A corpus has hundreds of words per document, so one row per word would make a shuffle many times the
size of the texts. Instead, a task emits one row per shard, called a parcel: a `kind`, the destination
`shard`, and named numeric arrays. Spark groups parcels by shard like any other rows.

With very many shards, a parcel would hold only a word or two, so each task writes to at most `FAN_OUT`
destinations. Above that limit a parcel targets a `span` of shards, and an additional shuffle merges
and repartitions those parcels.
"""

import io
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_values,
    pmod,
    sequence,
    xxhash64,
)

from wakeline.llm.arrays import groups, mix64
from wakeline.llm.documents import BLOCK_BYTES, ROW_KEY
from wakeline.llm.words import iter_text_blocks

PARCEL_SCHEMA = "kind string, shard int, span int, arrays map<string, binary>"
FAN_OUT = 256

_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "shard": pa.int32(),
        "span": pa.int32(),
        "arrays": pa.map_(pa.string(), pa.binary()),
    }
)
_HEADER_FORMAT = "<3s?q"
_DICTIONARY_SUFFIX = " values"
_PARCELS_PER_BATCH = 256

Parcel = dict


def compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array, using delta encoding if it is sorted.

    Values are stored as byte planes, least significant first. Each plane is followed by a bitmap of the
    values that have more bytes, and only those values appear in the next plane.
    """
    is_sorted = bool(np.all(values[1:] >= values[:-1]))
    bits = values.view(f"<u{values.itemsize}")
    if is_sorted:
        bits = np.diff(bits, prepend=bits.dtype.type(0))
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        struct.pack(_HEADER_FORMAT, values.dtype.str.encode(), is_sorted, len(bits))
    ]
    while len(bits):
        has_more = bits > 0xFF
        for plane in (bits.astype(np.uint8), np.packbits(has_more)):
            chunks += compressor.compress(plane), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        bits = np.compress(has_more, bits) >> 8
    return b"".join([*chunks, compressor.flush()])


def unpack(compressed: bytes) -> np.ndarray:
    """Decompress an array encoded by `compress_array`."""
    type_code, is_sorted, count = struct.unpack_from(_HEADER_FORMAT, compressed)
    stream = io.BytesIO(
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(compressed[struct.calcsize(_HEADER_FORMAT) :])
    )
    dtype, planes = np.dtype(type_code.decode()), []
    while count:
        low_bytes, bitmap = (
            np.frombuffer(stream.read(size), np.uint8)
            for size in (count, (count + 7) // 8)
        )
        continuation_indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        planes.append((low_bytes, continuation_indices))
        count = len(continuation_indices)
    bits = np.empty(0, f"<u{dtype.itemsize}")
    for low_bytes, continuation_indices in reversed(planes):
        high_bits = bits << 8
        bits = low_bytes.astype(bits.dtype)
        bits[continuation_indices] |= high_bits
    return (np.cumsum(bits, dtype=bits.dtype) if is_sorted else bits).view(dtype)


def make_parcel(
    kind: str, shard: int, span: int = 1, /, **arrays: np.ndarray
) -> Parcel:
    """Build a parcel. `ROW_KEY` arrays have low cardinality, so they are dictionary-encoded."""
    for name in arrays.keys() & ROW_KEY:
        arrays[name], arrays[name + _DICTIONARY_SUFFIX] = pd.factorize(
            arrays[name], sort=name == "id_key"
        )
    compressed = [(name, compress_array(arrays[name])) for name in sorted(arrays)]
    return {"kind": kind, "shard": shard, "span": span, "arrays": compressed}


def partition_by_shard(
    kind: str, shards: np.ndarray, /, **columns: np.ndarray
) -> Iterator[Parcel]:
    """Partition the rows of `columns` into parcels by destination shard."""
    span = 1
    while (
        len(shards) and int(shards.max()) // span - int(shards.min()) // span >= FAN_OUT
    ):
        span *= FAN_OUT
    if span > 1:
        columns["destination"] = shards
    for bucket, rows in groups(shards // span):
        yield make_parcel(
            kind,
            bucket * span,
            span,
            **{name: column[rows] for name, column in columns.items()},
        )


def get_document_shard(id_key: np.ndarray, shards: int) -> np.ndarray:
    """Hash each document key to the shard that aggregates the document's results."""
    return mix64(id_key.view(np.uint64)) % shards


def tally(shard: int, **counts: int) -> Parcel:
    """Build a parcel of named counters that Spark can read without decompressing any arrays."""
    encoded = [(name, b"%d" % count) for name, count in counts.items()]
    return {"kind": "tally", "shard": shard, "span": 1, "arrays": encoded}


def extract_counters(parcels: DataFrame) -> DataFrame:
    """Explode the counter parcels into rows of `shard`, `name` and `count`."""
    entries = filter_by_kind(parcels, "tally").select("shard", explode("arrays"))
    return entries.selectExpr(
        "shard", "key AS name", "CAST(CAST(value AS string) AS bigint) AS count"
    )


def totals(parcels: DataFrame) -> dict[str, int]:
    """Sum each counter across all counter parcels."""
    return dict(extract_counters(parcels).groupBy("name").sum("count").collect())


def filter_by_kind(parcels: DataFrame, *kinds: str) -> DataFrame:
    """Return the parcels of the given kinds."""
    return parcels.where(col("kind").isin(*kinds))


def concat_parts(parts: Iterable[SimpleNamespace]) -> SimpleNamespace | None:
    """Concatenate the arrays in `parts` by name, or return None if there are no parts."""
    if not (arrays := [dict(vars(part)) for part in parts]):
        return None
    return SimpleNamespace(
        **{
            name: np.concatenate([part.pop(name) for part in arrays])
            for name in list(arrays[0])
        }
    )


class ShardInput:
    """The parcels received by one shard, decompressed lazily on read."""

    def __init__(self, parcels: pa.Table):
        self._parcels = parcels

    @property
    def shard(self) -> int:
        """The shard index."""
        return self._parcels["shard"][0].as_py()

    def each(self, kind: str) -> Iterator[SimpleNamespace]:
        """Yield the decoded arrays of each parcel of `kind`, sorted by content for a deterministic order."""
        for compressed in sorted(
            self._parcels.filter(pc.field("kind") == kind)["arrays"].to_pylist()
        ):
            arrays = {name: unpack(array) for name, array in compressed}
            for name in arrays.keys() & ROW_KEY:
                arrays[name] = arrays.pop(name + _DICTIONARY_SUFFIX)[arrays[name]]
            yield SimpleNamespace(**arrays)

    def unopened(self, *kinds: str) -> list[Parcel]:
        """Return the parcels of the given kinds without decoding them, for forwarding."""
        return self._parcels.filter(pc.field("kind").isin(kinds)).to_pylist()

    def merged(self, kind: str) -> SimpleNamespace | None:
        """Concatenate the arrays of all parcels of `kind`, or return None if there are none."""
        return concat_parts(self.each(kind))

    def relay(self) -> Iterator[Parcel]:
        """Forward all parcels, merging multi-shard parcels and repartitioning them into narrower spans."""
        yield from self._parcels.filter(pc.field("span") == 1).to_pylist()
        multi_shard = self._parcels.filter(pc.field("span") > 1)
        for kind in multi_shard["kind"].unique().to_pylist():
            columns = vars(ShardInput(multi_shard).merged(kind))
            yield from partition_by_shard(kind, columns.pop("destination"), **columns)


def map_text_blocks(
    texts: DataFrame,
    shards: int,
    map_fn: Callable[[pa.RecordBatch], Iterable[Parcel]],
    *extra_cols: str,
) -> DataFrame:
    """Apply `map_fn` to each block of keyed texts and `extra_cols`, routing its output across `shards` shards.

    Blocks are split in key order, so a retried task emits the same parcels.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            yield from _to_record_batches(map_fn(block))

    sorted_texts = texts.select(*ROW_KEY, "text", *extra_cols).sortWithinPartitions(
        *ROW_KEY
    )
    return _route_to_shards(
        sorted_texts.mapInArrow(map_partition, PARCEL_SCHEMA), shards
    )


def shuffle_and_reduce(
    parcels: DataFrame, shards: int, reduce_fn: Callable[[ShardInput], Iterable[Parcel]]
) -> DataFrame:
    """Apply `reduce_fn` to each shard's input, routing its output across `shards` shards."""
    return _route_to_shards(
        reduce_to_rows(
            parcels, lambda inbox: _to_record_batches(reduce_fn(inbox)), PARCEL_SCHEMA
        ),
        shards,
    )


def reduce_to_rows(
    parcels: DataFrame,
    reduce_fn: Callable[[ShardInput], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group parcels by `shard`, and by `salt` if present, and apply `reduce_fn` to produce rows of `schema`."""

    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from reduce_fn(ShardInput(pa.Table.from_batches(list(batches))))

    group_keys = [name for name in ("shard", "salt") if name in parcels.columns]
    return parcels.groupBy(group_keys).applyInArrow(reduce_group, schema)


def salt_for_join(
    model: DataFrame, postings: DataFrame, num_replicas: Column
) -> DataFrame:
    """Union both sides of a salted join, replicating each model shard and hashing its postings to the replicas.

    `num_replicas` may depend on `shard`.
    """
    replicated = model.withColumn(
        "salt", explode(sequence(lit(0), (num_replicas - 1).cast("int")))
    )
    return replicated.unionByName(_with_salt(postings, num_replicas))


def _with_salt(parcels: DataFrame, num_salts: Column) -> DataFrame:
    return parcels.withColumn(
        "salt", pmod(xxhash64(map_values("arrays")), num_salts).cast("int")
    )


def _route_to_shards(parcels: DataFrame, shards: int) -> DataFrame:
    """Repartition parcels until each targets a single shard. A span is salted into as many tasks as shards."""
    while shards > FAN_OUT:
        parcels = reduce_to_rows(
            _with_salt(parcels, col("span")),
            lambda inbox: _to_record_batches(inbox.relay()),
            PARCEL_SCHEMA,
        )
        shards = -(-shards // FAN_OUT)
    return parcels


def _to_record_batches(parcels: Iterable[Parcel]) -> Iterator[pa.RecordBatch]:
    for batch in batched(parcels, _PARCELS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), _ARROW_SCHEMA)
