"""Deterministic hash-based sampling, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

SAMPLE_FRACTION = 0.01
SEED = 42

_SAMPLE_HASH_BITS = 53


def is_drawn(
    key: Sequence[str], fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> Column:
    """True for a pseudorandom `fraction` of the keys, selected by a seeded hash of the key columns.

    The predicate depends only on the key, so Spark pushes it below any aggregation by that key.
    """
    key_hash = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(key)}), {64 - _SAMPLE_HASH_BITS})"
    return expr(f"{key_hash} < {int(fraction * 2**_SAMPLE_HASH_BITS)}L")
