"""Deterministic, seeded per-row random values that do not depend on partitioning.

Spark's `rand` depends on how rows are partitioned, so a rerun or a retried task may produce
different values. Here each value is a hash of the row id, the seed and a salt that names its use.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_bits(row_id: Column, seed: int, salt: str) -> Column:
    """Return 64 random bits, independent of those for any other id, seed or salt.

    The hash depends on the id's data type, so the same id gives different bits as `int` and `bigint`.
    """
    stream_key = hashlib.sha256(f"{seed}:{salt}".encode()).digest()[:8]
    return xxhash64(row_id, lit(int.from_bytes(stream_key, signed=True)).cast("bigint"))


def uniform(row_id: Column, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = shiftrightunsigned(random_bits(row_id, seed, salt), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_below(bound: Column | int, row_id: Column, seed: int, salt: str) -> Column:
    """Return a random integer in [0, `bound`)."""
    return floor(uniform(row_id, seed, salt) * bound)


def random_choice(
    values: Sequence[str], row_id: Column, seed: int, salt: str
) -> Column:
    """Return one of `values`, chosen uniformly at random."""
    index = random_below(len(values), row_id, seed, salt).cast("int")
    return get(lit(list(values)), index)
