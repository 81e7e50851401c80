"""Deterministic, hash-based pseudo-random values."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key_col: str, namespace: str, seed: int) -> Column:
    """Return a uniform 64-bit hash that depends only on an integer key, the namespace and the seed.

    Unlike ``rand``, it is stable across repartitioning and task retries. xxHash64 is injective on
    a single 64-bit input, so distinct keys never collide.
    """
    digest = hashlib.sha256(f"{namespace}:{seed}".encode()).digest()
    salt = int.from_bytes(digest[:7], "big")
    return F.xxhash64(F.lit(salt), F.col(key_col).cast("bigint"))
