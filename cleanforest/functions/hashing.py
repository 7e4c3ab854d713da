"""Deterministic per-row pseudo-random keys.

Seeded 64-bit hashes of row content stand in for a random generator: they are
the same on every executor, after any repartitioning and on re-execution of a
lost task, which a stateful generator is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col


def row_hash(cols: Sequence[str], seed: int, salt: str = "") -> Column:
    """A signed 64-bit hash of the named columns, seeded."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *[col(c) for c in cols])
