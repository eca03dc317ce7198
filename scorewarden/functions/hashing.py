"""Order-independent content fingerprints and deterministic sampling hashes derived from row keys.

A fingerprint sums two independent 64-bit hashes of each row and hashes the sums. Summing is independent of order
and partitioning, supports map-side aggregation and, unlike XOR, detects pairs of duplicate rows. It catches
accidental changes but is not secure against deliberately crafted collisions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql.types import DoubleType, StructType

from scorewarden.functions.expressions import text

_SEEDS = (1, 2)
# Each hash is summed in three chunks of this width, so the sums fit in a bigint for up to four trillion rows.
_CHUNK_BITS = 21


def content_fingerprint(columns: Sequence[str]) -> str:
    """Build an aggregate that fingerprints a group's numeric ``columns`` as 64 hex digits."""
    return f"sha2(array_join(CAST({fingerprint_sums(columns)} AS array<string>), ':'), 256)"


def fingerprint_sums(columns: Sequence[str]) -> str:
    """Build an aggregate that returns a fingerprint's row count and hash sums as an array."""
    # xxhash64 skips nulls, so a separator is needed to distinguish (1, null) from (null, 1).
    values = ", '|', ".join(columns)
    sums = [
        f"sum(shiftright(xxhash64({seed}, {values}), {chunk * _CHUNK_BITS}) & {2**_CHUNK_BITS - 1})"
        for seed in _SEEDS
        for chunk in range(3)
    ]
    return f"array(count(*), {', '.join(sums)})"


def combine_fingerprints(partial_sums: Iterable[Sequence[int | None]]) -> str:
    """Merge the ``fingerprint_sums`` of several groups into a single fingerprint."""
    sums = [
        sum(column)
        for column in zip(*(partial for partial in partial_sums if partial[0]))
    ] or [0]
    return hashlib.sha256(":".join(map(str, sums)).encode()).hexdigest()


def row_digest(schema: StructType) -> str:
    """Hash a whole row to a 32-byte digest, so many rows can be tracked cheaply. Treats 0.0 and -0.0 as equal."""
    values = (
        f"{f.name} + 0D" if isinstance(f.dataType, DoubleType) else f.name
        for f in schema
    )
    return f"unhex(sha2(to_json(array({', '.join(f'string({value})' for value in values)})), 256))"


def is_hex_digest(value: str) -> str:
    """Check whether the string is exactly 64 lowercase hex digits."""
    pattern = r"\A[0-9a-f]{64}\z"
    return f"({value} RLIKE {text(pattern)})"


def sampling_hash(key_columns: Sequence[str], seed: int) -> str:
    """Hash the key columns and seed to a deterministic, uniformly distributed, non-negative bigint."""
    return f"shiftrightunsigned(xxhash64({seed}L, {', '.join(key_columns)}), 1)"
