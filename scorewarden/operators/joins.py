"""Joins and per-key deduplication that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from scorewarden.functions.expressions import double, aliased_columns
from scorewarden.session import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 1_000_000
SAMPLES_PER_SALT = 100
MAX_HOT_KEYS = 100_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to a large, skewed table; ``how`` is any join type that drops unmatched lookup rows.

    The lookup is materialized and its size estimated. If it is small, it is broadcast and ``rows`` is not shuffled;
    adaptive execution would make that choice only after the shuffle. Otherwise the hot keys are salted.
    """
    lookup = materialize(lookup)
    row_bytes = " + ".join(
        _estimate_bytes(f"`{field.name}`", field.dataType) for field in lookup.schema
    )
    if (lookup.selectExpr(f"sum({row_bytes})").collect()[0][0] or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, list(keys), how)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key in the given SQL order. Spark prunes the others map-side, before the shuffle."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return (
        rows.select("*", *aliased_columns(_place=row_number))
        .filter("_place = 1")
        .drop("_place")
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating only its lookup rows per salt.

    Hot keys are detected from a sample, which affects task balance but never the result.
    """
    fraction = min(1.0, SAMPLES_PER_SALT / ROWS_PER_SALT)
    fan_out_agg = aliased_columns(
        _fan_out=f"ceil(count(*) / {double(fraction * ROWS_PER_SALT)})"
    )
    fan_outs = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(*fan_out_agg)
    )
    # The limit caps the broadcast size. Keys beyond it are still joined, but are not salted.
    hot_keys = F.broadcast(
        materialize(
            fan_outs.filter("_fan_out > 1")
            .orderBy(F.desc("_fan_out"))
            .limit(MAX_HOT_KEYS)
        )
    )
    # Salt by partition ID: unlike a row hash it spreads duplicate rows, and unlike a random number it is retry-safe.
    salt = "spark_partition_id() % coalesce(_fan_out, 1)"
    salted = rows.join(hot_keys, keys, "left").select(
        *rows.columns, *aliased_columns(_salt=salt)
    )
    all_salts = "explode(sequence(0L, coalesce(_fan_out, 1) - 1))"
    replicated_lookup = lookup.join(hot_keys, keys, "left").select(
        *lookup.columns, *aliased_columns(_salt=all_salts)
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _estimate_bytes(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-row size in bytes."""
    payload_bytes = "0"
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = f"octet_length({value})"
    elif isinstance(data_type, ArrayType):
        payload_bytes = f"aggregate({value}, 0L, (total, item) -> total + {_estimate_bytes('item', data_type.elementType)})"
    elif isinstance(data_type, StructType):
        payload_bytes = " + ".join(
            _estimate_bytes(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    return f"(8L + coalesce({payload_bytes}, 0))"
