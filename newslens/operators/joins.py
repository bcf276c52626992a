"""Join helpers for fact tables against dimension tables.

A dimension is broadcast only after a bounded read proves it small, in rows and in bytes
(reading stops one row beyond the bound).  Larger dimensions fall back to a shuffle join,
where AQE splits skewed partitions of the fact side (popular articles, heavy users) at
run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension, in rows and in bytes, that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes in memory; null counts as an empty one."""
    word = F.lit(8).cast("long")
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return word + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, T.StructType):
        return sum((value_bytes(value[f.name], f.dataType) for f in kind), word)
    if isinstance(kind, T.MapType):
        return (value_bytes(F.map_keys(value), T.ArrayType(kind.keyType))
                + value_bytes(F.map_values(value), T.ArrayType(kind.valueType)))
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.MapType, T.ArrayType)):
            total = F.aggregate(value, F.lit(0).cast("long"), lambda sum_, x: sum_ + value_bytes(x, kind.elementType))
            return word + F.coalesce(total, F.lit(0))
        return word * (1 + F.coalesce(F.array_size(value), F.lit(0)))
    return word


def is_small(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` exceeds neither bound (reads at most max_rows + 1 rows)."""
    row = value_bytes(F.struct(*[F.col(f"`{c}`") for c in df.columns]), df.schema)
    found = df.select(row.alias("size")).limit(max_rows + 1).agg(F.count("size").alias("n"), F.sum("size").alias("size")).first()
    return found["n"] <= max_rows and (found["size"] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is proven to be small."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def hashed_keys(keys: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``keys`` for a semi or anti join that hashes them, so that the rows it filters are never sorted.

    Small ones are broadcast.  Others are shuffled, and a task hashes only those of its partition.
    """
    return F.broadcast(keys) if is_small(keys, max_rows) else keys.hint("shuffle_hash")


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when it is small."""
    return fact.join(bounded_broadcast(dim, max_broadcast_rows), on=on, how=how)
