"""Splits a corpus into shards below a byte limit by extendible hashing.

A directory is indexed by the leading bits of a row's hash.  All rows start in one bucket;
a bucket above the limit splits on its next bit, others stay whole.  One aggregation sums
bytes per directory cell, the tree of buckets is settled on these sums, and cells that are
still too large are refined with further bits.

The leading 32 bits come from the row's id, the rest from the row's number in the scan, so
rows that repeat an id separate as well.  A single row above the limit keeps a shard of its
own, the only case in which a shard exceeds it.

Defined results: null and empty texts have 0 bytes; null ids hash like any value; an empty
table has no shards; the input's columns are kept, apart from those named like the added ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.storage import materialize

SHARD_BYTES = 64 << 20
#: Directory bits beyond those that equal buckets would need, and bits added per refinement.
SPARE_BITS = 4
STEP_BITS = 8
ID_BITS = 32


def row_hash(key: Column) -> Column:
    """64 bits: 32 of the id's hash, then 32 of the row number's hash."""
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), ID_BITS), ID_BITS)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), ID_BITS))


def prefix(value: Column, bits: int) -> Column:
    """The leading ``bits`` bits of a 64-bit hash."""
    return F.lit(0).cast("long") if bits == 0 else F.shiftrightunsigned(value, 64 - bits)


def settle(cells: DataFrame, base: int, depth: int, limit: int) -> DataFrame:
    """Buckets of the tree between ``base`` and ``depth`` bits over sums per cell.

    A bucket is final when it fits but its parent doesn't.  At ``depth`` bits, it is final
    also when it can't be split; others are returned with ``open`` set.
    """
    levels = (
        cells.withColumn("bits", F.explode(F.sequence(F.lit(base), F.lit(depth))))
        .groupBy("bits", F.expr(f"shiftrightunsigned(cell, {depth} - bits)").alias("bucket"))
        .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")))
    fits = F.col("shard_bytes") <= limit
    last = F.col("bits") == depth
    split = levels.where(~fits).select((F.col("bits") + 1).alias("bits"), F.col("bucket").alias("parent"))
    below = levels.withColumn("parent", F.expr("shiftrightunsigned(bucket, 1)")).join(split, ["bits", "parent"]).drop("parent")
    top = levels.where(F.col("bits") == base)
    return (top.unionByName(below).where(fits | last)
            .withColumn("open", ~fits & (F.col("shard_rows") > 1) & F.lit(depth < 64)))


def assign_shards(docs: DataFrame, size: Column, key: str = "doc_id", limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (the bucket's bits as text) and ``shard_bytes``.

    ``size`` gives a row's bytes.
    """
    hashed = docs.drop("shard", "shard_bytes").select(F.struct("*").alias("doc"), row_hash(F.col(key)).alias("hash"), size.alias("bytes"))
    total = hashed.agg(F.sum("bytes")).first()[0] or 0
    base, depth = 0, SPARE_BITS + max(0, math.ceil(math.log2(max(1, total) / limit)))
    rows, placed, found = hashed, hashed, []
    while True:
        cells = rows.groupBy(prefix(F.col("hash"), depth).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        buckets = materialize(settle(cells, base, depth, limit), "shard-buckets")
        directory = buckets.where("not open").select(
            F.explode(F.expr(f"sequence(shiftleft(bucket, {depth} - bits), shiftleft(bucket + 1, {depth} - bits) - 1)")).alias(f"cell_{depth}"),
            F.struct(F.expr("right(lpad(bin(bucket), 64, '0'), bits)").alias("shard"), "shard_bytes").alias(f"at_{depth}"))
        placed = placed.withColumn(f"cell_{depth}", prefix(F.col("hash"), depth)).join(directory, f"cell_{depth}", "left")
        found.append(f"at_{depth}")
        still = buckets.where("open").select(F.col("bucket").alias("cell"))
        if still.isEmpty():
            break
        rows = rows.withColumn("cell", prefix(F.col("hash"), depth)).join(still, "cell", "left_semi").drop("cell")
        base, depth = depth, min(64, depth + STEP_BITS)
    at = F.coalesce(*found)
    return placed.select("doc.*", at["shard"].alias("shard"), at["shard_bytes"].alias("shard_bytes"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard under ``path``; a shard's rows meet in one task, which its limit bounds."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
