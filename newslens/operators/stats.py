"""Small statistical building blocks: summaries, histograms, long-form statistics."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def summary_columns(x: Column, prefix: str = "", stats=("mean", "median", "min", "max", "std")):
    """Aggregate expressions mean / exact median / min / max / sample std of ``x``."""
    exprs = {
        "mean": F.avg(x), "median": F.median(x), "min": F.min(x), "max": F.max(x),
        "std": F.stddev_samp(x), "count": F.count(x),
    }
    return [exprs[s].cast("double").alias(prefix + s) for s in stats]


def to_long(row_df: DataFrame, ids: list[str], names: list[str], var: str, val: str) -> DataFrame:
    """Unpivot the ``names`` columns of ``row_df`` into (``var``, ``val``) rows."""
    return row_df.select(*ids, *[F.col(n).cast("double") for n in names]).unpivot(
        ids, names, var, val)


def right_closed_bins(spark: SparkSession, edges: list[tuple[float, float]],
                      labels: list[str] | None = None) -> DataFrame:
    """Literal bin table (bin_index, lo, hi[, label]) for right-closed (lo, hi] bins."""
    rows = [(i, float(lo), float(hi)) + ((labels[i],) if labels else ())
            for i, (lo, hi) in enumerate(edges)]
    fields = [T.StructField("bin_index", T.IntegerType()), T.StructField("lo", T.DoubleType()),
              T.StructField("hi", T.DoubleType())]
    if labels:
        fields.append(T.StructField("label", T.StringType()))
    return spark.createDataFrame(rows, T.StructType(fields))


def right_closed_bin_index(x: Column, edges: list[tuple[float, float]]) -> Column:
    """Index of the right-closed bin (lo, hi] holding ``x``; null outside all bins."""
    out = F.lit(None).cast("int")
    for i in reversed(range(len(edges))):
        lo, hi = edges[i]
        out = F.when((x > F.lit(lo)) & (x <= F.lit(hi)), F.lit(i)).otherwise(out)
    return out


def binned_counts(spark: SparkSession, values: DataFrame, x: str,
                  edges: list[tuple[float, float]], count_name: str = "count",
                  labels: list[str] | None = None) -> DataFrame:
    """Count of ``values`` per right-closed bin, empty bins included (tiny output)."""
    counts = (values.select(right_closed_bin_index(F.col(x), edges).alias("bin_index"))
              .where(F.col("bin_index").isNotNull())
              .groupBy("bin_index").agg(F.count(F.lit(1)).alias(count_name)))
    bins = right_closed_bins(spark, edges, labels)
    return (bins.join(F.broadcast(counts), "bin_index", "left")
            .withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")))


def equal_width_histogram(values: DataFrame, x: str, n_bins: int) -> DataFrame:
    """Equal-width histogram of column ``x`` between its min and max.

    Bin i covers [lo, hi); the last bin also holds the maximum; when all values are equal
    bin 0 holds them all.  One row per bin 0..n_bins-1 with lo, hi, count.  The bounds
    come from a one-row aggregate joined by broadcast, never collected to the driver.
    """
    spark = values.sparkSession
    xs = values.select(F.col(x).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = xs.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    width = (F.col("mx") - F.col("mn")) / F.lit(n_bins)
    idx = F.when(F.col("mx") == F.col("mn"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("mn")) / width), F.lit(n_bins - 1))).cast("int")
    counts = (xs.crossJoin(F.broadcast(bounds)).select(idx.alias("bin_index"))
              .groupBy("bin_index").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.range(n_bins).select(F.col("id").cast("int").alias("bin_index"))
    return (grid.crossJoin(F.broadcast(bounds))
            .join(F.broadcast(counts), "bin_index", "left")
            .select("bin_index",
                    (F.col("mn") + F.col("bin_index") * width).alias("lo"),
                    (F.col("mn") + (F.col("bin_index") + 1) * width).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def order_statistics(values: DataFrame, col: str, ranks: list[int], n_buckets: int = 512,
                     small: int = 200_000, max_rounds: int = 6) -> dict[int, float]:
    """Exact k-th smallest values (1-based ranks) of a numeric column, nulls ignored.

    Each round takes two approximate quantiles close to the wanted rank, counts the rows up to
    each and keeps the range that holds the rank, usually about one ``n_buckets``-th of the rows
    on either side.  Once a range holds at most ``small`` rows, its distinct values are counted
    and walked in order.  No task ever has to hold all values, unlike an exact ``percentile``
    buffer.
    """
    x = values.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    out: dict[int, float] = {}
    n_all = x.count()
    for k in sorted(set(ranks)):
        lo, hi, below, n = None, None, 0, n_all
        for _ in range(max_rounds):
            if n <= small:
                break
            part = x
            if lo is not None:
                part = part.where(F.col("x") > F.lit(lo))
            if hi is not None:
                part = part.where(F.col("x") <= F.lit(hi))
            near = [min(1.0, max(0.0, (k - below) / n + side / n_buckets)) for side in (-1, 1)]
            first, last = part.agg(F.percentile_approx("x", near, 100 * n_buckets)).first()[0]
            up_to = part.agg(F.count_if(F.col("x") <= first), F.count_if(F.col("x") <= last)).first()
            before = (lo, hi)
            if below + up_to[0] >= k:
                hi, n = first, up_to[0]
            elif below + up_to[1] >= k:
                lo, hi, below, n = first, last, below + up_to[0], up_to[1] - up_to[0]
            else:
                lo, below, n = last, below + up_to[1], n - up_to[1]
            if (lo, hi) == before:
                break
        part = x
        if lo is not None:
            part = part.where(F.col("x") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("x") <= F.lit(hi))
        acc = below
        for row in part.groupBy("x").count().orderBy("x").toLocalIterator():
            acc += row["count"]
            if acc >= k:
                out[k] = float(row["x"])
                break
    return out


def exact_median(values: DataFrame, col: str) -> float | None:
    """Median (mean of the two middle values for an even count) via order statistics."""
    n = values.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    ks = [(n + 1) // 2, (n + 2) // 2]
    vals = order_statistics(values, col, ks)
    return (vals[ks[0]] + vals[ks[1]]) / 2.0


def scale_columns(df: DataFrame, columns: list[str], method: str = "standard") -> DataFrame:
    """Scale numeric columns: ``standard`` z = (x - mean) / population std (0 when the std
    is 0), ``minmax`` (x - min) / (max - min) (0 when max = min).  The statistics come
    from one aggregate row joined by broadcast."""
    stats = df.agg(*[e for c in columns for e in (
        F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"),
        F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"))])
    out = df.crossJoin(F.broadcast(stats))
    scaled = []
    for c in columns:
        if method == "standard":
            v = F.when(F.col(f"{c}__std") == 0, 0.0).otherwise((F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__std"))
        elif method == "minmax":
            v = F.when(F.col(f"{c}__max") == F.col(f"{c}__min"), 0.0).otherwise(
                (F.col(c) - F.col(f"{c}__min")) / (F.col(f"{c}__max") - F.col(f"{c}__min")))
        else:
            raise ValueError(f"unknown scaling method: {method}")
        scaled.append(v.alias(f"{c}_scaled"))
    return out.select(*df.columns, *scaled)


def grouped_quantiles(values: DataFrame, groups: list[str], value: str, probabilities: dict[str, float]) -> DataFrame:
    """Exact quantiles per group: the smallest value that at least that share doesn't exceed.

    ``value`` holds non-negative numbers; ``probabilities`` maps result columns to shares.  Values
    are counted per magnitude first.  Only those of the magnitude that holds the quantile are put
    in order, so no task has to order all values of a large group.
    """
    counts = (values.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("v")).agg(F.count("*").alias("n"))
              .withColumn("magnitude", F.floor(64 * F.log2(F.col("v") + 1))))
    keys = [*groups, "magnitude"]
    sizes = counts.groupBy(*keys).agg(F.sum("n").alias("size"))
    in_order = Window.partitionBy(*groups).orderBy("magnitude")
    up_to, total = F.sum("size").over(in_order), F.sum("size").over(Window.partitionBy(*groups))
    wanted = F.explode(F.array(*(F.struct(F.lit(name).alias("quantile"), F.lit(p).alias("p")) for name, p in probabilities.items())))
    placed = (sizes.select(*keys, up_to.alias("up_to"), (up_to - F.col("size")).alias("below"), total.alias("total"))
              .select("*", wanted.alias("q")).withColumn("rank", F.greatest(F.lit(1), F.ceil(F.col("q.p") * F.col("total"))))
              .where("below < rank and rank <= up_to"))
    same = reduce(and_, (F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys))
    near = counts.alias("a").join(placed.alias("b"), same).select(*(F.col(f"a.{k}") for k in keys), "v", "n", "below", "rank", "q.quantile")
    reached = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "quantile").orderBy("v"))
    found = near.withColumn("reached", reached).where("reached >= rank")
    return found.groupBy(*groups).agg(*(F.min(F.when(F.col("quantile") == name, F.col("v"))).alias(name) for name in probabilities))
