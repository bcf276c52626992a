"""Engagement statistics of the impression log (rows, users, clicks, history, CTR).

Per-user figures are grouped sums (partial aggregation on the map side keeps a heavy
user from landing as raw rows in one task); global figures are one-row aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.behaviors import explode_items, labelled, safe_ratio
from newslens.operators.joins import lookup_join
from newslens.operators.stats import binned_counts, summary_columns, to_long
from newslens.storage import materialize

CTR_BINS = [(0, 0.05), (0.05, 0.1), (0.1, 0.2), (0.2, 0.3), (0.3, 0.5), (0.5, 0.7), (0.7, 1.0)]
HISTORY_BINS = [(0, 1), (1, 5), (5, 10), (10, 20), (20, 50), (50, 100), (100, float("inf"))]
HISTORY_BIN_NAMES = ["bin_0_1", "bin_1_5", "bin_5_10", "bin_10_20", "bin_20_50",
                     "bin_50_100", "bin_100_up"]


def per_user_totals(parsed: DataFrame) -> DataFrame:
    """user_id, rows, impressions, clicks, mean history, rows with a parsed time."""
    return parsed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("impressions_count").cast("bigint").alias("impressions"),
        F.sum("click_count").cast("bigint").alias("clicks"),
        F.avg("history_length").alias("history"),
        F.count("time").alias("sessions"),
    )


def _median_literal(df: DataFrame, col: str) -> F.Column:
    """Exact median of a high-cardinality column as a literal (see ``order_statistics``)."""
    from newslens.operators.stats import exact_median

    return F.lit(exact_median(df, col)).cast("double")


def engagement_summary(parsed: DataFrame) -> DataFrame:
    from newslens import storage

    users = storage.materialize(per_user_totals(parsed).withColumn(
        "ctr", safe_ratio(F.col("clicks"), F.col("impressions"), None)), "user_engagement_totals")
    level = (F.when(F.col("history") <= 5, "level_low").when(F.col("history") <= 15, "level_medium")
             .when(F.col("history") <= 30, "level_high").otherwise("level_very_high"))
    stats = users.agg(
        F.count(F.lit(1)).cast("double").alias("n_users"),
        F.sum("impressions").cast("double").alias("total_impressions"),
        F.sum("clicks").cast("double").alias("total_clicks"),
        F.avg("impressions").alias("mean_impressions"), F.median("impressions").alias("median_impressions"),
        F.avg("clicks").alias("mean_clicks"), F.median("clicks").alias("median_clicks"),
        F.avg("history").alias("mean_history"), _median_literal(users, "history").alias("median_history"),
        F.avg("ctr").alias("mean_ctr"), _median_literal(users, "ctr").alias("median_ctr"),
        *[F.count_if(level == lv).cast("double").alias(lv)
          for lv in ("level_low", "level_medium", "level_high", "level_very_high")],
    )
    names = ["n_users", "total_impressions", "total_clicks", "mean_impressions",
             "median_impressions", "mean_clicks", "median_clicks", "mean_history",
             "median_history", "mean_ctr", "median_ctr",
             "level_low", "level_medium", "level_high", "level_very_high"]
    long = stats.withColumn("_n", F.col("n_users")).unpivot(["_n"], names, "statistic", "value")
    return long.select(
        "statistic", "value",
        F.when(F.col("statistic").startswith("level_"), 100.0 * F.col("value") / F.col("_n"))
        .alias("pct"))


def part_of_day(hour: F.Column) -> F.Column:
    return (F.when((hour >= 5) & (hour < 12), "Morning").when((hour >= 12) & (hour < 17), "Afternoon")
            .when((hour >= 17) & (hour < 22), "Evening").otherwise("Night"))


def temporal_patterns(parsed: DataFrame) -> DataFrame:
    timed = parsed.where(F.col("time").isNotNull())
    keys = F.array(
        F.struct(F.lit("hour").alias("grouping"), F.col("hour_of_day").cast("string").alias("bucket")),
        F.struct(F.lit("weekday").alias("grouping"), F.col("day_of_week").cast("string").alias("bucket")),
        F.struct(F.lit("part_of_day").alias("grouping"), part_of_day(F.col("hour_of_day")).alias("bucket")),
    )
    grouped = (timed.select(F.explode(keys).alias("k"), "click_count", "impressions_count")
               .groupBy("k.grouping", "k.bucket")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.sum("click_count").cast("bigint").alias("clicks"),
                    F.sum("impressions_count").cast("bigint").alias("impressions")))
    peak_order = Window.partitionBy("grouping").orderBy(
        F.col("rows").desc(), F.col("bucket").try_cast("int").asc_nulls_last(), F.col("bucket"))
    return grouped.select(
        "grouping", "bucket", "rows", "clicks", "impressions",
        safe_ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        (F.row_number().over(peak_order) == 1).alias("is_peak"))


def user_activity(parsed: DataFrame) -> DataFrame:
    timed = parsed.where(F.col("time").isNotNull()).withColumn("date", F.to_date("time"))
    return timed.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum("click_count").cast("bigint").alias("clicks"),
    ).withColumn("day_of_week", F.weekday("date"))


def labelled_user_ctr(parsed: DataFrame) -> DataFrame:
    """Per user over train and dev rows with at least one kept item: ctr."""
    return (per_user_totals(labelled(parsed)).where(F.col("impressions") > 0)
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def ctr_summary(parsed: DataFrame) -> DataFrame:
    lab = labelled(parsed)
    overall = lab.agg(safe_ratio(F.sum("click_count"), F.sum("impressions_count"), None)
                      .alias("overall_ctr"))
    from newslens import storage

    per_user = storage.materialize(labelled_user_ctr(parsed).select("ctr"), "user_ctr")
    users = per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        *summary_columns(F.col("ctr"), "", ("mean", "min", "max", "std")),
        _median_literal(per_user, "ctr").alias("median"))
    users = users.select("n_users", *[F.col(s).alias(f"{s}_ctr")
                                      for s in ("mean", "median", "min", "max", "std")])
    return overall.crossJoin(users)


def ctr_histogram(parsed: DataFrame) -> DataFrame:
    spark = parsed.sparkSession
    return binned_counts(spark, labelled_user_ctr(parsed), "ctr", CTR_BINS, "users") \
        .select("bin_index", "lo", "hi", "users")


def history_stats(parsed: DataFrame) -> DataFrame:
    h = F.col("history_length")
    aggs = [F.count(F.lit(1)).cast("double").alias("rows"),
            *summary_columns(h),
            (100.0 * F.count_if(h == 0) / F.count(F.lit(1))).alias("pct_empty")]
    for name, (lo, hi) in zip(HISTORY_BIN_NAMES, HISTORY_BINS):
        aggs.append(F.count_if((h > lo) & (h <= hi)).cast("double").alias(name))
    names = ["rows", "mean", "median", "min", "max", "std", "pct_empty", *HISTORY_BIN_NAMES]
    return parsed.agg(*aggs).unpivot([], names, "statistic", "value")


def history_top_items(parsed: DataFrame, n: int = 10) -> DataFrame:
    ids = parsed.select(F.explode("history").alias("news_id"))
    counts = ids.groupBy("news_id").agg(F.count(F.lit(1)).alias("occurrences"))
    total = ids.agg(F.count(F.lit(1)).alias("total"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("news_id")).limit(n)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("news_id"))
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(order).alias("rank"), "news_id", "occurrences",
        (100.0 * F.col("occurrences") / F.col("total")).alias("pct"))


def click_by_position(parsed: DataFrame) -> DataFrame:
    items = explode_items(labelled(parsed))
    return items.groupBy("position").agg(
        F.count(F.lit(1)).alias("shown"),
        F.count_if(F.col("clicked") == 1).alias("clicks"),
    ).withColumn("ctr", F.col("clicks") / F.col("shown"))


def article_clicks(parsed: DataFrame) -> DataFrame:
    """news_id, clicks, impressions over train and dev items."""
    return explode_items(labelled(parsed)).groupBy("news_id").agg(
        F.count_if(F.col("clicked") == 1).alias("clicks"),
        F.count(F.lit(1)).alias("impressions"))


def top_clicked_news(parsed: DataFrame, dim: DataFrame, n: int = 100) -> DataFrame:
    top = (article_clicks(parsed).where(F.col("clicks") > 0)
           .orderBy(F.col("clicks").desc(), F.col("news_id")).limit(n))
    order = Window.orderBy(F.col("clicks").desc(), F.col("news_id"))
    ranked = top.select(F.row_number().over(order).alias("rank"), "news_id", "clicks",
                        "impressions", (F.col("clicks") / F.col("impressions")).alias("ctr"))
    return lookup_join(ranked, dim.select("news_id", "category"), "news_id", "left").select(
        "rank", "news_id", "clicks", "impressions", "ctr", "category")


def behavior_summary(parsed: DataFrame) -> DataFrame:
    lab = labelled(parsed)
    aggs = (summary_columns(F.col("history_length"), "history_length|", ("mean", "median", "min", "max"))
            + summary_columns(F.col("click_ratio"), "click_rate|", ("mean", "median", "min", "max")))
    long = lab.agg(*aggs).unpivot([], [a for a in lab.agg(*aggs).columns], "k", "value")
    return long.select(F.split_part("k", F.lit("|"), F.lit(1)).alias("metric"),
                       F.split_part("k", F.lit("|"), F.lit(2)).alias("statistic"), "value")


def user_click_rates(parsed: DataFrame) -> DataFrame:
    lab = labelled(parsed)
    return (lab.groupBy("user_id").agg(F.sum("impressions_count").cast("bigint").alias("shown"),
                                       F.sum("click_count").cast("bigint").alias("clicks"))
            .where(F.col("shown") > 0)
            .withColumn("click_rate", F.col("clicks") / F.col("shown")))


def daily_active_users_approx(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per day (mergeable sketch, no per-user shuffle)."""
    return (parsed.where(F.col("time").isNotNull())
            .groupBy(F.to_date("time").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def ctr_quantiles_approx(parsed: DataFrame, quantiles=(0.5, 0.9, 0.99),
                         accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per split (rank error about 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = labelled(parsed).groupBy("split").agg(
        F.percentile_approx("click_ratio", qs, accuracy).alias("cr"),
        F.percentile_approx("impressions_count", qs, accuracy).alias("ic"))
    return agg.select("split", F.posexplode(qs).alias("i", "quantile"), "cr", "ic").select(
        "split", "quantile", F.col("cr")[F.col("i")].alias("click_ratio_q"),
        F.col("ic")[F.col("i")].cast("int").alias("impressions_q"))


def user_segments_rules(parsed: DataFrame) -> DataFrame:
    users = per_user_totals(parsed).withColumn(
        "ctr", safe_ratio(F.col("clicks"), F.col("impressions"), None))
    h, s, c = F.col("history"), F.col("sessions"), F.col("ctr")
    eng = (F.when((h > -1) & (h <= 0), "None").when(h <= 5, "Low").when(h <= 15, "Medium")
           .otherwise("High"))
    act = (F.when((s > -1) & (s <= 1), "Inactive").when(s <= 3, "Low").when(s <= 7, "Medium")
           .otherwise("High"))
    ctr = (F.when(c.isNull(), "nan").when((c > -0.001) & (c <= 0.05), "Low").when(c <= 0.1, "Medium")
           .when(c <= 0.2, "High").otherwise("Very High"))
    seg = users.select(
        "user_id", eng.alias("engagement_level"), act.alias("activity_level"), ctr.alias("ctr_level"),
    ).withColumn("segment", F.concat_ws(", ", F.concat(F.col("engagement_level"), F.lit(" Engagement")),
                                        F.concat(F.col("activity_level"), F.lit(" Activity")),
                                        F.concat(F.col("ctr_level"), F.lit(" CTR"))))
    sizes = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    shares = sizes.select("segment", F.round(100.0 * F.col("n") / F.sum("n").over(Window.partitionBy()), 2)
                          .alias("segment_pct"))
    return seg.join(F.broadcast(shares), "segment").select(
        "user_id", "engagement_level", "activity_level", "ctr_level", "segment", "segment_pct")


def feature_scaling(parsed: DataFrame) -> DataFrame:
    users = per_user_totals(parsed).select("user_id", "rows", "impressions", "clicks")
    cols = ["rows", "impressions", "clicks"]
    bounds = users.agg(*[e for c in cols for e in (
        F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std"),
        F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"))])
    out = users.crossJoin(F.broadcast(bounds))
    z = [F.when(F.col(f"{c}_std") == 0, 0.0)
         .otherwise((F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_std")).alias(f"z_{c}") for c in cols]
    mm = [F.when(F.col(f"{c}_max") == F.col(f"{c}_min"), 0.0)
          .otherwise((F.col(c) - F.col(f"{c}_min")) / (F.col(f"{c}_max") - F.col(f"{c}_min")))
          .alias(f"mm_{c}") for c in cols]
    return out.select("user_id", *cols, *z, *mm)


def seeded_sample(raw: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """n distinct impression rows chosen by a seeded hash of impression_id.

    The choice depends only on the seed and the ids, never on partitioning or file
    order; a distributed top-n keeps only n rows per task.
    """
    distinct = raw.dropDuplicates(["impression_id"])
    return (distinct.orderBy(F.xxhash64(F.lit(seed), F.col("impression_id")), "impression_id")
            .limit(n))


def temporal_split(parsed: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Earliest ``train_share`` of timed rows (by time) as train, the rest as test.

    cutoff = the smallest time t with at least train_share of the rows at or before t,
    i.e. the ceil(share * n)-th smallest time, found exactly by
    :func:`newslens.operators.stats.order_statistics`.
    """
    import math

    from newslens.operators.stats import order_statistics

    # Every pass below reads the stored times instead of parsing the log again.
    times = parsed.where(F.col("time").isNotNull()).select("impression_id", F.unix_micros("time").alias("us"))
    timed = materialize(times, "impression_times").select("impression_id", F.timestamp_micros("us").alias("time"), "us")
    n = timed.count()
    if n == 0:
        return timed.select("impression_id", "time", F.lit(None).cast("string").alias("part"))
    k = max(1, math.ceil(train_share * n))
    cut = int(order_statistics(timed, "us", [k])[k])
    return timed.select("impression_id", "time",
                        F.when(F.col("us") <= F.lit(cut), "train").otherwise("test").alias("part"))


def user_stats(parsed: DataFrame) -> DataFrame:
    """Mean history length, mean impressions and row count per user."""
    return parsed.groupBy("user_id").agg(
        F.avg("history_length").alias("avg_history_length"),
        F.avg("impressions_count").alias("avg_impressions"),
        F.count(F.lit(1)).alias("behavior_count"))


def user_clicks(parsed: DataFrame) -> DataFrame:
    """Clicked ids of every user in time order (rows by time then id, items by position).

    The per-user list is the output itself (one entry per click).
    """
    key = F.struct(F.col("time").isNull().alias("no_time"), F.col("time").alias("t"),
                   F.col("impression_id").alias("id"))
    items = explode_items(parsed, "user_id", "time").where(F.col("clicked") == 1).select(
        "user_id", F.struct(key.alias("k"), F.col("position").alias("p")).alias("o"), "news_id")
    return items.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("o", "news_id"))), lambda s: s["news_id"])
        .alias("clicked_news"))


def history_histogram(parsed: DataFrame) -> DataFrame:
    """Impression rows by the length of their reading history, next to users by their mean length.

    Bins are right-closed and also given when empty; length 0 falls in none.
    """
    def binned(x: Column, rows: Column, users: Column) -> Column:
        of = lambda low, high: (x > low) & (x <= high)
        return F.array(*(F.struct(F.lit(name).alias("bin"), F.when(of(*edges), rows).otherwise(0).alias("impression_rows"),
                                  F.when(of(*edges), users).otherwise(0).alias("users")) for name, edges in zip(HISTORY_BIN_NAMES, HISTORY_BINS)))

    # Equal lengths are counted first, so the histogram works on few rows.
    lengths = parsed.groupBy(F.col("history_length").cast("double").alias("x")).agg(F.count("*").alias("n"))
    means = parsed.groupBy("user_id").agg(F.avg("history_length").alias("x")).groupBy("x").agg(F.count("*").alias("n"))
    both = (lengths.select(F.inline(binned(F.col("x"), F.col("n"), F.lit(0))))
            .unionByName(means.select(F.inline(binned(F.col("x"), F.lit(0), F.col("n"))))))
    return both.groupBy("bin").agg(F.sum("impression_rows").alias("impression_rows"), F.sum("users").alias("users"))
