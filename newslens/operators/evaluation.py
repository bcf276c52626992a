"""Evaluation of simple predictors on the dev impressions: regression, binary,
ranking and rank-correlation metrics, error histograms and feature correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.parsing import whitespace_tokens
from newslens.operators.behaviors import explode_items, safe_ratio
from newslens.operators.joins import lookup_join
from newslens.operators.stats import equal_width_histogram


def baseline_predictions(parsed: DataFrame) -> DataFrame:
    """Dev rows: actual click ratio and the per-user train mean as prediction
    (mean of all train rows for users without train rows)."""
    train = parsed.where(F.col("split") == "train")
    per_user = train.groupBy("user_id").agg(F.avg("click_ratio").alias("user_mean"))
    overall = train.agg(F.avg("click_ratio").alias("overall_mean"))
    dev = parsed.where(F.col("split") == "dev").select("impression_id", "user_id",
                                                       F.col("click_ratio").alias("actual"))
    return (dev.join(per_user, "user_id", "left").crossJoin(F.broadcast(overall))
            .select("impression_id", "user_id", "actual",
                    F.coalesce(F.col("user_mean"), F.col("overall_mean")).alias("predicted")))


def eval_regression(preds: DataFrame) -> DataFrame:
    err = F.col("predicted") - F.col("actual")
    agg = preds.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                    F.avg(err * err).alias("mse"), F.sum(err * err).alias("ss_res"),
                    (F.var_pop("actual") * F.count(F.lit(1))).alias("ss_tot"))
    out = agg.select("n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                     F.when(F.col("ss_tot") == 0, 0.0)
                     .otherwise(1.0 - F.col("ss_res") / F.col("ss_tot")).alias("r2"))
    return out.unpivot(["n"], ["mae", "mse", "rmse", "r2"], "metric", "value").select("metric", "value", "n")


def eval_binary(parsed: DataFrame) -> DataFrame:
    """Popularity rule: predict a click when the article's train CTR beats the overall."""
    train_items = explode_items(parsed.where(F.col("split") == "train"))
    per_article = train_items.groupBy("news_id").agg(
        (F.count_if(F.col("clicked") == 1) / F.count(F.lit(1))).alias("ctr"))
    overall = train_items.agg(safe_ratio(F.count_if(F.col("clicked") == 1), F.count(F.lit(1)), None)
                              .alias("overall"))
    dev_items = explode_items(parsed.where(F.col("split") == "dev"))
    scored = (lookup_join(dev_items, per_article, "news_id", "left").crossJoin(F.broadcast(overall))
              .select(F.col("clicked").alias("a"),
                      F.when(F.col("ctr") > F.col("overall"), 1).otherwise(0).alias("p")))
    c = scored.agg(F.count_if((F.col("a") == 1) & (F.col("p") == 1)).alias("tp"),
                   F.count_if((F.col("a") == 0) & (F.col("p") == 1)).alias("fp"),
                   F.count_if((F.col("a") == 1) & (F.col("p") == 0)).alias("fn"),
                   F.count_if((F.col("a") == 0) & (F.col("p") == 0)).alias("tn"))
    prec = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = c.select(
        safe_ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))
        .alias("accuracy"), prec.alias("precision"), rec.alias("recall"),
        safe_ratio(2 * prec * rec, prec + rec).alias("f1"),
        *[F.col(x).cast("double").alias(x) for x in ("tp", "fp", "fn", "tn")])
    return out.unpivot([], ["accuracy", "precision", "recall", "f1", "tp", "fp", "fn", "tn"],
                       "metric", "value")


def history_category_shares(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """(reader, category, share): category shares of a history's ids found in news.

    Computed once per distinct history string (rows of a user repeat it), which ``reader`` stands for.
    """
    hist = rows.select("reader", "history_str").distinct()
    ids = hist.select("reader", F.explode(whitespace_tokens("history_str")).alias("news_id"))
    counts = (lookup_join(ids, dim.select("news_id", "category"), "news_id", "inner")
              .groupBy("reader", "category").agg(F.count(F.lit(1)).alias("n")))
    return counts.select("reader", "category",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("reader"))).alias("share"))


def scored_items(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Items of ``rows`` with the columns of ``dim`` and the row-level history category share as score.

    Items carry a digest of 16 bytes in place of the history they belong to.
    """
    keyed = rows.withColumn("reader", F.unhex(F.md5("history_str")))
    items = explode_items(keyed, "reader", "history_length", "impressions_count")
    items = lookup_join(items, dim, "news_id", "left")
    shares = history_category_shares(keyed, dim)
    return (items.join(shares, ["reader", "category"], "left")
            .withColumn("score", F.coalesce(F.col("share"), F.lit(0.0))))


def rankable(parsed: DataFrame) -> DataFrame:
    """Dev rows with both a clicked and an unclicked item."""
    return parsed.where(F.col("split") == "dev").where(
        F.exists("impressions", lambda i: i["clicked"] == 1)
        & F.exists("impressions", lambda i: i["clicked"] == 0))


def eval_ranking(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    return ranking_metrics(scored_items(rankable(parsed), dim.select("news_id", "category")))


def ranking_metrics(items: DataFrame) -> DataFrame:
    """(metric, value, n_impressions) of items (impression_id, position, clicked, score) ranked by
    score, then position: AUC, MRR, nDCG and hit rate, averaged over impressions."""
    by_rank = Window.partitionBy("impression_id").orderBy(F.col("score").desc(), F.col("position"))
    by_score = Window.partitionBy("impression_id").orderBy("score")
    ties = Window.partitionBy("impression_id", "score")
    ranked = items.select(
        "impression_id", "clicked",
        F.row_number().over(by_rank).alias("rank"),
        (F.rank().over(by_score) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).alias("avg_rank_asc"))
    clicked = F.col("clicked") == 1

    def dcg(k):
        return F.sum(F.when(clicked & (F.col("rank") <= k), 1.0 / F.log2(F.col("rank") + 1.0)).otherwise(0.0))

    per_row = ranked.groupBy("impression_id").agg(
        F.count_if(clicked).alias("c"), F.count_if(~clicked).alias("u"),
        F.sum(F.when(clicked, F.col("avg_rank_asc")).otherwise(0.0)).alias("rank_sum"),
        F.sum(F.when(clicked, 1.0 / F.col("rank")).otherwise(0.0)).alias("rr"),
        dcg(5).alias("dcg5"), dcg(10).alias("dcg10"),
        F.min(F.when(clicked, F.col("rank"))).alias("first_hit"))

    def ideal(k):
        return F.aggregate(F.sequence(F.lit(1), F.least(F.col("c"), F.lit(k))), F.lit(0.0),
                           lambda a, i: a + 1.0 / F.log2(i + 1.0))

    metrics = per_row.select(
        ((F.col("rank_sum") - F.col("c") * (F.col("c") + 1) / 2.0) / (F.col("c") * F.col("u"))).alias("auc"),
        (F.col("rr") / F.col("c")).alias("mrr"),
        (F.col("dcg5") / ideal(5)).alias("ndcg@5"), (F.col("dcg10") / ideal(10)).alias("ndcg@10"),
        (F.col("first_hit") <= 5).cast("double").alias("hit@5"),
        (F.col("first_hit") <= 10).cast("double").alias("hit@10"))
    names = ["auc", "mrr", "ndcg@5", "ndcg@10", "hit@5", "hit@10"]
    agg = metrics.agg(F.count(F.lit(1)).alias("n_impressions"),
                      *[F.avg(F.col(f"`{m}`")).alias(m.replace("@", "_at_")) for m in names])
    long = agg.unpivot(["n_impressions"], [m.replace("@", "_at_") for m in names], "metric", "value")
    return long.select(F.regexp_replace("metric", "_at_", "@").alias("metric"), "value", "n_impressions")


def average_ranks(values: DataFrame, col: str, n_buckets: int = 64) -> DataFrame:
    """(col, avg_rank): 1-based ranks with ties averaged, over the whole column.

    Distinct values are split into ranges by approximate quantiles; each range is
    ranked in its own window and offset by the sizes of the ranges below it, so no
    single task has to order all values.
    """
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    probs = F.array(*[F.lit(i / n_buckets) for i in range(1, n_buckets)])
    splits = counts.agg(F.percentile_approx(col, probs, 10000).alias("s"))
    b = counts.crossJoin(F.broadcast(splits)).select(
        col, "n", F.size(F.filter("s", lambda x: x < F.col(col))).alias("bucket"))
    totals = b.groupBy("bucket").agg(F.sum("n").alias("bn"))
    offsets = totals.select("bucket", F.coalesce(F.sum("bn").over(
        Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"))
    inside = Window.partitionBy("bucket").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    return (b.join(F.broadcast(offsets), "bucket")
            .select(col, (F.col("off") + F.coalesce(F.sum("n").over(inside), F.lit(0))
                          + (F.col("n") + 1) / 2.0).alias("avg_rank")))


def spearman(preds: DataFrame, threshold: float = 0.7) -> DataFrame:
    rp = average_ranks(preds, "predicted").withColumnRenamed("avg_rank", "rp")
    ra = average_ranks(preds, "actual").withColumnRenamed("avg_rank", "ra")
    ranked = preds.join(rp, "predicted").join(ra, "actual")
    agg = ranked.agg(F.corr("rp", "ra").alias("rho"), F.count(F.lit(1)).alias("n"),
                     F.stddev_pop("rp").alias("sp"), F.stddev_pop("ra").alias("sa"))
    rho = F.when((F.col("sp") > 0) & (F.col("sa") > 0) & ~F.isnan("rho"), F.col("rho"))
    return agg.select(rho.alias("spearman"), "n",
                      F.coalesce(rho > threshold, F.lit(False)).alias("passed"))


def error_histogram(preds: DataFrame, n_bins: int = 30) -> DataFrame:
    errors = preds.select((F.col("predicted") - F.col("actual")).alias("error"))
    return equal_width_histogram(errors, "error", n_bins)


def feature_label_corr(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    train = parsed.where(F.col("split") == "train")
    items = scored_items(train, dim.select("news_id", "category", F.length("title").alias("title_chars")))
    feats = {"position": F.col("position"), "impressions_count": F.col("impressions_count"),
             "history_length": F.col("history_length"), "title_chars": F.col("title_chars"),
             "category_share": F.col("score")}
    x = items.select(F.col("clicked").cast("double").alias("y"),
                     *[c.cast("double").alias(n) for n, c in feats.items()])
    agg = x.agg(*[F.corr(n, "y").alias(n) for n in feats])
    long = agg.unpivot([], list(feats), "feature", "corr").select(
        "feature", F.when(~F.isnan("corr"), F.col("corr")).alias("corr"))
    order = Window.orderBy(F.abs("corr").desc_nulls_last(), F.col("feature"))
    return long.select("feature", "corr", F.abs("corr").alias("abs_corr"),
                       F.row_number().over(order).alias("rank"))
