"""Data quality: rule validation in one aggregate pass, raw structure checks, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.parsing import (
    entity_json_valid, is_log_format_time, parse_log_time, vector_fields, whitespace_tokens)
from newslens.operators.behaviors import dropped_item_count


def _rules_to_rows(agg: DataFrame, rules: list[tuple[str, str]], checked: str = "checked") -> DataFrame:
    names = [f"{c}|{r}" for c, r in rules]
    long = agg.unpivot([checked], [f"`{n}`" for n in names], "k", "bad_count")
    return long.select(F.split_part("k", F.lit("|"), F.lit(1)).alias("column_name"),
                       F.split_part("k", F.lit("|"), F.lit(2)).alias("rule"),
                       F.col(checked).alias("checked"), F.col("bad_count").cast("bigint").alias("bad_count"))


def dq_validate(raw: DataFrame) -> DataFrame:
    """Bad counts of the impression-log rule set, computed in a single aggregation."""
    item_ok = r"^N[0-9]+(-[01])?$"
    has_item = F.exists(whitespace_tokens("impressions"), lambda t: t.rlike(item_ok))
    checks = {
        ("impression_id", "not_null"): F.count_if(F.col("impression_id").isNull()),
        ("impression_id", "unique"): F.count(F.lit(1)) - F.count_distinct("impression_id"),
        ("user_id", "not_null"): F.count_if(F.col("user_id").isNull()),
        ("user_id", "pattern"): F.count_if(F.col("user_id").isNotNull() & ~F.col("user_id").rlike(r"^U[0-9]+$")),
        ("time", "log_format"): F.count_if(~is_log_format_time("time")),
        ("history", "is_string_or_null"): F.lit(0).cast("bigint"),
        ("impressions", "min_items_1"): F.count_if(~F.coalesce(has_item, F.lit(False))),
        ("split", "enum"): F.count_if(~F.coalesce(F.col("split").isin("train", "dev", "test"), F.lit(False))),
    }
    agg = raw.agg(F.count(F.lit(1)).alias("checked"),
                  *[expr.alias(f"{c}|{r}") for (c, r), expr in checks.items()])
    return _rules_to_rows(agg, list(checks)).withColumn("passed", F.col("bad_count") == 0)


def raw_structure_checks(news_raw: DataFrame, behaviors_raw: DataFrame, vectors_raw: DataFrame,
                         width: int = 100) -> DataFrame:
    b = behaviors_raw.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(dropped_item_count("impressions", "split") > 0).alias("behaviors|items_malformed"),
        F.count_if(parse_log_time("time").isNull()).alias("behaviors|time_invalid"),
        (F.count(F.lit(1)) - F.count_distinct("impression_id")).alias("behaviors|repeated_id"))
    n = news_raw.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~entity_json_valid("title_entities", "abstract_entities")).alias("news|entities_invalid"))
    n_distinct = news_raw.distinct().agg(F.count(F.lit(1)).alias("d"))
    n = n.crossJoin(n_distinct).select("checked", "news|entities_invalid",
                                       (F.col("checked") - F.col("d")).alias("news|repeated_line"))
    fields = vector_fields("line")
    v = vectors_raw.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.size(F.filter(fields, lambda f: f != "")) - 1 != width).alias("entity_vectors|width_mismatch"),
        (F.count(F.lit(1)) - F.count_distinct(fields[0])).alias("entity_vectors|repeated_id"))
    out = None
    for agg in (b, n, v):
        rows = agg.unpivot(["checked"], [f"`{c}`" for c in agg.columns if c != "checked"], "k", "bad_count")
        out = rows if out is None else out.unionByName(rows)
    return out.select(F.split_part("k", F.lit("|"), F.lit(1)).alias("table_name"),
                      F.split_part("k", F.lit("|"), F.lit(2)).alias("check"),
                      F.col("checked").cast("bigint").alias("checked"),
                      F.col("bad_count").cast("bigint").alias("bad_count"))


def drift_numeric(parsed: DataFrame, columns=("history_length", "impressions_count", "click_ratio"),
                  reference: str = "train", current: str = "dev") -> DataFrame:
    """Change of mean and population std of per-row columns, current vs reference split."""
    rows = parsed.where(F.col("split").isin(reference, current))
    aggs = []
    for c in columns:
        for name, split in (("ref", reference), ("cur", current)):
            x = F.when(F.col("split") == split, F.col(c).cast("double"))
            aggs += [F.avg(x).alias(f"{c}|{name}_mean"), F.stddev_pop(x).alias(f"{c}|{name}_std")]
    agg = rows.agg(*aggs)
    long = agg.unpivot([], [f"`{a}`" for a in agg.columns], "k", "v").select(
        F.split_part("k", F.lit("|"), F.lit(1)).alias("column_name"),
        F.split_part("k", F.lit("|"), F.lit(2)).alias("stat"), "v")
    wide = long.groupBy("column_name").pivot("stat", ["ref_mean", "cur_mean", "ref_std", "cur_std"]).agg(
        F.first("v"))
    md = F.abs(F.col("cur_mean") - F.col("ref_mean"))
    sd = F.abs(F.col("cur_std") - F.col("ref_std"))
    return wide.select("column_name", "ref_mean", "cur_mean", "ref_std", "cur_std",
                       md.alias("mean_diff"),
                       F.when(F.col("ref_mean") != 0, md / F.abs(F.col("ref_mean"))).alias("mean_rel"),
                       sd.alias("std_diff"),
                       F.when(F.col("ref_std") != 0, sd / F.abs(F.col("ref_std"))).alias("std_rel"))


def layer_manifest(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows and top-level columns of each input table, with the manifest's creation time."""
    out = None
    for name, df in frames.items():
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("created_at", F.current_timestamp())


ENTITY_TYPE_CODE = r"^[A-Z]$"


def dq_enum(behaviors: DataFrame, mentions: DataFrame) -> DataFrame:
    """Validation of nested fields: impression items and entity structs, one pass each.

    Items are checked as the log has them, before parsing drops malformed ones: news_id
    matches N<digits>; the label is 0 or 1 on train/dev rows and absent on test rows.  Entities: Type is one upper-case letter; Confidence within [0, 1];
    WikidataId matches Q<digits>; OccurrenceOffsets non-negative.
    """
    items = behaviors.select("split", F.explode(whitespace_tokens("impressions")).alias("item"))
    label = F.when(F.contains("item", F.lit("-")), F.regexp_replace("item", "^[^-]*-", ""))
    test = F.col("split") == "test"
    item_checks = {
        ("impressions.news_id", "pattern"): F.count_if(~F.substring_index("item", "-", 1).rlike(r"^N[0-9]+$")),
        ("impressions.clicked", "enum"): F.count_if(
            F.when(test, label.isNotNull()).otherwise(~F.coalesce(label.isin("0", "1"), F.lit(False)))),
    }
    a = items.agg(F.count(F.lit(1)).alias("checked"), *[e.alias(f"{c}|{r}") for (c, r), e in item_checks.items()])
    e = F.col("e")
    ent_checks = {
        ("entities.Type", "enum"): F.count_if(~F.coalesce(e["Type"].rlike(ENTITY_TYPE_CODE), F.lit(False))),
        ("entities.Confidence", "between_0_1"): F.count_if(
            ~F.coalesce(e["Confidence"].between(0.0, 1.0), F.lit(False))),
        ("entities.WikidataId", "pattern"): F.count_if(~F.coalesce(e["WikidataId"].rlike(r"^Q[0-9]+$"), F.lit(False))),
        ("entities.OccurrenceOffsets", "non_negative"): F.count_if(
            F.exists(F.coalesce(e["OccurrenceOffsets"], F.array().cast("array<int>")), lambda o: o < 0)),
    }
    b = mentions.agg(F.count(F.lit(1)).alias("checked"), *[x.alias(f"{c}|{r}") for (c, r), x in ent_checks.items()])
    return (_rules_to_rows(a, list(item_checks)).unionByName(_rules_to_rows(b, list(ent_checks)))
            .withColumn("passed", F.col("bad_count") == 0))
