"""Impression-log parsing: distinct rows, parsed columns and the exploded fact tables.

Repeated log lines carry the same impression_id and identical content, so one row per
impression_id is kept.  Only keys and the few repeated lines are shuffled for it, the other
lines of a large log stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.parsing import (
    clicked_count, dropped_item_count, impression_items, parse_log_time, whitespace_tokens)
from newslens.operators.joins import is_small
from newslens.storage import materialize

BRONZE_COLUMNS = (
    "impression_id", "user_id", "time", "history", "impressions", "split",
    "history_length", "impressions_count", "click_count", "click_ratio",
    "day_of_week", "hour_of_day", "dropped_items")


#: A log of fewer lines is shuffled whole, which costs less than a search for its repeated lines.
LARGE_LOG = 1 << 18
LINE_KEY = ("impression_id", "split", "user_id")


def distinct_rows(raw: DataFrame, large: int = LARGE_LOG, keys: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """One row per impression_id (repeated lines are identical copies), or for each value of ``keys``.

    Because copies are identical, split and user_id are part of the key without
    changing the result; filters on them can then be pushed below the de-duplication
    into the Parquet scan.

    From ``large`` lines on, repeated keys are looked up first, and only their lines are shuffled.
    """
    if raw.count() < large:
        return raw.dropDuplicates([*keys])
    # Null keys count as equal within a struct.
    repeated = materialize(raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                           .select(F.struct(*keys).alias("line_key")), "repeated_lines")
    if not is_small(repeated, large):
        return raw.dropDuplicates([*keys])
    lines, several = raw.withColumn("line_key", F.struct(*keys)), F.broadcast(repeated)
    copies = lines.join(several, "line_key", "left_semi").dropDuplicates([*keys])
    return lines.join(several, "line_key", "left_anti").unionByName(copies).select(*raw.columns)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, ``default`` when den is 0 or null (ANSI-safe)."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if default is None else F.coalesce(r, F.lit(default))


def parse_behaviors(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parsed impression log: the bronze columns plus the raw strings.

    Columns: impression_id, user_id, time (timestamp), history (array), impressions
    (array of news_id/clicked), split, history_length, impressions_count, click_count,
    click_ratio, day_of_week (0 = Monday), hour_of_day, dropped_items, time_raw,
    history_str, impressions_str.
    """
    df = distinct_rows(raw) if dedupe else raw
    df = df.select(
        "impression_id", "user_id",
        parse_log_time("time").alias("time"),
        whitespace_tokens("history").alias("history"),
        impression_items("impressions", "split").alias("impressions"),
        "split",
        dropped_item_count("impressions", "split").alias("dropped_items"),
        F.col("time").alias("time_raw"),
        F.col("history").alias("history_str"),
        F.col("impressions").alias("impressions_str"),
    )
    return df.select(
        "*",
        F.size("history").alias("history_length"),
        F.size("impressions").alias("impressions_count"),
        clicked_count("impressions").alias("click_count"),
    ).select(
        "*",
        safe_ratio(F.col("click_count"), F.col("impressions_count")).alias("click_ratio"),
        F.weekday("time").alias("day_of_week"),
        F.hour("time").alias("hour_of_day"),
    )


def explode_items(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per kept impression item: impression_id, position, news_id, clicked, extras."""
    return parsed.select(
        "impression_id", *extra,
        F.posexplode("impressions").alias("position", "item"),
    ).select("impression_id", *extra, "position",
             F.col("item.news_id").alias("news_id"), F.col("item.clicked").alias("clicked"))


def histories(parsed: DataFrame, *figures: Column, each_id: bool = False) -> DataFrame:
    """Every distinct history of each user with ``figures`` over its rows: user_id, history and the figures.
    With ``each_id``, it has a row for each id in place of its history: news_id.

    Rows of one user usually repeat the same history string.  It is split only afterwards: numbers
    are all that the aggregation carries then, so it hashes rows instead of sorting them.
    """
    keys = ["user_id", "history_str"]
    per_string = parsed.groupBy(*keys).agg(*figures) if figures else parsed.select(*keys).distinct()
    ids = whitespace_tokens("history_str")
    # Spark looks for empty arrays before it aggregates if they are a column, and so would split every row's string.
    per_string = per_string.withColumn("news_id", F.explode(ids)) if each_id else per_string.withColumn("history", ids)
    return per_string.drop("history_str")


def explode_history(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per history id of every distinct row: news_id plus the extra columns."""
    return parsed.select(*extra, F.explode("history").alias("news_id"))


def labelled(parsed: DataFrame) -> DataFrame:
    """Rows of the train and dev logs (items carry click labels)."""
    return parsed.where(F.col("split").isin("train", "dev"))


# DuckDB form of the same parsing, used as the shared prelude of reference queries.
PARSED_BEHAVIORS_SQL = r"""
b_raw as (select distinct * from behaviors),
b_tok as (
  select impression_id, user_id, split, time as time_raw, history as history_str,
         coalesce(try_strptime(time, '%m/%d/%Y %I:%M:%S %p'),
                  try_strptime(time, '%Y-%m-%d %H:%M:%S')) as time,
         list_filter(string_split_regex(coalesce(history, ''), '\s+'), lambda t: t <> '') as history,
         list_filter(string_split_regex(coalesce(impressions, ''), '\s+'), lambda t: t <> '') as toks
  from b_raw),
b as (
  select * exclude (toks),
         list_filter(toks, lambda t: case when split = 'test' then regexp_full_match(t, 'N[0-9]+')
                                          else regexp_full_match(t, 'N[0-9]+-[01]') end) as kept
  from b_tok),
items as (
  select impression_id, user_id, split, time,
         unnest(range(len(kept)))::int as position, unnest(kept) as item
  from b),
it as (
  select impression_id, user_id, split, time, position,
         regexp_extract(item, '^(N[0-9]+)', 1) as news_id,
         case when split = 'test' then null else cast(split_part(item, '-', 2) as int) end as clicked
  from items),
rowstats as (
  select b.impression_id, b.user_id, b.split, b.time, len(b.history) as history_length,
         len(b.kept) as impressions_count,
         case when b.split = 'test' then 0
              else len(list_filter(b.kept, lambda t: t like '%-1')) end as click_count
  from b),
hist as (select impression_id, user_id, split, unnest(history) as news_id from b),
n1 as (select * from (select *, row_number() over (partition by news_id order by
       case split when 'test' then 2 when 'dev' then 1 when 'train' then 0 else -1 end desc, split desc) as rn__
       from news) where rn__ = 1)
"""


def time_features(parsed: DataFrame) -> DataFrame:
    """Calendar features of each row's parsed time, with both part-of-day conventions."""
    t = F.col("time")
    h = F.hour(t)
    return parsed.select(
        "impression_id", "time", h.alias("hour"), F.dayofmonth(t).alias("day"),
        F.weekday(t).alias("day_of_week"), F.date_format(t, "EEEE").alias("day_name"),
        F.weekofyear(t).alias("week"), F.month(t).alias("month"), F.year(t).alias("year"),
        F.weekday(t).isin(5, 6).alias("is_weekend"),
        F.when(t.isNull(), None).when((h >= 5) & (h < 12), "Morning").when((h >= 12) & (h < 17), "Afternoon")
        .when((h >= 17) & (h < 22), "Evening").otherwise("Night").alias("time_of_day"),
        F.when(t.isNull(), None).when((h >= 6) & (h < 12), "morning").when((h >= 12) & (h < 18), "afternoon")
        .when(h >= 18, "evening").otherwise("night").alias("day_part"))


def behavior_metrics(parsed: DataFrame) -> DataFrame:
    """Per-row engagement columns and the five-level engagement bucket on history length."""
    hl = F.col("history_length")
    level = (F.when(hl == 0, "No Engagement").when(hl <= 5, "Low").when(hl <= 15, "Medium")
             .when(hl <= 30, "High").otherwise("Very High"))
    return parsed.select("impression_id", "user_id", "split", "history_length", "impressions_count",
                         "click_count", "click_ratio", level.alias("engagement_level"))


def clicks_and_impressions(parsed: DataFrame) -> DataFrame:
    """Clicked and not-clicked id lists per row; CTR null when nothing was shown."""
    items = F.col("impressions")
    return parsed.select(
        "impression_id", "user_id",
        F.transform(F.filter(items, lambda i: i["clicked"] == 1), lambda i: i["news_id"]).alias("clicked_ids"),
        F.transform(F.filter(items, lambda i: i["clicked"] == 0), lambda i: i["news_id"]).alias("not_clicked_ids"),
        F.col("click_count"), F.col("impressions_count").alias("impression_count"),
        safe_ratio(F.col("click_count"), F.col("impressions_count"), None).alias("ctr"),
        "history_length")


def training_pairs(parsed: DataFrame) -> DataFrame:
    """(user_id, news_id, label) for every labelled item of the train and dev logs."""
    return explode_items(labelled(parsed), "user_id", "split").select(
        "impression_id", "user_id", "news_id", F.col("clicked").alias("label"), "split")
