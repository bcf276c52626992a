"""Reports over the impression log: engagement, clicks, categories, time patterns.

Each job takes ``(spark, data_dir)``.  The ``*_SQL`` constants state the same results
as DuckDB SQL over the raw tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import categories as C
from newslens.operators import engagement as E
from newslens.operators.behaviors import PARSED_BEHAVIORS_SQL
from newslens.plans.common import category_dim, parsed_behaviors
from newslens.sources import tables

WITH = "with " + PARSED_BEHAVIORS_SQL + ",\n"


def category_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """History share vs click share per category; preference = clicks / history reads."""
    return C.category_preference(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


CATEGORY_PREFERENCE_SQL = WITH + r"""
h as (select n1.category, count(*) as history_count from hist join n1 using (news_id) group by 1),
c as (select n1.category, count(*) as click_count from it join n1 using (news_id)
      where it.clicked = 1 group by 1),
j as (select coalesce(h.category, c.category) as category,
             coalesce(history_count, 0)::bigint as history_count,
             coalesce(click_count, 0)::bigint as click_count
      from h full outer join c on h.category = c.category)
select category, history_count, click_count,
       100.0 * history_count / sum(history_count) over () as history_pct,
       100.0 * click_count / sum(click_count) over () as click_pct,
       case when history_count > 0 then click_count / history_count else 0 end as preference_score
from j
"""


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, means and medians of per-user engagement and users per history level."""
    return E.engagement_summary(parsed_behaviors(spark, data_dir))


ENGAGEMENT_SUMMARY_SQL = WITH + r"""
u as (select user_id, sum(impressions_count) imp, sum(click_count) clk, avg(history_length) hist,
             case when sum(impressions_count) > 0 then sum(click_count) / sum(impressions_count) end ctr
      from rowstats group by 1),
s as (select count(*)::double n_users, sum(imp)::double total_impressions, sum(clk)::double total_clicks,
             avg(imp) mean_impressions, median(imp)::double median_impressions,
             avg(clk) mean_clicks, median(clk)::double median_clicks,
             avg(hist) mean_history, median(hist) median_history,
             avg(ctr) mean_ctr, median(ctr) median_ctr,
             count(*) filter (where hist <= 5)::double level_low,
             count(*) filter (where hist > 5 and hist <= 15)::double level_medium,
             count(*) filter (where hist > 15 and hist <= 30)::double level_high,
             count(*) filter (where hist > 30)::double level_very_high
      from u)
select statistic, value,
       case when statistic like 'level_%' then 100.0 * value / n_users end as pct
from (unpivot (select *, n_users as n_ from s) on columns(* exclude (n_))
      into name statistic value value) x, (select n_users from s) y
"""


def temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, clicks, impressions and CTR by hour, weekday and part of day, with peaks."""
    return E.temporal_patterns(parsed_behaviors(spark, data_dir))


TEMPORAL_PATTERNS_SQL = WITH + r"""
t as (select *, hour(time) h, isodow(time) - 1 d from rowstats where time is not null),
k as (select 'hour' grouping, h::varchar bucket, * from t
      union all select 'weekday', d::varchar, * from t
      union all select 'part_of_day', case when h >= 5 and h < 12 then 'Morning'
                 when h >= 12 and h < 17 then 'Afternoon' when h >= 17 and h < 22 then 'Evening'
                 else 'Night' end, * from t),
g as (select grouping, bucket, count(*) rows, sum(click_count)::bigint clicks,
             sum(impressions_count)::bigint impressions from k group by 1, 2)
select grouping, bucket, rows, clicks, impressions,
       case when impressions > 0 then clicks / impressions else 0 end ctr,
       row_number() over (partition by grouping order by rows desc, try_cast(bucket as int) nulls last,
                          bucket) = 1 is_peak
from g
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and clicks per calendar date."""
    return E.user_activity(parsed_behaviors(spark, data_dir))


USER_ACTIVITY_SQL = WITH + r"""
t as (select * from rowstats where time is not null)
select time::date as date, count(*) rows, count(distinct user_id) distinct_users,
       sum(click_count)::bigint clicks, (isodow(time::date) - 1)::int day_of_week
from t group by 1, 5
"""


def ctr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall CTR and the distribution of per-user CTR over train and dev rows."""
    return E.ctr_summary(parsed_behaviors(spark, data_dir))


USER_CTR_SQL = r"""
lab as (select * from rowstats where split in ('train', 'dev')),
uc as (select user_id, sum(click_count) / sum(impressions_count) ctr from lab
       group by 1 having sum(impressions_count) > 0)
"""

CTR_SUMMARY_SQL = WITH + USER_CTR_SQL + r"""
select (select sum(click_count) / sum(impressions_count) from lab) overall_ctr,
       count(*) n_users, avg(ctr) mean_ctr, median(ctr) median_ctr, min(ctr) min_ctr,
       max(ctr) max_ctr, stddev_samp(ctr) std_ctr
from uc
"""


def ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per right-closed CTR bin; zero CTR falls outside the first bin."""
    return E.ctr_histogram(parsed_behaviors(spark, data_dir))


CTR_HISTOGRAM_SQL = WITH + USER_CTR_SQL + r""",
bins as (select * from (values (0, 0.0, 0.05), (1, 0.05, 0.1), (2, 0.1, 0.2), (3, 0.2, 0.3),
                               (4, 0.3, 0.5), (5, 0.5, 0.7), (6, 0.7, 1.0)) v(bin_index, lo, hi))
select bin_index::int bin_index, lo::double lo, hi::double hi,
       (select count(*) from uc where ctr > lo and ctr <= hi) users
from bins
"""


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """History length statistics per row, share without history and a histogram."""
    return E.history_stats(parsed_behaviors(spark, data_dir))


HISTORY_STATS_SQL = WITH + r"""
s as (select count(*)::double "rows", avg(history_length) mean, median(history_length)::double median,
             min(history_length)::double "min", max(history_length)::double "max",
             stddev_samp(history_length) std,
             100.0 * count(*) filter (where history_length = 0) / count(*) pct_empty,
             count(*) filter (where history_length > 0 and history_length <= 1)::double bin_0_1,
             count(*) filter (where history_length > 1 and history_length <= 5)::double bin_1_5,
             count(*) filter (where history_length > 5 and history_length <= 10)::double bin_5_10,
             count(*) filter (where history_length > 10 and history_length <= 20)::double bin_10_20,
             count(*) filter (where history_length > 20 and history_length <= 50)::double bin_20_50,
             count(*) filter (where history_length > 50 and history_length <= 100)::double bin_50_100,
             count(*) filter (where history_length > 100)::double bin_100_up
      from rowstats)
unpivot s on columns(*) into name statistic value value
"""


def history_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten articles read most often in users' histories."""
    return E.history_top_items(parsed_behaviors(spark, data_dir))


HISTORY_TOP_ITEMS_SQL = WITH + r"""
c as (select news_id, count(*) occurrences from hist group by 1)
select (row_number() over (order by occurrences desc, news_id))::int rank, news_id, occurrences,
       100.0 * occurrences / (select count(*) from hist) pct
from c order by occurrences desc, news_id limit 10
"""


def click_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate by position in the impression list."""
    return E.click_by_position(parsed_behaviors(spark, data_dir))


CLICK_BY_POSITION_SQL = WITH + r"""
x as (select position, count(*) shown, count(*) filter (where clicked = 1) clicks
      from it where split in ('train', 'dev') group by 1)
select position, shown, clicks, clicks / shown ctr from x
"""


def top_clicked_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most clicked articles with impressions, CTR and category."""
    return E.top_clicked_news(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


TOP_CLICKED_NEWS_SQL = WITH + r"""
a as (select news_id, count(*) filter (where clicked = 1) clicks, count(*) impressions
      from it where split in ('train', 'dev') group by 1 having clicks > 0),
r as (select (row_number() over (order by clicks desc, news_id))::int rank, * from a)
select rank, r.news_id, clicks, impressions, clicks / impressions ctr, n1.category
from r left join n1 using (news_id) where rank <= 100
"""


def behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, min and max of history length and click rate per row."""
    return E.behavior_summary(parsed_behaviors(spark, data_dir))


BEHAVIOR_SUMMARY_SQL = WITH + r"""
lab as (select history_length, case when impressions_count > 0 then click_count / impressions_count
                                    else 0 end click_rate from rowstats where split in ('train', 'dev'))
select 'history_length' metric, unnest(['mean', 'median', 'min', 'max']) statistic,
       unnest([avg(history_length), median(history_length), min(history_length),
               max(history_length)])::double value from lab
union all
select 'click_rate', unnest(['mean', 'median', 'min', 'max']),
       unnest([avg(click_rate), median(click_rate), min(click_rate), max(click_rate)])::double from lab
"""


def user_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user click rate over shown candidates of train and dev rows."""
    return E.user_click_rates(parsed_behaviors(spark, data_dir))


USER_CLICK_RATES_SQL = WITH + r"""
x as (select user_id, count(*) shown, count(*) filter (where clicked = 1) clicks
      from it where split in ('train', 'dev') group by 1)
select user_id, shown, clicks, clicks / shown click_rate from x
"""


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day by HyperLogLog++ (within a few percent)."""
    return E.daily_active_users_approx(parsed_behaviors(spark, data_dir))


def ctr_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of click ratio and candidate count per split."""
    return E.ctr_quantiles_approx(parsed_behaviors(spark, data_dir))


def user_segments_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based segments from engagement, activity and CTR levels."""
    return E.user_segments_rules(parsed_behaviors(spark, data_dir))


USER_SEGMENTS_RULES_SQL = WITH + r"""
u as (select user_id, avg(history_length) h, count(time) s,
             case when sum(impressions_count) > 0 then sum(click_count) / sum(impressions_count) end c
      from rowstats group by 1),
l as (select user_id,
        case when h > -1 and h <= 0 then 'None' when h <= 5 then 'Low' when h <= 15 then 'Medium'
             else 'High' end engagement_level,
        case when s > -1 and s <= 1 then 'Inactive' when s <= 3 then 'Low' when s <= 7 then 'Medium'
             else 'High' end activity_level,
        case when c is null then 'nan' when c > -0.001 and c <= 0.05 then 'Low'
             when c <= 0.1 then 'Medium' when c <= 0.2 then 'High' else 'Very High' end ctr_level
      from u),
sg as (select *, engagement_level || ' Engagement, ' || activity_level || ' Activity, ' || ctr_level
              || ' CTR' segment from l)
select user_id, engagement_level, activity_level, ctr_level, segment,
       round(100.0 * count(*) over (partition by segment) / count(*) over (), 2) segment_pct
from sg
"""


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and min-max scaled per-user rows, impressions and clicks."""
    return E.feature_scaling(parsed_behaviors(spark, data_dir))


FEATURE_SCALING_SQL = WITH + r"""
u as (select user_id, count(*) "rows", sum(impressions_count)::bigint impressions,
             sum(click_count)::bigint clicks from rowstats group by 1),
g as (select avg("rows") mr, stddev_pop("rows") sr, min("rows") ar, max("rows") br,
             avg(impressions) mi, stddev_pop(impressions) si, min(impressions) ai, max(impressions) bi,
             avg(clicks) mc, stddev_pop(clicks) sc, min(clicks) ac, max(clicks) bc from u)
select user_id, "rows", impressions, clicks,
       case when sr = 0 then 0 else ("rows" - mr) / sr end z_rows,
       case when si = 0 then 0 else (impressions - mi) / si end z_impressions,
       case when sc = 0 then 0 else (clicks - mc) / sc end z_clicks,
       case when br = ar then 0 else ("rows" - ar) / (br - ar) end mm_rows,
       case when bi = ai then 0 else (impressions - ai) / (bi - ai) end mm_impressions,
       case when bc = ac then 0 else (clicks - ac) / (bc - ac) end mm_clicks
from u, g
"""


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 distinct impression rows chosen by a seeded hash (seed 42)."""
    return E.seeded_sample(tables.behaviors(spark, data_dir), 1000, 42)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest 80 % of timed rows as train, the rest as test."""
    return E.temporal_split(parsed_behaviors(spark, data_dir), 0.8)


TEMPORAL_SPLIT_SQL = WITH + r"""
t as (select impression_id, time from b where time is not null),
c as (select quantile_disc(time, 0.8) cut from t)
select impression_id, time, case when time <= cut then 'train' else 'test' end part from t, c
"""


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, clicking users and click share per category."""
    return C.category_popularity(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


CATEGORY_POPULARITY_SQL = WITH + r"""
x as (select n1.category, count(*) clicks, count(distinct user_id) users
      from it join n1 using (news_id) where clicked = 1 group by 1)
select category, clicks, users, clicks / sum(clicks) over () click_share from x
"""


def user_category_prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised category preference of each user's reading history (long form)."""
    return C.user_category_prefs(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


USER_CATEGORY_PREFS_SQL = WITH + r"""
x as (select user_id, n1.category, count(*) "count" from hist join n1 using (news_id) group by 1, 2)
select user_id, category, "count", "count" / sum("count") over (partition by user_id) pref from x
"""

HISTORY_PLUS_CLICKS_SQL = r"""
hc as (select user_id, news_id from hist
       union all select user_id, news_id from it where clicked = 1),
hcc as (select user_id, n1.category, n1.subcategory from hc join n1 using (news_id))
"""


def user_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories and natural-log entropy over each user's history and clicks."""
    return C.user_diversity(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


USER_DIVERSITY_SQL = WITH + HISTORY_PLUS_CLICKS_SQL + r""",
x as (select user_id, category, count(*) n from hcc group by 1, 2),
p as (select user_id, category, n, n / sum(n) over (partition by user_id) p from x)
select user_id, sum(n)::bigint n_items, count(*)::int n_categories, -sum(p * ln(p)) + 0.0 entropy
from p group by 1
"""


def user_category_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the 20 most active users in the 10 most read categories."""
    return C.user_category_heatmap(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


USER_CATEGORY_HEATMAP_SQL = WITH + HISTORY_PLUS_CLICKS_SQL + r""",
tu as (select user_id from hcc group by 1 order by count(*) desc, user_id limit 20),
tc as (select category from hcc group by 1 order by count(*) desc, category limit 10),
x as (select user_id, category, count(*) n from hcc group by 1, 2)
select tu.user_id, tc.category, coalesce(x.n, 0)::bigint "count"
from tu cross join tc left join x on x.user_id = tu.user_id and x.category = tc.category
"""


def user_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, frequency and rank of categories among each user's distinct history ids."""
    return C.user_interests(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


USER_INTERESTS_SQL = WITH + r"""
d as (select distinct user_id, news_id from hist),
x as (select user_id, n1.category, count(*) "count" from d join n1 using (news_id) group by 1, 2)
select user_id, category, "count", "count" / sum("count") over (partition by user_id) frequency,
       (row_number() over (partition by user_id order by "count" desc, category))::int rank
from x
"""


def user_item_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse user-article matrix: mean strength of history reads, clicks and skips."""
    return C.user_item_interactions(parsed_behaviors(spark, data_dir))


USER_ITEM_INTERACTIONS_SQL = WITH + r"""
e as (select user_id, news_id, 1.0 s from hist
      union all select user_id, news_id, case when clicked = 1 then 2.0 else 0.0 end from it
      where split in ('train', 'dev'))
select user_id, news_id, avg(s) strength, count(*) n_entries from e group by 1, 2
"""


def drift_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and Jaccard overlap of clicked categories, train (reference) vs dev (current)."""
    return C.drift_categorical(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


DRIFT_CATEGORICAL_SQL = WITH + r"""
x as (select n1.category, count(*) filter (where it.split = 'train') r,
             count(*) filter (where it.split = 'dev') c
      from it join n1 using (news_id) where clicked = 1 and it.split in ('train', 'dev') group by 1),
s as (select category, r, c, greatest(coalesce(r / nullif(sum(r) over (), 0), 0), 0.0001) ref_share,
             greatest(coalesce(c / nullif(sum(c) over (), 0), 0), 0.0001) cur_share from x),
t as (select *, (cur_share - ref_share) * ln(cur_share / ref_share) psi_term from s)
select category, ref_share, cur_share, psi_term, null::double jaccard from t
union all
select null, null, null, sum(psi_term), count(*) filter (where r > 0 and c > 0) / count(*) from t
"""


def history_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression rows by history length next to users by mean history length."""
    return E.history_histogram(parsed_behaviors(spark, data_dir))


HISTORY_HISTOGRAM_SQL = WITH + r"""
edges(bin, lo, hi) as (values ('bin_0_1', 0, 1), ('bin_1_5', 1, 5), ('bin_5_10', 5, 10), ('bin_10_20', 10, 20),
                              ('bin_20_50', 20, 50), ('bin_50_100', 50, 100), ('bin_100_up', 100, 1e18)),
u as (select avg(history_length) m from rowstats group by user_id)
select bin, (select count(*) from rowstats where history_length > lo and history_length <= hi) impression_rows,
       (select count(*) from u where m > lo and m <= hi) users
from edges
"""
