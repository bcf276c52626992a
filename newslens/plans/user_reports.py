"""Per-user feature jobs (engagement, temporal, content preference, CTR windows, profiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import user_features as U
from newslens.plans.behavior_reports import HISTORY_PLUS_CLICKS_SQL, WITH
from newslens.plans.common import category_dim, parsed_behaviors


def user_basic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, history, impression and click aggregates and overall CTR per user."""
    return U.basic_engagement(parsed_behaviors(spark, data_dir))


USER_BASIC_ENGAGEMENT_SQL = WITH + r"""
r as (select *, case when impressions_count > 0 then click_count / impressions_count else 0 end ratio
      from rowstats)
select user_id, count(*) behavior_count, avg(history_length) avg_history_length,
       min(history_length)::int min_history_length, max(history_length)::int max_history_length,
       coalesce(stddev_samp(history_length), 0) history_length_std,
       sum(impressions_count)::bigint total_impressions, sum(click_count)::bigint total_clicks,
       avg(ratio) avg_click_ratio,
       case when sum(impressions_count) > 0 then sum(click_count) / sum(impressions_count) else 0 end overall_ctr
from r group by 1
"""


def user_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active span, gaps, burstiness, active weekdays and hours, frequency and recency."""
    return U.temporal(parsed_behaviors(spark, data_dir))


GAPS_SQL = r"""
t as (select user_id, impression_id, time, epoch_us(time) us, hour(time) h, isodow(time) - 1 d
      from b where time is not null),
g as (select user_id, (us - lag(us) over (partition by user_id order by us, impression_id)) / 3.6e9 gap
      from t),
gs as (select user_id, avg(gap) gap_mean, min(gap) gap_min, max(gap) gap_max, stddev_pop(gap) gap_std,
              avg(case when gap < 0.5 then 1.0 else 0.0 end) bursty_ratio, stddev_pop(gap / 24) std_days
       from g where gap is not null group by 1)
"""

USER_TEMPORAL_SQL = WITH + GAPS_SQL + r""",
sp as (select user_id, count(*) n, min(time) first_activity, max(time) last_activity,
              (max(us) - min(us)) / 3.6e9 dur, max(us) last_us,
              count(distinct d)::int days_active, count(distinct h)::int hours_active
       from t group by 1),
md as (select user_id, arg_min(d, (-n, d))::int most_active_day
       from (select user_id, d, count(*) n from t group by 1, 2) group by 1),
mh as (select user_id, arg_min(h, (-n, h))::int most_active_hour
       from (select user_id, h, count(*) n from t group by 1, 2) group by 1)
select sp.user_id, first_activity, last_activity, dur activity_duration_hours,
       coalesce(gap_mean, 0) gap_mean, coalesce(gap_min, 0) gap_min, coalesce(gap_max, 0) gap_max,
       coalesce(gap_std, 0) gap_std, coalesce(bursty_ratio, 0) bursty_ratio, days_active, most_active_day,
       hours_active, most_active_hour, n / greatest(1, floor(dur / 24)) activity_frequency,
       ((select max(us) from t) - last_us) / 8.64e10 days_since_last
from sp left join gs using (user_id) join md using (user_id) join mh using (user_id)
"""


def user_content_prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares, log2 entropy and top category/subcategory per user."""
    return U.content_prefs(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


USER_CONTENT_PREFS_SQL = WITH + r"""
hc as (select user_id, news_id from hist
       union all select user_id, news_id from it where clicked = 1),
ok as (select user_id from hc group by 1 having count(*) >= 5),
hcc as (select user_id, n1.category, n1.subcategory from hc join n1 using (news_id)
        where user_id in (select user_id from ok)),
c as (select user_id, category, count(*) n from hcc group by 1, 2),
p as (select *, n / sum(n) over (partition by user_id) p from c),
cs as (select user_id, sum(n)::bigint total_content_interactions, count(*)::int n_categories,
              0.0 - sum(p * log2(p)) category_diversity, arg_min(category, (-n, category)) top_category
       from p group by 1),
ss as (select user_id, arg_min(subcategory, (-n, subcategory)) top_subcategory
       from (select user_id, subcategory, count(*) n from hcc group by 1, 2) group by 1)
select user_id, total_content_interactions, n_categories, category_diversity + 0.0 category_diversity,
       top_category, top_subcategory
from cs join ss using (user_id)
"""


def user_ctr_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7/14/30-day CTR, engagement consistency and recency-weighted CTR."""
    return U.ctr_windows(parsed_behaviors(spark, data_dir))


USER_CTR_WINDOWS_SQL = WITH + GAPS_SQL + r""",
r as (select rs.user_id, epoch_us(rs.time) us, rs.impressions_count i, rs.click_count c,
             max(epoch_us(rs.time)) over (partition by rs.user_id) last_us
      from rowstats rs where rs.time is not null),
a as (select user_id,
        coalesce(sum(c) filter (where us >= last_us - 7 * 8.64e10) / nullif(sum(i) filter (where us >= last_us - 7 * 8.64e10), 0), 0) ctr_7d,
        coalesce(sum(c) filter (where us >= last_us - 14 * 8.64e10) / nullif(sum(i) filter (where us >= last_us - 14 * 8.64e10), 0), 0) ctr_14d,
        coalesce(sum(c) filter (where us >= last_us - 30 * 8.64e10) / nullif(sum(i) filter (where us >= last_us - 30 * 8.64e10), 0), 0) ctr_30d,
        coalesce(sum(pow(0.85, (last_us - us) / 8.64e10) * c) / nullif(sum(pow(0.85, (last_us - us) / 8.64e10) * i), 0), 0)
          recency_weighted_ctr
      from r group by 1)
select a.user_id, ctr_7d, ctr_14d, ctr_30d,
       case when std_days is null then 0 else 1 / (1 + std_days) end engagement_consistency, recency_weighted_ctr
from a left join gs using (user_id)
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered de-duplicated reading history, activity span and counts per user."""
    return U.profiles(parsed_behaviors(spark, data_dir))


USER_PROFILES_SQL = WITH + r"""
o as (select user_id, impression_id, time, unnest(history) news_id, unnest(range(len(history))) pos from b),
f as (select user_id, news_id, min((time is null, time, impression_id, pos)) k from o group by 1, 2),
h as (select user_id, list(news_id order by k) history from f group by 1),
s as (select user_id, min(time) first_activity, max(time) last_activity, count(*) impression_count
      from b group by 1)
select s.user_id, coalesce(h.history, []::varchar[]) history, len(coalesce(h.history, []))::int history_size,
       first_activity, last_activity,
       (floor((epoch_us(last_activity) - epoch_us(first_activity)) / 8.64e10) + 1)::int activity_days,
       impression_count
from s left join h using (user_id)
"""


def silver_user_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.all_user_features(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


def gold_users_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.gold_users(parsed_behaviors(spark, data_dir))


GOLD_USERS_SQL = WITH + r"""
f as (select user_id, min(time) first_seen from b group by 1),
h as (select user_id, count(distinct news_id)::int history_count from hist group by 1)
select f.user_id, first_seen, coalesce(history_count, 0) history_count from f left join h using (user_id)
"""


def user_activity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user shares of timed impressions by weekday and part of day, and a flag for
    activity within seven days of the latest time."""
    return U.activity_ratios(parsed_behaviors(spark, data_dir))
