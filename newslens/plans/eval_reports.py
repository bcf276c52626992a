"""Evaluation jobs on the dev impressions and training impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens import storage
from newslens.operators import evaluation as EV
from newslens.plans.behavior_reports import WITH
from newslens.plans.common import articles, category_dim, parsed_behaviors


def _preds(spark, data_dir):
    """Baseline predictions of the dev rows, written once (several metrics reuse them)."""
    return storage.materialize(EV.baseline_predictions(parsed_behaviors(spark, data_dir)),
                               "baseline_predictions")


def eval_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R^2 of the per-user click-ratio baseline on dev rows."""
    return EV.eval_regression(_preds(spark, data_dir))


PREDICTIONS_SQL = r"""
rr as (select *, case when impressions_count > 0 then click_count / impressions_count else 0 end ratio
       from rowstats),
um as (select user_id, avg(ratio) um from rr where split = 'train' group by 1),
om as (select avg(ratio) om from rr where split = 'train'),
pr as (select rr.impression_id, rr.ratio actual, coalesce(um.um, om.om) predicted
       from rr left join um using (user_id), om where rr.split = 'dev')
"""

EVAL_REGRESSION_SQL = WITH + PREDICTIONS_SQL + r""",
m as (select count(*) n, avg(abs(predicted - actual)) mae, avg((predicted - actual) ^ 2) mse,
             sum((predicted - actual) ^ 2) ss_res, var_pop(actual) * count(*) ss_tot from pr)
select unnest(['mae', 'mse', 'rmse', 'r2']) metric,
       unnest([mae, mse, sqrt(mse), case when ss_tot = 0 then 0 else 1 - ss_res / ss_tot end]) "value", n
from m
"""


def eval_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the popularity rule on dev candidates."""
    return EV.eval_binary(parsed_behaviors(spark, data_dir))


EVAL_BINARY_SQL = WITH + r"""
a as (select news_id, count(*) filter (where clicked = 1) / count(*) ctr from it where split = 'train' group by 1),
o as (select count(*) filter (where clicked = 1) / count(*) o from it where split = 'train'),
s as (select it.clicked a, case when a.ctr > o.o then 1 else 0 end p
      from it left join a using (news_id), o where it.split = 'dev'),
c as (select count(*) filter (where a = 1 and p = 1) tp, count(*) filter (where a = 0 and p = 1) fp,
             count(*) filter (where a = 1 and p = 0) fn, count(*) filter (where a = 0 and p = 0) tn from s),
m as (select *, case when tp + fp > 0 then tp / (tp + fp) else 0 end prec,
             case when tp + fn > 0 then tp / (tp + fn) else 0 end rec from c)
select unnest(['accuracy', 'precision', 'recall', 'f1', 'tp', 'fp', 'fn', 'tn']) metric,
       unnest([case when tp + tn + fp + fn > 0 then (tp + tn) / (tp + tn + fp + fn) else 0 end, prec, rec,
               case when prec + rec > 0 then 2 * prec * rec / (prec + rec) else 0 end, tp, fp, fn, tn])::double
         "value"
from m
"""


def eval_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, MRR, nDCG@5/10 and hit@5/10 of category-preference scores on dev rows."""
    return EV.eval_ranking(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))


ROW_SHARES_SQL = r"""
hs as (select impression_id, n1.category, count(*) n from hist join n1 using (news_id) group by 1, 2),
sh as (select impression_id, category, n / sum(n) over (partition by impression_id) share from hs),
si as (select it.*, n1.category, n1.title, coalesce(sh.share, 0) score
       from it left join n1 using (news_id) left join sh on sh.impression_id = it.impression_id
       and sh.category = n1.category)
"""

EVAL_RANKING_SQL = WITH + ROW_SHARES_SQL + r""",
dv as (select impression_id from it where split = 'dev' group by 1
       having count(*) filter (where clicked = 1) > 0 and count(*) filter (where clicked = 0) > 0),
r as (select si.impression_id, clicked,
             row_number() over (partition by si.impression_id order by score desc, position) rk,
             rank() over (partition by si.impression_id order by score)
               + (count(*) over (partition by si.impression_id, score) - 1) / 2 ar
      from si join dv using (impression_id)),
p as (select impression_id, count(*) filter (where clicked = 1) c, count(*) filter (where clicked = 0) u,
             sum(ar) filter (where clicked = 1) rs, sum(1 / rk) filter (where clicked = 1) rr,
             coalesce(sum(1 / log2(rk + 1)) filter (where clicked = 1 and rk <= 5), 0) d5,
             coalesce(sum(1 / log2(rk + 1)) filter (where clicked = 1 and rk <= 10), 0) d10,
             min(rk) filter (where clicked = 1) fh from r group by 1),
q as (select (rs - c * (c + 1) / 2) / (c * u) auc, rr / c mrr,
             d5 / (select sum(1 / log2(i + 1)) from range(1, least(c, 5) + 1) t(i)) n5,
             d10 / (select sum(1 / log2(i + 1)) from range(1, least(c, 10) + 1) t(i)) n10,
             (fh <= 5)::int::double h5, (fh <= 10)::int::double h10 from p)
select unnest(['auc', 'mrr', 'ndcg@5', 'ndcg@10', 'hit@5', 'hit@10']) metric,
       unnest([avg(auc), avg(mrr), avg(n5), avg(n10), avg(h5), avg(h10)]) "value", count(*) n_impressions
from q
"""


def eval_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of baseline predictions and actual dev click ratios."""
    return EV.spearman(_preds(spark, data_dir), 0.7)


EVAL_SPEARMAN_SQL = WITH + PREDICTIONS_SQL + r""",
rk as (select rank() over (order by predicted) + (count(*) over (partition by predicted) - 1) / 2 rp,
              rank() over (order by actual) + (count(*) over (partition by actual) - 1) / 2 ra from pr),
m as (select case when stddev_pop(rp) > 0 and stddev_pop(ra) > 0 then corr(rp, ra) end s, count(*) n from rk)
select s spearman, n, coalesce(s > 0.7, false) passed from m
"""


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin equal-width histogram of baseline prediction errors on dev rows."""
    return EV.error_histogram(_preds(spark, data_dir), 30)


ERROR_HISTOGRAM_SQL = WITH + PREDICTIONS_SQL + r""",
e as (select predicted - actual x from pr),
bd as (select min(x) mn, max(x) mx from e),
i as (select case when mx = mn then 0 else least(floor((x - mn) / ((mx - mn) / 30)), 29) end bin from e, bd)
select g.bin_index::int bin_index, mn + g.bin_index * (mx - mn) / 30 lo, mn + (g.bin_index + 1) * (mx - mn) / 30 hi,
       (select count(*) from i where bin = g.bin_index) "count"
from range(30) g(bin_index), bd
"""


def feature_label_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of interaction features with the click label (train items)."""
    return EV.feature_label_corr(parsed_behaviors(spark, data_dir), articles(spark, data_dir, "category", "title"))


FEATURE_LABEL_CORR_SQL = WITH + ROW_SHARES_SQL + r""",
x as (select si.clicked::double y, si.position::double position, rs.impressions_count::double impressions_count,
             rs.history_length::double history_length, length(si.title)::double title_chars, score
      from si join rowstats rs using (impression_id) where si.split = 'train'),
c as (select unnest(['position', 'impressions_count', 'history_length', 'title_chars', 'category_share']) feature,
             unnest([corr(position, y), corr(impressions_count, y), corr(history_length, y),
                     corr(title_chars, y), corr(score, y)]) c from x)
select feature, case when isnan(c) then null else c end corr, abs(case when isnan(c) then null else c end) abs_corr,
       (row_number() over (order by abs(case when isnan(c) then null else c end) desc nulls last, feature))::int rank
from c
"""
