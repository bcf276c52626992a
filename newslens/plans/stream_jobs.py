"""Streaming jobs over the input folder: each streams its table's file(s) to the end
(``availableNow``) and returns the final content of its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.streaming import interactions as SI
from newslens.streaming import telemetry as ST

TELEMETRY_FILES = "telemetry_events*.parquet"
BEHAVIOR_FILES = "behaviors*.parquet"


def stream_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric name and minute: sum of counter increments and number of updates."""
    return ST.counters(spark, data_dir, TELEMETRY_FILES)


def stream_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge name and minute: last level, carried into minutes without reports."""
    return ST.gauges(spark, data_dir, TELEMETRY_FILES)


def stream_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per histogram name and minute: count, mean, min and max of observed values."""
    return ST.histograms(spark, data_dir, TELEMETRY_FILES)


def stream_trace_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed traces (start paired with end) with their durations."""
    return ST.trace_durations(spark, data_dir, TELEMETRY_FILES)


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every telemetry event once, as a JSON-lines log."""
    return ST.event_log(spark, data_dir, TELEMETRY_FILES)


def stream_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction fact table maintained from the impression-log file stream."""
    return SI.stream_interactions(spark, data_dir, data_dir, BEHAVIOR_FILES)


STREAM_COUNTER_SQL = r"""
with d as (select distinct * from telemetry_events)
select date_trunc('minute', ts) window_start, name, sum(value) total, count(*) n_updates
from d where kind = 'counter' group by 1, 2
"""

STREAM_HISTOGRAM_SQL = r"""
with d as (select distinct * from telemetry_events)
select date_trunc('minute', ts) window_start, name, count(*) n, avg(value) mean, min(value) min_value,
       max(value) max_value
from d where kind = 'histogram' and value is not null group by 1, 2
"""

STREAM_GAUGE_SQL = r"""
with d as (select distinct * from telemetry_events where kind = 'gauge'),
w as (select date_trunc('minute', ts) m, name, arg_max(value, (ts, seq)) v from d group by 1, 2),
s as (select name, min(m) lo, max(m) hi from w group by 1),
g as (select name, unnest(range(lo, hi + interval 1 minute, interval 1 minute)) m from s),
j as (select g.m window_start, g.name, w.v, w.m is not null reported from g left join w using (name, m))
select window_start, name,
       last_value(v ignore nulls) over (partition by name order by window_start rows between unbounded preceding
                                        and current row) "value", reported
from j
"""

STREAM_TRACE_DURATION_SQL = r"""
with d as (select distinct * from telemetry_events),
s as (select trace_id, name, service, ts started_at from d where kind = 'trace_start'),
e as (select trace_id, ts ended_at, status from d where kind = 'trace_end')
select trace_id, name, service, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1000.0 duration_ms, status
from s join e using (trace_id)
"""

STREAM_EVENT_LOG_SQL = r"""
select distinct seq, name, ts, service, props from telemetry_events where kind = 'event'
"""
