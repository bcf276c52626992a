"""Batch reports over the telemetry feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import traces
from newslens.sources import tables


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traces, error rate and typical and slow durations of every service operation."""
    return traces.service_health(tables.telemetry_events(spark, data_dir))


SERVICE_HEALTH_SQL = r"""
with e as (select distinct * from telemetry_events where trace_id is not null),
s as (select * from e where kind = 'trace_start' qualify row_number() over (partition by trace_id order by ts, seq) = 1),
m as (select s.ts::date as day, s.service, s.name, f.seq is not null done, f.status, epoch_us(f.ts) - epoch_us(s.ts) us
      from s left join (select * from e where kind = 'trace_end') f on f.trace_id = s.trace_id and f.ts >= s.ts
      qualify row_number() over (partition by s.trace_id order by f.ts, f.seq) = 1)
select day, service, name, count(*) started, count(*) filter (where done) completed,
       count(*) filter (where done and status = 'error') failed, count(*) filter (where not done) unfinished,
       case when count(us) > 0 then count(*) filter (where done and status = 'error') / count(us) end error_rate,
       quantile_disc(us, 0.5) / 1000 p50_ms, quantile_disc(us, 0.95) / 1000 p95_ms
from m group by 1, 2, 3
"""
