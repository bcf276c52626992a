"""Batch view of service traces: starts matched with their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.operators.stats import grouped_quantiles


def matched_traces(events: DataFrame) -> DataFrame:
    """(trace_id, begin, end): the earliest start of each trace and its first end at or after that
    (null if there is none), each as a struct of ts, seq, service, name and status.

    Rows delivered twice (equal seq) count once; at equal times, the smaller seq comes first.
    """
    row = F.struct("ts", "seq", "service", "name", "status")
    known = events.where(F.col("trace_id").isNotNull() & F.col("kind").isin("trace_start", "trace_end"))
    begins = known.where("kind = 'trace_start'").groupBy("trace_id").agg(F.min(row).alias("begin"))
    ends = known.where("kind = 'trace_end'").select("trace_id", row.alias("end"))
    # Copies of a row are equal, so the minimum needs no de-duplication before it.
    first = ends.join(begins, "trace_id").where("end.ts >= begin.ts").groupBy("trace_id").agg(F.min("end").alias("end"))
    return begins.join(first, "trace_id", "left")


def service_health(events: DataFrame) -> DataFrame:
    """Traces per day, service and name of their start: started, completed, failed and unfinished
    ones, error rate and the durations that half and 95 % of the completed ones don't exceed."""
    keys = ["day", "service", "name"]
    traces = matched_traces(events).select(
        F.to_date("begin.ts").alias("day"), "begin.service", "begin.name", "end.status", F.col("end").isNotNull().alias("done"),
        ((F.unix_micros("end.ts") - F.unix_micros("begin.ts")) / 1000.0).alias("ms"))
    counts = traces.groupBy(*keys).agg(F.count("*").alias("started"), F.count_if("done").alias("completed"),
                                       F.count_if(F.col("done") & (F.col("status") == "error")).alias("failed"))
    durations = grouped_quantiles(traces, keys, "ms", {"p50_ms": 0.5, "p95_ms": 0.95})
    return counts.join(durations, keys, "left").select(
        *keys, "started", "completed", "failed", (F.col("started") - F.col("completed")).alias("unfinished"),
        F.try_divide(F.col("failed").cast("double"), F.col("completed")).alias("error_rate"), "p50_ms", "p95_ms")
