"""Streaming telemetry: counters, gauges, histograms, trace durations and the event log.

The feed is read as a stream of Parquet files.  Repeated deliveries share their seq; every
seq stays in state, so a file counts however late it is delivered.  Keep that state on disk
with the RocksDB state store provider.  Aggregates are keyed
by one-minute event-time windows and kept in state without an event-time watermark,
so a row counts however late it arrives; update-mode output goes to an idempotent
per-batch sink whose newest row per key is the final value.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens import storage
from newslens.sources.tables import TELEMETRY_SCHEMA
from newslens.streaming.sinks import batch_writer, latest_per_key, read_batches

# JSON timestamps keep microseconds (the default format stops at milliseconds).
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def telemetry_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The de-duplicated telemetry stream (one row per seq)."""
    reader = spark.readStream.schema(TELEMETRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(posixpath.join(source_dir, file_glob))
    return raw.dropDuplicates(["seq"])


def minute(ts: str = "ts") -> F.Column:
    return F.window(ts, "60 seconds").start


def counter_updates(events: DataFrame) -> DataFrame:
    return (events.where(F.col("kind") == "counter")
            .groupBy(minute().alias("window_start"), "name")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_updates")))


def histogram_updates(events: DataFrame) -> DataFrame:
    return (events.where((F.col("kind") == "histogram") & F.col("value").isNotNull())
            .groupBy(minute().alias("window_start"), "name")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def gauge_updates(events: DataFrame) -> DataFrame:
    """Last reported level per (window, name): greatest ts, ties by greatest seq."""
    return (events.where(F.col("kind") == "gauge")
            .groupBy(minute().alias("window_start"), "name")
            .agg(F.max_by("value", F.struct("ts", "seq")).alias("value")))


def carry_forward(levels: DataFrame) -> DataFrame:
    """Every minute from a name's first to last reported window, repeating the last level."""
    span = levels.groupBy("name").agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    grid = span.select("name", F.explode(F.sequence("lo", "hi", F.expr("interval 1 minute")))
                       .alias("window_start"))
    joined = grid.join(levels.withColumn("reported", F.lit(True)), ["name", "window_start"], "left")
    ordered = Window.partitionBy("name").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("window_start", "name",
                         F.last("value", ignorenulls=True).over(ordered).alias("value"),
                         F.coalesce(F.col("reported"), F.lit(False)).alias("reported"))


def run_update_query(updates: DataFrame, sink: str, checkpoint: str) -> None:
    q = (updates.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _paths(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None):
    return (sink or storage.fresh_table_path(spark, name),
            checkpoint or storage.fresh_checkpoint_path(spark, name))


def counters(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", sink: str | None = None,
             checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, checkpoint = _paths(spark, "stream_counter", sink, checkpoint)
    run_update_query(counter_updates(telemetry_stream(spark, source_dir, file_glob, max_files_per_trigger)),
                     sink, checkpoint)
    return latest_per_key(read_batches(spark, sink, "window_start timestamp, name string, total double, "
                                                     "n_updates long"), ["window_start", "name"])


def histograms(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", sink: str | None = None,
               checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, checkpoint = _paths(spark, "stream_histogram", sink, checkpoint)
    run_update_query(histogram_updates(telemetry_stream(spark, source_dir, file_glob, max_files_per_trigger)),
                     sink, checkpoint)
    return latest_per_key(read_batches(spark, sink, "window_start timestamp, name string, n long, mean double, "
                                                     "min_value double, max_value double"),
                          ["window_start", "name"])


GAUGE_OUTPUT = "window_start timestamp, name string, value double, reported boolean"
GAUGE_STATE = "minutes array<long>, ts array<long>, seq array<long>, vals array<double>"
MINUTE_US = 60_000_000


def _carry_levels(key, batches, state):
    """Keyed state per gauge name: the latest report (ts, seq, value) of every minute.

    New rows update their minute.  A minute's level holds until the next reported
    minute, so only the runs starting at changed minutes are re-emitted (and the run
    after the previous last minute when later minutes arrive); late rows therefore
    correct exactly the windows they affect.
    """
    import numpy as np
    import pandas as pd

    (name,) = key
    latest: dict[int, tuple[int, int, float]] = {}
    if state.exists:
        minutes, ts, seq, vals = state.get
        latest = {int(m): (int(t), int(q), v) for m, t, q, v in zip(minutes, ts, seq, vals)}
    prev_last = max(latest) if latest else None
    changed: set[int] = set()
    for pdf in batches:
        us = pdf["ts"].astype("datetime64[us]").astype(np.int64).to_numpy()
        for t, q, v in zip(us, pdf["seq"].to_numpy(), pdf["value"].to_numpy()):
            m = int(t) // MINUTE_US * MINUTE_US
            cur = latest.get(m)
            if cur is None or (int(t), int(q)) > (cur[0], cur[1]):
                latest[m] = (int(t), int(q), None if pd.isna(v) else float(v))
                changed.add(m)
    order = sorted(latest)
    state.update((order, [latest[m][0] for m in order], [latest[m][1] for m in order],
                  [latest[m][2] for m in order]))
    if not changed:
        return
    if prev_last is not None and order[-1] > prev_last:
        changed.add(prev_last)
    pos = {m: i for i, m in enumerate(order)}
    starts, values, flags = [], [], []
    for m in sorted(changed):
        end = order[pos[m] + 1] if pos[m] + 1 < len(order) else m + MINUTE_US
        run = np.arange(m, end, MINUTE_US, dtype=np.int64)
        starts.append(run)
        values.append(np.full(len(run), np.nan if latest[m][2] is None else latest[m][2]))
        flag = np.zeros(len(run), dtype=bool)
        flag[0] = True
        flags.append(flag)
    start = np.concatenate(starts)
    out = pd.DataFrame({"window_start": pd.to_datetime(start, unit="us"), "name": name,
                        "value": np.concatenate(values), "reported": np.concatenate(flags)})
    yield out


def gauge_levels(events: DataFrame) -> DataFrame:
    """Gauge rows grouped by name through the keyed-state function above."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    gauges_only = events.where(F.col("kind") == "gauge").select("name", "ts", "seq", "value")
    return gauges_only.groupBy("name").applyInPandasWithState(
        _carry_levels, GAUGE_OUTPUT, GAUGE_STATE, "update", GroupStateTimeout.NoTimeout)


def gauges(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", sink: str | None = None,
           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per gauge name and minute: the carried level and whether the minute had a report.

    The level is carried across windows in keyed state (per name); each batch's
    re-emitted windows go to the idempotent per-batch sink, whose newest row per
    (window, name) is the final value.
    """
    sink, checkpoint = _paths(spark, "stream_gauge", sink, checkpoint)
    run_update_query(gauge_levels(telemetry_stream(spark, source_dir, file_glob, max_files_per_trigger)),
                     sink, checkpoint)
    return latest_per_key(read_batches(spark, sink, GAUGE_OUTPUT), ["window_start", "name"]).select(
        "window_start", "name", "value", "reported")


def trace_pairs(events: DataFrame) -> DataFrame:
    """Stream-stream inner join of trace starts and ends on trace_id.

    Both sides wait in join state until their partner arrives, so ends seen before
    their start still pair up; unmatched rows never produce output.
    """
    starts = events.where(F.col("kind") == "trace_start").select(
        "trace_id", "name", "service", F.col("ts").alias("started_at"))
    ends = events.where(F.col("kind") == "trace_end").select(
        "trace_id", F.col("ts").alias("ended_at"), "status")
    return starts.join(ends, "trace_id").select(
        "trace_id", "name", "service", "started_at", "ended_at",
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000.0).alias("duration_ms"), "status")


def trace_durations(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", sink: str | None = None,
                    checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Completed traces; each batch also appends duration and completion events."""
    sink, checkpoint = _paths(spark, "stream_trace_duration", sink, checkpoint)
    pairs = trace_pairs(telemetry_stream(spark, source_dir, file_glob, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(sink, "traces", f"batch={batch_id}"))
        derived = batch.select(
            F.explode(F.array(
                F.struct(F.lit("histogram").alias("kind"), F.concat(F.col("name"), F.lit(".duration_ms"))
                         .alias("name"), F.col("duration_ms").alias("value")),
                F.struct(F.lit("event").alias("kind"), F.lit("trace_completed").alias("name"),
                         F.lit(None).cast("double").alias("value")))).alias("e"),
            "trace_id", "service", "status", F.col("ended_at").alias("ts")).select("e.*", "trace_id", "service",
                                                                                   "status", "ts")
        derived.write.mode("overwrite").parquet(posixpath.join(sink, "events", f"batch={batch_id}"))

    q = (pairs.writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_batches(spark, posixpath.join(sink, "traces"),
                        "trace_id string, name string, service string, started_at timestamp, "
                        "ended_at timestamp, duration_ms double, status string").drop("batch")


def event_log(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", sink: str | None = None,
              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every 'event' row once to a JSON-lines log (file sink + checkpoint)."""
    sink, checkpoint = _paths(spark, "stream_event_log", sink, checkpoint)
    events = telemetry_stream(spark, source_dir, file_glob, max_files_per_trigger).where(
        F.col("kind") == "event").select("seq", "name", "ts", "service", "props")
    q = (events.writeStream.format("json").outputMode("append").option("path", sink)
         .option("timestampFormat", MICROS_FORMAT)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return (spark.read.schema("seq long, name string, ts timestamp, service string, props string")
            .option("timestampFormat", MICROS_FORMAT).json(sink))
