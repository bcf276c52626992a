"""Streaming jobs: final results equal the batch definition, across restarts."""

import os

import duckdb
import pytest

from newslens.plans import stream_jobs as J
from newslens.plans.silver import SILVER_INTERACTIONS_SQL
from newslens.streaming import interactions as SI
from newslens.streaming import telemetry as ST

from tests.compare import assert_same


def split_in_arrival_order(src: str, out_dir: str, order_col: str, n: int) -> list[str]:
    """Cut a table into ``n`` files in arrival order (test input staging)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    total = con.execute(f"select count(*) from read_parquet('{src}')").fetchall()[0][0]
    size = total // n + 1
    paths = []
    for i in range(n):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        con.execute(f"copy (select * from read_parquet('{src}') order by {order_col} nulls first, 1 "
                    f"limit {size} offset {i * size}) to '{p}' (format parquet)")
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def telemetry_parts(data_dir, tmp_path_factory):
    stage = tmp_path_factory.mktemp("telemetry-all")
    split_in_arrival_order(os.path.join(data_dir, "telemetry_events.parquet"), str(stage), "received_at", 6)
    return str(stage)


JOBS = [
    (ST.counters, J.STREAM_COUNTER_SQL),
    (ST.histograms, J.STREAM_HISTOGRAM_SQL),
    (ST.gauges, J.STREAM_GAUGE_SQL),
    (ST.trace_durations, J.STREAM_TRACE_DURATION_SQL),
    (ST.event_log, J.STREAM_EVENT_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_stream_equals_batch_with_restart(spark, duck, telemetry_parts, tmp_path, job, sql):
    feed = tmp_path / "feed"
    feed.mkdir()
    parts = sorted(os.listdir(telemetry_parts))
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    for name in parts[:3]:
        os.link(os.path.join(telemetry_parts, name), feed / name)
    job(spark, str(feed), "*.parquet", sink, cp, 1)
    for name in parts[3:]:
        os.link(os.path.join(telemetry_parts, name), feed / name)
    out = job(spark, str(feed), "*.parquet", sink, cp, 2)
    assert_same(out, duck, sql)


@pytest.mark.parametrize("job,sql", [
    (J.stream_counter, J.STREAM_COUNTER_SQL), (J.stream_trace_duration, J.STREAM_TRACE_DURATION_SQL)],
    ids=["counter", "trace"])
def test_stream_jobs_on_input_folder(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


def test_stream_interactions_restart(spark, data_dir, duck, tmp_path):
    from newslens.plans.silver import SILVER_INTERACTIONS_SQL
    stage = tmp_path / "stage"
    stage.mkdir()
    split_in_arrival_order(os.path.join(data_dir, "behaviors.parquet"), str(stage), "impression_id", 4)
    feed = tmp_path / "feed"
    feed.mkdir()
    parts = sorted(os.listdir(stage))
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    for name in parts[:2]:
        os.link(stage / name, feed / name)
    SI.stream_interactions(spark, str(feed), data_dir, "*.parquet", sink, cp, 1)
    for name in parts[2:]:
        os.link(stage / name, feed / name)
    # A file delivered again later must add nothing.
    os.link(stage / parts[0], feed / "part-999-again.parquet")
    out = SI.stream_interactions(spark, str(feed), data_dir, "*.parquet", sink, cp, 1)
    assert_same(out, duck, SILVER_INTERACTIONS_SQL)


def test_stream_without_matching_rows(spark, data_dir, tmp_path):
    # A feed that holds only event rows: counters and histograms have nothing to add.
    con = duckdb.connect()
    feed = tmp_path / "feed"
    feed.mkdir()
    src = os.path.join(data_dir, "telemetry_events.parquet")
    con.execute(f"copy (select * from read_parquet('{src}') where kind = 'event') "
                f"to '{feed / 'events.parquet'}' (format parquet)")
    out = ST.counters(spark, str(feed), "*.parquet", str(tmp_path / "sink"), str(tmp_path / "cp"))
    assert out.count() == 0


def test_tables_stored_as_folders_are_streamed(spark, data_dir, duck, tmp_path):
    for table in ("behaviors", "telemetry_events"):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir()
        split_in_arrival_order(os.path.join(data_dir, f"{table}.parquet"), str(folder), "1", 2)
    out = SI.stream_interactions(spark, str(tmp_path), data_dir, J.BEHAVIOR_FILES)
    assert_same(out, duck, SILVER_INTERACTIONS_SQL)
    assert_same(J.stream_counter(spark, str(tmp_path)), duck, J.STREAM_COUNTER_SQL)
