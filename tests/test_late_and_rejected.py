"""Late deliveries, rejected lines, catalog order, ties and flags on small made-up inputs."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from newslens.operators import  text_features
from newslens.plans import gold
from newslens.sources import raw_files
from newslens.sources.tables import TELEMETRY_SCHEMA
from newslens.streaming.telemetry import telemetry_stream


def test_a_file_that_arrives_hours_late_counts(spark, tmp_path):
    source, seen = tmp_path / "feed", []
    day = dt.datetime(2023, 4, 3, 12)

    def deliver(name, rows):
        values = [{"seq": seq, "kind": "counter", "value": 1.0, "name": "hits", "service": "web", "ts": at, "received_at": at} for seq, at in rows]
        spark.createDataFrame([tuple(v.get(f) for f in TELEMETRY_SCHEMA.fieldNames()) for v in values], TELEMETRY_SCHEMA).write.mode("append").parquet(str(source))
        query = (telemetry_stream(spark, str(source)).writeStream.option("checkpointLocation", str(tmp_path / "state"))
                 .foreachBatch(lambda df, _: seen.extend(r.seq for r in df.collect())).trigger(availableNow=True).start())
        query.awaitTermination()

    deliver("first", [(1, day), (2, day)])
    deliver("late", [(2, day), (3, day - dt.timedelta(hours=3))])
    assert sorted(seen) == [1, 2, 3]


def test_rows_and_rejects_make_up_all_lines(spark, tmp_path):
    path = tmp_path / "log.tsv"
    path.write_text("1\tU1\t\tN1\tN2-1\n2\tU2\tcut off\n3\tU3\t\tN1\tN2-0\n")
    rejects = raw_files.read_behaviors_tsv_rejects(spark, str(path))
    assert raw_files.read_behaviors_tsv(spark, str(path), "train").count() == 2
    assert [r.line for r in rejects.collect()] == ["2\tU2\tcut off"]


def catalog(spark, title, split):
    row = {c: "x" for c in gold.CATALOG_CONTENT} | {"title": title, "news_id": "N1", "split": split}
    return gold.catalog_from_files(spark.createDataFrame([row]))


def test_content_of_a_later_split_outlives_an_earlier_one(spark):
    merged = gold.merge_catalog(None, catalog(spark, "from test", "test"))
    assert gold.merge_catalog(merged, catalog(spark, "from dev", "dev")).first().title == "from test"
    assert gold.merge_catalog(merged, catalog(spark, "again", "test")).first().title == "again"


def test_cleaning_leaves_no_marks_or_double_blanks(spark):
    text = spark.createDataFrame([("Wait… rain — snow",)], "text string")
    clean = text_features.clean_text_column(text_features.fold_to_ascii(text_features.plain_marks(F.col("text"))))
    assert text.select(clean).first()[0] == "Wait rain snow"
