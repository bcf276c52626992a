"""Raw readers, impression parsing conventions, wide/compact entities, text block."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from newslens.functions.parsing import impression_items_mode
from newslens.operators import entities as EN
from newslens.operators.quality import dq_enum
from newslens.plans import extra_reports as X
from newslens.sources import raw_files, tables


def _write_tsv(df, path):
    (df.write.mode("overwrite").option("sep", "\t").option("quote", "").option("header", "false")
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def test_news_tsv_round_trip(spark, data_dir, tmp_path):
    news = tables.news(spark, data_dir).where("split = 'dev'").drop("split")
    _write_tsv(news, str(tmp_path / "news"))
    back = raw_files.read_news_tsv(spark, str(tmp_path / "news"), "dev", parse_json=False)
    norm = [F.coalesce(F.col(c), F.lit("")) for c in news.columns]
    a = sorted(map(tuple, news.select(*norm).collect()))
    b = sorted(map(tuple, back.select(*norm).collect()))
    assert a == b


def test_behaviors_tsv_round_trip(spark, data_dir, tmp_path):
    beh = tables.behaviors(spark, data_dir).where("split = 'train'").drop("split")
    _write_tsv(beh, str(tmp_path / "beh"))
    back = raw_files.read_behaviors_tsv(spark, str(tmp_path / "beh"), "train")
    norm = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in beh.columns]
    assert sorted(map(tuple, back.select(*norm).collect())) == sorted(map(tuple, beh.select(*norm).collect()))
    assert back.select("split").distinct().collect()[0][0] == "train"


def test_bad_catalog_lines_are_set_aside(spark, tmp_path):
    # Made-up catalog file: one good line, one line with too few columns.
    p = tmp_path / "bad.tsv"
    p.write_text("N1\tnews\tworld\tT\tA\thttp://x\t[]\t[]\nN2\tonly-two\n")
    good = raw_files.read_news_tsv(spark, str(p))
    assert [r.news_id for r in good.collect()] == ["N1"]
    assert raw_files.read_news_tsv_rejects(spark, str(p)).count() == 1


@pytest.mark.parametrize("layout,text", [
    ("tab", "Q1\t0.5\t-1\t\nQ2\t1\t2\n"), ("space", "Q1  0.5 -1\nQ2 1 2\n"), ("header", "2 2\nQ1 0.5 -1\nQ2 1 2\n")])
def test_vec_layouts(spark, tmp_path, layout, text):
    p = tmp_path / "v.vec"
    p.write_text(text)
    rows = {r.id: r.embedding for r in raw_files.read_vec(spark, str(p), layout).collect()}
    assert rows == {"Q1": [0.5, -1.0], "Q2": [1.0, 2.0]}


def test_parse_modes(spark):
    # Made-up impression strings covering malformed items.
    df = spark.createDataFrame([Row(s="N1-1 N2-0 N3- N4-2 N5-x N6 N7--1", split="train"),
                                Row(s="N8 N9", split="test")])
    def items(mode):
        return [[(i.news_id, i.clicked) for i in r.i]
                for r in df.select(impression_items_mode("s", "split", mode).alias("i")).collect()]
    assert items("standard") == [[("N1", 1), ("N2", 0)], [("N8", None), ("N9", None)]]
    assert items("default") == [[("N1", 1), ("N2", 0), ("unknown", 0), ("N4", 2), ("unknown", 0), ("N6", 0),
                                 ("N7", 0)], [("N8", None), ("N9", None)]]
    assert items("clamp") == [[("N1", 1), ("N2", 0), ("N3-", 0), ("N4", 1), ("N5-x", 0), ("N6", 0),
                               ("N7--1", 0)], [("N8", None), ("N9", None)]]
    assert items("positive") == [[("N1", 1), ("N2", 0), ("N4", 1)], [("N8", None), ("N9", None)]]
    with pytest.raises(Exception):
        df.select(impression_items_mode("s", "split", "strict").alias("i")).collect()


def test_rejecting_modes_name_the_malformed_item(spark):
    # Made-up rows: a label that is no number, an item without label, a clean row, a test row and no row.
    rows = spark.createDataFrame([(1, "N1-1 N2-x N3", "train"), (2, "N1-1 N2", "dev"), (3, "N1-0", "dev"), (4, "N5 N6", "test"), (5, None, "dev")],
                                 "impression_id int, impressions string, split string")
    found = {}
    for r in X.items_by_mode(rows).collect():
        found.setdefault((r.mode, r.impression_id), []).append((r.position, r.news_id, r.clicked, r.failed_item))
    assert {m for m, _ in found} == {"standard", "skip", "default", "clamp", "strict", "positive"}
    assert found["skip", 1] == [(None, None, None, "N2-x")] == found["strict", 1]
    assert found["skip", 2] == [(0, "N1", 1, None)]
    assert found["strict", 2] == [(None, None, None, "N2")]
    for mode in ("skip", "strict"):
        assert found[mode, 3] == [(0, "N1", 0, None)]
        assert found[mode, 4] == [(0, "N5", None, None), (1, "N6", None, None)]
        assert (mode, 5) not in found


def test_extra_jobs(spark, odd_dir):
    for job in (X.impression_parse_modes, X.entities_wide, X.entities_compact, X.text_features):
        assert job(spark, odd_dir).count() > 0


def test_dq_enum_finds_malformed_items(spark, odd_dir):
    # Made-up log rows with malformed items.
    log = spark.createDataFrame([("train", "N1-1 N2 X3-0 N4-2"), ("test", "N5 N6-1"), ("dev", None)],
                                "split string, impressions string")
    found = dq_enum(log, EN.mentions(tables.news(spark, odd_dir))).collect()
    assert {(r.column_name, r.checked, r.bad_count) for r in found} >= {
        ("impressions.news_id", 6, 1), ("impressions.clicked", 6, 3)}


def test_entities_wide_covers_titles_and_abstracts(spark, odd_dir):
    wide = X.entities_wide(spark, odd_dir)
    assert {r.source: r["count"] for r in wide.groupBy("source").count().collect()} == dict.fromkeys(
        ("title", "abstract"), wide.select("news_id").distinct().count())
