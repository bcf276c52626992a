"""Layer tables kept up to date by deliveries."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from newslens import storage
from newslens.plans import refresh
from newslens.sources import tables
from newslens.storage import fresh_table_path
from newslens.warehouse import Warehouse
from tests.compare import assert_same
from tests.conftest import duck_for, sf_dir


def content(store):
    rows = {t: refresh.layer_table(store, t) for t in refresh.LAYER_TABLES}
    return {t: sorted(map(repr, df.select(*sorted(df.columns)).collect())) for t, df in rows.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deliveries_end_like_a_single_load(spark, folder):
    data_dir, root = sf_dir(folder), fresh_table_path(spark, "layers")
    assert_same(refresh.warehouse_refresh(spark, data_dir, root), duck_for(data_dir), refresh.WAREHOUSE_REFRESH_SQL)
    single = refresh.refresh_layers(spark, fresh_table_path(spark, "layers"), tables.news(spark, data_dir), tables.behaviors(spark, data_dir))
    stored = Warehouse(spark, root)
    assert content(stored) == content(single)
    assert stored.version == 3  # the repeated delivery committed nothing
    assert stored.read("behaviors_quarantine").count() == single.read("behaviors_quarantine").count() > 0


def news_lines(spark, *rows):
    made_up = [(i, c, "sub", f"Title {i}", None, "u", "[]", None, s) for i, c, s in rows]
    return spark.createDataFrame(made_up, tables.NEWS_SCHEMA)


def log_lines(spark, *rows):
    made_up = [(i, u, "4/3/2023 8:00:00 AM", "N1", items, s) for i, u, items, s in rows]
    return spark.createDataFrame(made_up, tables.BEHAVIORS_SCHEMA)


def test_whole_rows_are_not_sorted_to_find_new_and_named_ones(spark):
    line = lambda i, user: (i, user, "N1-1", "train")
    rows = log_lines(spark, *[line(*x) for x in ((1, "U1"), (1, "U1"), (2, "U2"), (None, "U3"), (None, "U3"), (3, None), (4, "U2"))])
    stored, before = log_lines(spark, line(2, "U2"), line(None, None)), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As if all tables were large.
    try:
        new, named = refresh.without_stored(rows, stored, ["impression_id"]), refresh.named_in(rows, stored, "user_id")
        assert all("SortMergeJoin" not in x._jdf.queryExecution().executedPlan().toString() for x in (new, named))
        assert sorted((r.impression_id or 0, r.user_id) for r in new.collect() if r.user_id) == [(0, "U3"), (1, "U1"), (4, "U2")]
        assert new.where("impression_id = 3 and user_id is null").count() == 1 and new.count() == 4
        assert sorted(r.impression_id for r in named.collect()) == [2, 4]
        assert refresh.without_stored(rows, rows.where("impression_id is not null"), ["impression_id"]).count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def categories(store):
    rows = refresh.layer_table(store, "silver_interactions")
    return {(r.impression_id, r.news_id): r.category for r in rows.collect()}


def test_late_and_changed_articles_reach_older_interactions(spark):
    root, no_news, no_log = fresh_table_path(spark, "layers"), news_lines(spark).limit(0), log_lines(spark).limit(0)
    log = log_lines(spark, (1, "U1", "N1-1 N2-0 bad", "train"), (2, "U2", "N2-1", "train"))
    assert categories(refresh.refresh_layers(spark, root, no_news, log)) == {(1, "N1"): None, (1, "N2"): None, (2, "N2"): None}
    store = refresh.refresh_layers(spark, root, news_lines(spark, ("N2", "sports", "train")), no_log)
    assert categories(store) == {(1, "N1"): None, (1, "N2"): "sports", (2, "N2"): "sports"}
    store = refresh.refresh_layers(spark, root, news_lines(spark, ("N2", "music", "dev"), ("N1", "news", "dev")), log)
    assert categories(store) == {(1, "N1"): "news", (1, "N2"): "music", (2, "N2"): "music"}
    assert store.read(refresh.WAITING) is None


def test_a_failed_delivery_leaves_no_trace(spark, monkeypatch):
    root = fresh_table_path(spark, "layers")
    first = refresh.refresh_layers(spark, root, news_lines(spark, ("N1", "news", "train")), log_lines(spark, (1, "U1", "N1-1", "train")))
    before = content(first)
    delivery = news_lines(spark, ("N1", "music", "dev"), ("N2", "news", "dev")), log_lines(spark, (2, "U1", "N2-1", "dev"))
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "refresh_interactions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_layers(spark, root, *delivery)
    assert content(Warehouse(spark, root)) == before
    assert categories(refresh.refresh_layers(spark, root, *delivery)) == {(1, "N1"): "music", (2, "N2"): "news"}
    users = Warehouse(spark, root).read("gold_users").where(F.col("user_id") == "U1")
    assert users.count() == 1


def test_partitions_are_written_without_sorting(spark, tmp_path, monkeypatch):
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(storage.OPEN_FILES_CONF)), write(self, path)))
    before = spark.conf.get(storage.OPEN_FILES_CONF)
    storage.write_parquet(spark.range(40).selectExpr("id", "id % 20 part"), str(tmp_path / "t"), ["part"])
    assert int(seen[0]) > 0 and spark.conf.get(storage.OPEN_FILES_CONF) == before
    assert sorted((r.id, r.part) for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [(i, i % 20) for i in range(40)]
