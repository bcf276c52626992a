"""Upkeep of the layer tables as deliveries of catalog files and impression logs arrive.

A delivery adds what is new to the bronze tables, and only what depends on it changes in the
others: articles and users that it names are rebuilt from the stored bronze rows, and
interactions that waited for an article get its category when the article arrives.  In any
order, and also with repeated deliveries, the tables end up like those of a single load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens import storage
from newslens.operators import behaviors as B
from newslens.operators import news_stats as NS
from newslens.operators import user_features as U
from newslens.operators.joins import hashed_keys
from newslens.plans.bronze import behaviors_quarantine
from newslens.plans.silver import INTERACTION_COLUMNS, interactions
from newslens.sources import tables
from newslens.warehouse import Warehouse

#: Interactions whose article is known, and those that wait for it.
MATCHED, WAITING = "silver_interactions", "silver_interactions_waiting"
LAYER_TABLES = ("bronze_news", "bronze_behaviors", "silver_interactions", "gold_users", "gold_articles")
CATEGORY = ("category", "subcategory")


def without_stored(rows: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    """One row for each key that ``stored`` doesn't have yet.

    Keys alone tell which rows are stored already, so that no task has to sort whole rows for it.
    """
    if stored is not None:
        known = rows.select(*keys).join(stored.select(*keys), keys, "left_semi").distinct()
        rows = rows.join(hashed_keys(storage.materialize(known, "known_keys")), keys, "left_anti")
    return B.distinct_rows(rows, keys=(*keys,))


def replaced(stored: DataFrame | None, changed: DataFrame, key: str) -> DataFrame:
    """``stored`` with the rows of ``changed`` in place of those with the same key."""
    return changed if stored is None else stored.join(changed.select(key), key, "left_anti").select(*changed.columns).unionByName(changed)


def named_in(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    return rows.join(hashed_keys(changes.select(key).distinct()), key, "left_semi")


def refresh_articles(store: Warehouse, new_lines: DataFrame) -> tuple[DataFrame, bool]:
    """Rebuilds the articles that ``new_lines`` names; returns those whose category is new or another
    one, and whether any had another one before."""
    before = store.read("gold_articles")
    rebuilt = storage.materialize(NS.gold_articles(named_in(store.read("bronze_news"), new_lines, "news_id")), "rebuilt_articles")
    store.write("gold_articles", replaced(before, rebuilt, "news_id"), replace=True)
    now = rebuilt.select("news_id", *CATEGORY)
    if before is None:
        return now, False
    then = before.select("news_id", F.struct(*CATEGORY).alias("then"))
    moved = now.join(then, "news_id", "left").where("then is null or not (struct(category, subcategory) <=> then)")
    moved = storage.materialize(moved, "moved_articles")
    return moved.drop("then"), not moved.where("then is not null").isEmpty()


def refresh_interactions(store: Warehouse, new_rows: DataFrame | None, moved: DataFrame | None, recategorised: bool) -> None:
    """Adds the interactions of ``new_rows`` and gives older ones the categories of ``moved`` articles."""
    if recategorised and (matched := store.read(MATCHED)) is not None:
        # Rare: only then are stored interactions written again.
        new = moved.select("news_id", F.struct(*CATEGORY).alias("new"))
        column = lambda c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in CATEGORY else F.col(c)
        store.write(MATCHED, matched.join(new, "news_id", "left").select(*map(column, INTERACTION_COLUMNS)), replace=True)
    catalog = store.read("gold_articles")
    known = None if catalog is None else hashed_keys(catalog.select("news_id"))
    arrived, waiting = None, store.read(WAITING)
    if new_rows is not None:
        dim = catalog if catalog is not None else store.spark.createDataFrame([], "news_id string, category string, subcategory string")
        arrived = storage.materialize(interactions(new_rows, dim), "arrived_interactions")
    if moved is not None and waiting is not None:
        found = waiting.drop(*CATEGORY).join(moved, "news_id").select(*INTERACTION_COLUMNS)
        if store.write(MATCHED, found) is not None:
            store.write(WAITING, waiting.join(moved.select("news_id"), "news_id", "left_anti").select(*INTERACTION_COLUMNS), replace=True)
    if arrived is not None:
        if known is not None:
            store.write(MATCHED, arrived.join(known, "news_id", "left_semi").select(*INTERACTION_COLUMNS))
            arrived = arrived.join(known, "news_id", "left_anti").select(*INTERACTION_COLUMNS)
        store.write(WAITING, arrived)


def refresh_layers(spark: SparkSession, root: str, news: DataFrame, behaviors: DataFrame) -> Warehouse:
    """Adds a delivery (lines of catalog files and of impression logs) to the tables under ``root``.

    Lines that are stored already change nothing, so a delivery can be repeated, also after a
    run that failed.
    """
    store = Warehouse(spark, root)
    new_lines = store.write("bronze_news", without_stored(news, store.read("bronze_news"), ["news_id", "split"]))
    fresh = without_stored(behaviors, store.read("bronze_behaviors"), ["impression_id"])
    new_rows = store.write("bronze_behaviors", B.parse_behaviors(fresh, dedupe=False).select(*B.BRONZE_COLUMNS))
    moved, recategorised = (None, False) if new_lines is None else refresh_articles(store, new_lines)
    if new_rows is not None:
        bad = new_rows.where("time is null or dropped_items > 0")
        store.write("behaviors_quarantine", behaviors_quarantine(B.parse_behaviors(named_in(behaviors, bad, "impression_id"))))
        rows = named_in(store.read("bronze_behaviors"), new_rows, "user_id").withColumn("history_str", F.array_join("history", " "))
        store.write("gold_users", replaced(store.read("gold_users"), U.gold_users(rows), "user_id"), replace=True)
    refresh_interactions(store, new_rows, moved, recategorised)
    if new_lines is not None or new_rows is not None:
        store.commit()
    return store


def layer_table(store: Warehouse, table: str) -> DataFrame | None:
    """A layer table; interactions include those without a known article."""
    rows, waiting = store.read(table), store.read(WAITING) if table == MATCHED else None
    return rows.unionByName(waiting) if rows is not None and waiting is not None else rows if waiting is None else waiting


def warehouse_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Brings the layer tables up to date with the train, dev and test deliveries and the test one
    again; reports what each table holds after every delivery."""
    root = root or storage.fresh_table_path(spark, "layers")
    report = []
    for delivery, split in enumerate(("train", "dev", "test", "test"), 1):
        of_split = F.col("split") == split
        store = refresh_layers(spark, root, tables.news(spark, data_dir).where(of_split), tables.behaviors(spark, data_dir).where(of_split))
        for table in LAYER_TABLES:
            rows, waiting = layer_table(store, table), store.read(WAITING)
            unmatched = None if table != MATCHED else 0 if waiting is None else waiting.count()
            report.append((delivery, table, 0 if rows is None else rows.count(), unmatched))
    return spark.createDataFrame(report, "delivery int, table_name string, n_rows long, n_unmatched long")


WAREHOUSE_REFRESH_SQL = r"""
with d as (select * from (values (1, ['train']), (2, ['train', 'dev']), (3, ['train', 'dev', 'test']),
                                 (4, ['train', 'dev', 'test'])) v(delivery, splits)),
n as (select delivery, news_id, split from d, news where list_contains(splits, split)),
b as (select distinct delivery, impression_id, user_id, split, impressions from d, behaviors where list_contains(splits, split)),
t as (select delivery, split, unnest(string_split_regex(impressions, '\s+')) item from b),
i as (select delivery, regexp_extract(item, '^N[0-9]+') news_id from t
      where regexp_full_match(item, case when split = 'test' then 'N[0-9]+' else 'N[0-9]+-[01]' end))
select delivery, 'bronze_news' table_name, count(distinct (news_id, split)) n_rows, null::bigint n_unmatched from n group by 1
union all select delivery, 'bronze_behaviors', count(distinct impression_id), null from b group by 1
union all select delivery, 'silver_interactions', count(*), count(*) filter (where (delivery, news_id) not in (select (delivery, news_id) from n))
          from i group by 1
union all select delivery, 'gold_users', count(distinct user_id), null from b group by 1
union all select delivery, 'gold_articles', count(distinct news_id), null from n group by 1
"""
