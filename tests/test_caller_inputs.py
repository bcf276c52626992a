"""Reports that take rules, lexicons or word lists from the caller, and other catalog reports."""

import datetime

import pytest
from pyspark.sql import functions as F

from newslens.operators import rules, stats, traces
from newslens.operators import text_features as TF
from newslens.plans import behavior_reports, lexicon_reports, news_reports, quality_reports, telemetry_reports, text_reports
from newslens.sources import tables
from tests.compare import assert_same
from tests.conftest import duck_for, sf_dir

CASES = [
    (quality_reports.rule_validation, quality_reports.RULE_VALIDATION_SQL),
    (lexicon_reports.ctr_by_sentiment, lexicon_reports.CTR_BY_SENTIMENT_SQL),
    (lexicon_reports.entity_sentiment_by_type, lexicon_reports.ENTITY_SENTIMENT_BY_TYPE_SQL),
    (news_reports.entity_enrichment, news_reports.ENTITY_ENRICHMENT_SQL),
    (behavior_reports.history_histogram, behavior_reports.HISTORY_HISTOGRAM_SQL),
    (telemetry_reports.service_health, telemetry_reports.SERVICE_HEALTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), duck_for(sf_dir(folder)), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_readability_indices(spark, folder):
    found = text_reports.readability_indices(spark, sf_dir(folder))
    assert_same(found.drop("dale_chall"), duck_for(sf_dir(folder)), text_reports.READABILITY_INDICES_SQL)


def test_dale_chall_uses_the_callers_list(spark):
    line = ("N1", "c", "s", "The cat sat.", "A dog ran quickly!", None, None, None, "train")
    news = spark.createDataFrame([line, ("N2", "c", "s", "...", None, None, None, None, "train")], tables.NEWS_SCHEMA)
    easy = spark.createDataFrame([("the",), ("Cat",), ("sat",), ("a",), ("dog",), ("ran",)], "word string")
    found = {r.news_id: r.dale_chall for r in TF.readability_indices(news, easy).collect()}
    assert found["N1"] == pytest.approx(0.1579 * 100 / 7 + 0.0496 * 3.5 + 3.6365) and found["N2"] is None


def test_any_rule_list_works(spark):
    rows = [(1, "ab", 1.5, datetime.datetime(2023, 4, 3)), (2, "abc", float("nan"), None), (2, None, -1.0, datetime.datetime(2023, 5, 1)), (None, "12", 7.0, None)]
    table = spark.createDataFrame(rows, "id long, `a.b` string, x double, t timestamp")
    listed = [("id", "unique", None, 1), ("id", "not_null", None, 1), ("x", "not_null", None, 1), ("x", "min", 0, 1), ("x", "max", "2", 1),
              ("a.b", "max_length", 2, 1), ("a.b", "pattern", "[a-z]+", 1), ("a.b", "one_of", ["ab", "12"], 1), ("a.b", "min", 20, 1),
              ("t", "max", "2023-04-30", 1), ("t", "type", "datetime", 0), ("t", "type", "string", 1), ("id", "required", None, 0),
              ("none", "required", None, 1), ("none", "unique", None, 1), ("none", "custom", "even", 1), ("id", "custom", "even", 1)]
    found = rules.validate_tables({"t": table}, [("t", *r[:3]) for r in listed], {"even": lambda c: c % 2 == 0}).collect()
    assert [(r.column_name, r.rule, r.checked, r.bad_count, r.passed) for r in found] == [(c, r, 4, n, n == 0) for c, r, _, n in listed]
    for wrong in (("u", "id", "unique"), ("t", "id", "odd"), ("t", "id", "custom", "odd"), ("t", "id", "type", "text")):
        with pytest.raises(ValueError, match="unknown"):
            rules.validate_tables({"t": table}, [wrong])


def test_a_large_lexicon(spark):
    # Made-up words, many more than fit a literal map; one is listed twice.
    lexicon = spark.range(50_000).select(F.concat(F.lit("w"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("word"), F.lit(1.0).alias("valence"))
    both = lexicon.unionByName(spark.createDataFrame([("Bomb", -4.0), ("bomb", -2.0)], "word string, valence double"))
    news = spark.createDataFrame([(f"N{i}", "c", "s", t, None, None, None, None, "train") for i, t in
                                  enumerate(["A Wbc story", "BOMB wb wc", "wb wb bomb wc", "", "plain"])], tables.NEWS_SCHEMA)
    log = spark.createDataFrame([(1, "U1", None, None, "N0-1 N1-0 N1-1 N9-1", "train")], tables.BEHAVIORS_SCHEMA)
    from newslens.operators.behaviors import parse_behaviors
    from newslens.operators.lexicon import ctr_by_sentiment
    found = {tuple(r) for r in ctr_by_sentiment(parse_behaviors(log), news, both).collect()}
    assert found == {("Positive", 1, 1, 1, 1.0), ("Negative", 1, 2, 1, 0.5), ("Neutral", 2, 0, 0, None), ("Unknown", 1, 0, 0, None)}


def test_traces_with_repeated_starts_and_ends(spark):
    at = lambda s: datetime.datetime(2023, 4, 3, 12, 0, s)
    # Made-up events: the first end comes too early, and two ends share a time.
    rows = [(5, "trace_start", at(2)), (4, "trace_start", at(3)), (1, "trace_end", at(1)), (9, "trace_end", at(6)), (8, "trace_end", at(6)), (8, "trace_end", at(6))]
    events = spark.createDataFrame([(seq, kind, "op", None, "t", "error" if seq == 8 else "success", None, "api", ts, ts) for seq, kind, ts in rows]
                                   + [(20, "trace_start", "op", None, "u", None, None, "api", at(9), at(9))], tables.TELEMETRY_SCHEMA)
    assert [tuple(r)[3:] for r in traces.service_health(events).collect()] == [(2, 1, 1, 1, 1.0, 4000.0, 4000.0)]


def test_grouped_quantiles(spark):
    values = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), ((F.col("id") * 37) % 501 / 7).alias("v"))
    found = {r.g: (r.low, r.high) for r in stats.grouped_quantiles(values, ["g"], "v", {"low": 0.5, "high": 0.95}).collect()}
    groups = {}
    for g, v in values.collect():
        groups.setdefault(g, []).append(v)
    assert found == {g: tuple(sorted(vs)[-int(-p * len(vs) // 1) - 1] for p in (0.5, 0.95)) for g, vs in groups.items()}
