"""Which dimensions are broadcast: bounds on rows and on bytes."""

import pytest
from pyspark.sql import functions as F

from newslens.operators.joins import bounded_broadcast, hashed_keys, is_small


@pytest.mark.parametrize("column,size", [
    ("cast(id as int)", 8), ("repeat('x', 92)", 100), ("encode('ä', 'UTF-8')", 10), ("cast(null as string)", 8),
    ("array_repeat(0.5D, 100)", 808), ("array('a', null, 'bcd')", 36), ("cast(null as array<int>)", 8),
    ("named_struct('a', 1, 'b', 'xyz')", 27), ("map('k', array(1, 2))", 49), ("array(named_struct('a', 1))", 24)])
def test_bytes_of_ten_rows(spark, column, size):
    rows = spark.range(10).selectExpr(f"{column} as `a.b`")
    assert is_small(rows, 10, 10 * (size + 8)) and not is_small(rows, 10, 10 * (size + 8) - 1)


def test_rows_are_bounded_and_results_equal(spark):
    dim = spark.range(20).select("id", F.repeat(F.lit("x"), 5).alias("name"))
    assert is_small(dim, 20) and not is_small(dim, 19) and is_small(dim.limit(0), 0)
    joined = [spark.range(30).join(bounded_broadcast(dim, n), "id", "left") for n in (20, 19)]
    assert sorted(joined[0].collect(), key=str) == sorted(joined[1].collect(), key=str)


@pytest.mark.parametrize("most,join", [(20, "BroadcastHashJoin"), (19, "ShuffledHashJoin")])
def test_keys_are_hashed_however_many(spark, most, join):
    keys = hashed_keys(spark.range(20).select(F.when(F.col("id") > 0, F.col("id")).alias("id")), most)
    rows = spark.range(30).select(F.when(F.col("id") > 1, F.col("id")).alias("id"))
    for how, n in (("left_semi", 18), ("left_anti", 12)):
        found = rows.join(keys, "id", how)
        assert found.count() == n and join in found._jdf.queryExecution().executedPlan().toString()
