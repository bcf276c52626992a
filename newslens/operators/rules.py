"""Validation of tables against rules that the caller passes in as data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column types by the names that rules use.
TYPE_NAMES = {
    "numeric": T.NumericType, "integer": T.IntegralType, "string": T.StringType, "boolean": T.BooleanType,
    "datetime": (T.TimestampType, T.TimestampNTZType, T.DateType), "array": T.ArrayType, "object": (T.StructType, T.MapType),
}


class Rule(NamedTuple):
    """What ``column`` of ``table`` must keep to.

    ``required`` and ``type`` (a name of TYPE_NAMES) look at the schema; ``not_null``, ``unique``,
    ``min``, ``max``, ``max_length`` (in code points), ``pattern`` (a regular expression that the whole
    text matches), ``one_of`` (a list) and ``custom`` (the name of a check passed along) at values.
    """

    table: str
    column: str
    rule: str
    argument: object = None


#: A custom check: true for accepted values of a column.
Check = Callable[[Column], Column]


def limit_of(argument: object, column_type: T.DataType) -> Column:
    """``argument`` in the type of the column: texts name dates, numbers compare as numbers."""
    return F.lit(argument).cast(column_type if isinstance(column_type, TYPE_NAMES["datetime"]) else "double")


def bad_values(values: Column, column_type: T.DataType, rule: Rule, checks: Mapping[str, Check]) -> Column:
    """Aggregate that counts the values which break ``rule``; only ``not_null`` counts nulls."""
    if isinstance(column_type, (T.DoubleType, T.FloatType)):
        values = F.when(~F.isnan(values), values)
    comparable = values.try_cast("double") if isinstance(column_type, T.StringType) else values
    refuse = {
        "min": lambda: comparable < limit_of(rule.argument, column_type),
        "max": lambda: comparable > limit_of(rule.argument, column_type),
        "max_length": lambda: F.char_length(values.cast("string")) > int(rule.argument),
        "pattern": lambda: ~values.cast("string").rlike(rf"\A(?:{rule.argument})\z"),
        "one_of": lambda: ~values.isin(list(rule.argument)),
        "custom": lambda: ~F.coalesce(checks[rule.argument](values), F.lit(False)),
    }
    if rule.rule == "not_null":
        return F.count_if(values.isNull())
    if rule.rule == "unique":
        return F.count(values) - F.count_distinct(values)
    return F.count_if(values.isNotNull() & refuse[rule.rule]())


RULES = ("required", "type", "not_null", "unique", "min", "max", "max_length", "pattern", "one_of", "custom")


def validate_tables(tables: Mapping[str, DataFrame], rules: Iterable[Rule], checks: Mapping[str, Check] | None = None) -> DataFrame:
    """One row per rule: rows checked, bad values and whether there are none.

    Each table is read once, with the columns that its rules name.  A missing column gives one bad
    value under any rule; an unknown table, rule, type or check is an error before anything runs.
    """
    rules, checks = [Rule(*r) for r in rules], checks or {}
    for r in rules:
        known = {"type": TYPE_NAMES, "custom": checks}.get(r.rule)
        if r.table not in tables or r.rule not in RULES or (known is not None and r.argument not in known):
            raise ValueError(f"unknown table, rule or argument: {r}")
    out = None
    for name in dict.fromkeys(r.table for r in rules):
        df, counts = tables[name], []
        types = {f.name: f.dataType for f in df.schema}
        own = [r for r in rules if r.table == name]
        for r in own:
            column_type = types.get(r.column)
            if column_type is None:
                counts.append(F.lit(1))
            elif r.rule in ("required", "type"):
                counts.append(F.lit(int(r.rule == "type" and not isinstance(column_type, TYPE_NAMES[r.argument]))))
            else:
                counts.append(bad_values(df[f"`{r.column}`"], column_type, r, checks))
        totals = df.agg(F.count("*").alias("checked"), *(c.cast("long").alias(f"bad_{i}") for i, c in enumerate(counts)))
        rows = F.inline(F.array(*(F.struct(F.lit(name).alias("table_name"), F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                                           F.col("checked"), F.col(f"bad_{i}").alias("bad_count")) for i, r in enumerate(own))))
        out = totals.select(rows) if out is None else out.unionByName(totals.select(rows))
    if out is None:
        raise ValueError("no rules given")
    return out.withColumn("passed", F.col("bad_count") == 0)
