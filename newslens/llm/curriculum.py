"""Mixes document sources to target weights along a time-varying curriculum.

Each source has a weight schedule, linear from the start to the end of training.  The mean
of a schedule sets the source's share of all words; its course says when they are due.
A source's documents form a stream in the order of a hash of their id, repeated when the
target exceeds the source.  A copy that begins after ``c`` words of that stream is due at
the time when the integral of the schedule reaches ``c``; sorted by these times, the copies
of all sources are the training sequence.

No task holds a whole source: running sums are taken within slices of the hash range and
shifted by the sums of the slices before them.

Defined results: a null text has no words; documents without words are taken once at most;
a null source is a source of its own, ranked last; repeated rows count each by itself; an
empty table gives an empty mix; the input's columns, whatever their names, are returned
unchanged next to the ``mix`` column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.storage import materialize


@dataclass(frozen=True)
class Schedule:
    """A source's weight at the start and at the end of training."""

    start: float
    end: float

    @property
    def mean(self) -> float:
        return (self.start + self.end) / 2


#: Mean weights 5, 2 and 1: broad sources early, small ones late.
SCHEDULES = (Schedule(6, 4), Schedule(2, 2), Schedule(0.5, 1.5))
SLICES = 1024


def source_targets(sizes: DataFrame, schedules: tuple[Schedule, ...], max_repeats: int) -> DataFrame:
    """Target words per source from (source_known, source_name, slice, words) sums.

    Sources take the schedules in turn, in code-point order.  With ``level`` words per unit
    of weight, a target is the smaller of ``level * weight`` and ``max_repeats`` times the
    source, and the targets share the sum of all sizes.  Sources reach their cap in the
    order of cap over weight, so running sums in that order find the level.
    """
    key = ["source_known", "source_name"]
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("source_known").desc(), "source_name")
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), *key)
    turn = F.pmod(F.row_number().over(ranked) - 1, F.lit(len(schedules)))
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (turn + 1).cast("int"))
    return (
        sizes.groupBy(*key).agg(F.sum("words").alias("source_size"))
        .withColumns({"weight": pick([s.mean for s in schedules]), "start": pick([float(s.start) for s in schedules]),
                      "end": pick([float(s.end) for s in schedules]), "cap": F.col("source_size") * max_repeats,
                      "total": F.sum("source_size").over(everything)})
        .withColumns({"capped": F.sum("cap").over(by_cap) - F.col("cap"),
                      "open_weight": F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight")})
        .withColumn("own_level", (F.col("total") - F.col("capped")) / F.col("open_weight"))
        .withColumn("open", F.col("own_level") * F.col("weight") <= F.col("cap"))
        .withColumn("level", F.max(F.when(F.col("open"), F.col("own_level"))).over(everything))
        .withColumn("target", F.when(F.col("open"), F.col("level") * F.col("weight"))
                    .otherwise(F.col("cap")).cast("double"))
        .select(*key, "source_size", "target", "start", "end")
    )


def due_time(demand: Column, start: Column, end: Column) -> Column:
    """When (0 to 1) a linear schedule has asked for the share ``demand`` (0 to 1) of its words."""
    slope = end - start
    area = demand * (start + end) / 2
    return F.when(slope == 0, demand).otherwise((F.sqrt(start * start + 2 * slope * area) - start) / slope)


def mix_sources(docs: DataFrame, words: Column, source: str = "source", key: str = "doc_id",
                schedules: tuple[Schedule, ...] = SCHEDULES, max_repeats: int = 3) -> DataFrame:
    """How often and when the mix takes each row of ``docs``.

    ``words`` gives a row's size.  Returns the columns ``doc`` (the row as a
    struct) and ``mix``: size, source_size, target, taken (size times copies) and the due
    times of the copies.
    """
    order = F.xxhash64(F.col(key))
    rows = docs.select(
        F.struct("*").alias("doc"), F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        F.col(source).isNotNull().alias("source_known"), F.coalesce(F.col(source), F.lit("")).alias("source_name"),
        order.alias("order"), F.pmod(F.shiftrightunsigned(order, 40), F.lit(SLICES)).alias("slice"))
    at = ["source_known", "source_name", "slice"]
    sizes = materialize(rows.groupBy(*at).agg(F.sum("size").alias("words")), "source-slices")
    earlier = Window.partitionBy("source_known", "source_name").orderBy("slice")
    slices = (sizes.withColumn("before", F.sum("words").over(earlier) - F.col("words")).drop("words")
              .join(source_targets(sizes, schedules, max_repeats), at[:2]))
    within = Window.partitionBy(*at).orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    begin = lambda k: F.col("source_size") * k + F.col("at")
    most = lambda k: F.when(F.col("size") > 0, F.lit(True)).otherwise(F.lit(k == 0))
    copies = F.filter(F.array(*[
        F.when(most(k) & (begin(k) + F.col("size") / 2 <= F.col("target")),
               due_time(F.when(F.col("target") > 0, F.least(F.lit(1.0), begin(k) / F.col("target")))
                        .otherwise(F.lit(0.0)), F.col("start"), F.col("end")))
        for k in range(max_repeats)]), lambda t: t.isNotNull())
    return (
        rows.withColumn("in_slice", F.sum("size").over(within) - F.col("size"))
        .join(slices, at)
        .withColumn("at", F.col("before") + F.col("in_slice"))
        .withColumn("times", copies)
        .select("doc", F.struct("size", "source_size", "target", (F.col("size") * F.size("times")).alias("taken"),
                                "times", "order").alias("mix"))
    )


def training_sequence(mixed: DataFrame) -> DataFrame:
    """The rows that the mix takes, once per copy, range-sorted by the time they are due."""
    return (mixed.select("doc", F.explode("mix.times").alias("due"), F.col("mix.order").alias("order"))
            .orderBy("due", "order").select("doc.*"))
