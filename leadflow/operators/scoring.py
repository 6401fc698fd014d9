"""Scores that place each value among equally large classes of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.session import materialize


def class_limits(df: DataFrame, column: str, classes: int) -> DataFrame:
    """One row with ``limits``: the values that end the lower ``classes - 1`` equal shares of the rows.

    The limits are exact. Distinct values are counted and range-sorted; each
    sorted partition adds up its own counts, and the partitions' totals (one
    row each) give the rest, so no task sees all values. NULLs take no part.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    # Written, so that the partition numbers are those of one sort.
    ranged = materialize(counts.orderBy("value").withColumn("part", F.spark_partition_id()), "ranged-values")
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum("n").alias("part_n"))
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("part_n").over(earlier_parts), F.lit(0)).alias("offset"),
        F.sum("part_n").over(Window.partitionBy()).alias("total"),
    )
    earlier_values = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("offset") + F.coalesce(F.sum("n").over(earlier_values), F.lit(0))
    placed = ranged.join(F.broadcast(offsets), "part").withColumn("below", below)
    ends = F.filter(
        F.sequence(F.lit(1), F.lit(classes - 1)),
        lambda k: (classes * F.col("below") < k * F.col("total")) & (classes * (F.col("below") + F.col("n")) >= k * F.col("total")),
    )
    return placed.select(F.explode(ends), "value").agg(F.collect_list("value").alias("limits"))


def class_score(df: DataFrame, column: str, classes: int = 5) -> Column:
    """1 for the lowest share of ``df``'s rows by ``column`` up to ``classes`` for the highest.

    A value scores 1 plus the whole part of ``classes * k / n``, where ``k``
    of the ``n`` rows are strictly lower, so equal values score alike. NULL
    scores NULL.
    """
    limits = class_limits(df, column, classes).scalar()
    score = F.lit(1)
    for k in range(classes - 1):
        score += F.when(F.get(limits, F.lit(k)) < F.col(column), 1).otherwise(0)
    return F.when(F.col(column).isNotNull(), score).cast("bigint")
