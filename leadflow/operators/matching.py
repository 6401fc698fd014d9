"""Record matching by exact key, with field survivorship and provenance.

Each source is reduced to one row per key with ``row_number() = 1`` over a
window partitioned by the key. Spark plans that filter as a partial group
limit before the shuffle, so every task forwards at most one row per key and
a key that holds a large share of all rows (a placeholder address, a shared
mailbox) never lands whole in one task. Both reduced sides come out
hash-partitioned on the key, and the full outer join that pairs them reuses
that partitioning: matching costs one shuffle per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from leadflow.functions.text import is_missing


def _first_by(df: DataFrame, key: str, order: list[Column], keep: list[str], order_by: list[str]) -> DataFrame:
    # Kept columns outside the ordering break remaining ties, so the pick is
    # deterministic even when the ordering is not a total order. Rows that tie
    # in all kept columns are alike, so what orders them further isn't shuffled.
    ties = [F.asc_nulls_last(c) for c in keep if c not in order_by]
    if keep and not ties:
        order = order[: max(map(order_by.index, keep)) + 1]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order, *ties))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).select(key, *keep)


def first_per_key(df: DataFrame, key: str, order_by: list[str], keep: list[str] | None = None) -> DataFrame:
    """Keep the first whole row per key, ascending by ``order_by``, NULLs last.

    Text compares by code point. ``keep`` lists the columns to return besides
    the key (default: all); they also break ties left by ``order_by``, so
    the pick is deterministic and later duplicates contribute nothing.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != key]
    return _first_by(df, key, [F.asc_nulls_last(c) for c in order_by], keep, order_by)


def last_per_key(df: DataFrame, key: str, order_by: list[str], keep: list[str] | None = None) -> DataFrame:
    """Keep the last whole row per key, by ``order_by`` descending, NULLs last."""
    keep = [c for c in (keep if keep is not None else df.columns) if c != key]
    return _first_by(df, key, [F.desc_nulls_last(c) for c in order_by], keep, order_by)


def priority_rank(column: str, priority: list[str]) -> Column:
    """1 for the first label of ``priority``, 2 for the second, and so on;
    any other value, NULL included, ranks last."""
    expr = None
    for rank, label in enumerate(priority, start=1):
        cond = F.col(column) == F.lit(label)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(len(priority) + 1))


def dedup_by_priority(
    df: DataFrame, key: str, column: str, priority: list[str], order_by: list[str]
) -> DataFrame:
    """One row per key: best ``column`` label rank first, then ``order_by``."""
    ranked = df.withColumn("_priority", priority_rank(column, priority))
    return first_per_key(ranked, key, ["_priority", *order_by], keep=df.columns)


def match_records(primary: DataFrame, secondary: DataFrame, key: str) -> DataFrame:
    """Pair two one-row-per-key sources by exact key with a full outer join.

    The result has the key, a ``primary`` struct (NULL when the key is absent
    there) and a ``secondary`` struct: matched, primary-only and
    secondary-only records in one pass.
    """
    p = primary.select(key, F.struct(*[c for c in primary.columns if c != key]).alias("primary"))
    s = secondary.select(key, F.struct(*[c for c in secondary.columns if c != key]).alias("secondary"))
    return p.join(s, key, "full")


def survive_field(in_primary: Column, in_secondary: Column, primary: Column, secondary: Column, dtype: T.DataType) -> Column:
    """On a match, the primary value unless it is NULL or '' (text only),
    then the secondary's; otherwise the value of the side that has the key.

    A primary '' survives when there is no match, and a match replaces ''
    even with NULL.
    """
    return (
        F.when(in_primary & in_secondary, F.when(is_missing(primary, dtype), secondary).otherwise(primary))
        .when(in_primary, primary)
        .otherwise(secondary)
    )


def label_provenance(in_primary: Column, in_secondary: Column, labels: tuple[str, str, str]) -> Column:
    """The source label of a matched record: (both, primary only, secondary only)."""
    both, primary_only, secondary_only = labels
    return (
        F.when(in_primary & in_secondary, F.lit(both))
        .when(in_primary, F.lit(primary_only))
        .otherwise(F.lit(secondary_only))
    )


def source_id(primary_id: Column, secondary_id: Column, prefix: str = "ERP-") -> Column:
    """The primary id if it is neither NULL nor ''; else ``prefix`` plus the
    secondary id if it is neither NULL nor 0; else NULL."""
    secondary_text = F.when(
        secondary_id.isNotNull() & (secondary_id != F.lit(0)),
        F.concat(F.lit(prefix), secondary_id.cast("string")),
    )
    return F.coalesce(F.nullif(primary_id, F.lit("")), secondary_text)


def key_presence(sides: dict[str, DataFrame], key: str) -> DataFrame:
    """One row per distinct key with a boolean column per side saying whether
    that side has it. One shuffle; repeats are combined before it."""
    names = list(sides)
    parts = [
        df.select(F.col(key), *[F.lit(n == name).alias(n) for n in names]) for name, df in sides.items()
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(key).agg(*[F.bool_or(n).alias(n) for n in names])


def overlap_counts(presence: DataFrame, first: str, second: str) -> DataFrame:
    """Numbers of keys in both sides, only in the first and only in the second."""
    return presence.agg(
        F.count_if(F.col(first) & F.col(second)).alias("in_both"),
        F.count_if(F.col(first) & ~F.col(second)).alias(f"{first}_only"),
        F.count_if(~F.col(first) & F.col(second)).alias(f"{second}_only"),
    )


def common_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys present in both frames."""
    presence = key_presence({"_a": a, "_b": b}, key)
    return presence.filter(F.col("_a") & F.col("_b")).select(key)


def exclusive_keys(a: DataFrame, b: DataFrame, key: str, labels: tuple[str, str]) -> DataFrame:
    """Distinct keys present in exactly one frame, with that frame's label."""
    presence = key_presence({"_a": a, "_b": b}, key)
    return presence.filter(F.col("_a") != F.col("_b")).select(
        key, F.when(F.col("_a"), F.lit(labels[0])).otherwise(F.lit(labels[1])).alias("side")
    )
