"""Data-quality measures over sources, unified leads and the Leads target.

Scalar checks share one aggregate pass over their input; per-key checks use
a grouped count whose partial aggregate combines repeated keys before the
shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.functions.text import to_flag


def _flag(df: DataFrame, name: str):
    return to_flag(name, df.schema[name].dataType)


def completeness(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Total rows and, per output name, rows whose column is not NULL.

    '' and white space count as filled.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.col(c)).alias(name) for name, c in columns.items()],
    )


def source_distribution(df: DataFrame, column: str = "Source") -> DataFrame:
    """Rows and share of all rows per non-NULL label, largest first.

    NULL labels get no row but stay in the denominator; the share is rounded
    half to even to two decimals.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    # The row total is a scalar subquery: computed once, used as a value.
    total = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    percent = F.bround(F.try_divide(F.col("count").cast("double") * F.lit(100.0), total), 2)
    return (
        counts.filter(F.col(column).isNotNull())
        .select(column, "count", percent.alias("percent"))
        .orderBy(F.desc("count"), F.asc(column))
    )


def flag_breakdown(df: DataFrame, first_flag: str, second_flag: str) -> DataFrame:
    """Rows with both flags set, only the first and only the second.

    A flag is set only when true (or the text 'true'); rows with neither are
    not counted.
    """
    a, b = _flag(df, first_flag), _flag(df, second_flag)
    return df.agg(
        F.count_if(a & b).alias("both"),
        F.count_if(a & ~b).alias("crm_only"),
        F.count_if(~a & b).alias("erp_only"),
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value; NULL is one value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """Surplus rows beyond the first per key, and rows whose key repeats."""
    counts = key_counts(df, key)
    return counts.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("surplus"),
        F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint").alias("involved"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Each key value occurring more than once, with its row count."""
    return key_counts(df, key).filter(F.col("count") > 1)


def sample_duplicate_keys(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` lowest repeated key values, ascending, NULL last."""
    return duplicate_keys(df, key).orderBy(F.asc_nulls_last(key)).limit(n)


def sample_duplicate_rows(
    df: DataFrame, key: str, order_by: list[str], columns: list[str], keys: int = 5, rows: int = 2
) -> DataFrame:
    """The first ``rows`` rows of each of the ``keys`` lowest repeated keys.

    The sampled keys are at most ``keys`` rows, so they are broadcast. The
    rank filter lets Spark keep only the top rows of each key in every task
    before the shuffle, so a hot key is never gathered whole.
    """
    sample = F.broadcast(sample_duplicate_keys(df, key, keys).select(key))
    picked = df.join(sample, key, "left_semi")
    order = [F.asc_nulls_last(c) for c in order_by]
    ranked = picked.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.filter(F.col("rank") <= rows).select(key, F.col("rank").cast("bigint").alias("rank"), *columns)


def missing_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per output name, rows whose column is NULL ('' is not NULL)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(name) for name, c in columns.items()])


def opt_out_violations(df: DataFrame, flag: str = "DoNotCall", name: str = "opted_out") -> DataFrame:
    """Rows whose opt-out flag is true; NULL and false are not counted."""
    return df.agg(F.count_if(F.col(flag).eqNullSafe(F.lit(True))).alias(name))


def inconsistent_flags_condition(df: DataFrame, first_flag: str, second_flag: str, label: str, words=("both", "salesforce", "erp")):
    """True where the lower-cased label (NULL as '') lacks the word its flags
    imply; rows with neither flag pass."""
    a, b = _flag(df, first_flag), _flag(df, second_flag)
    expected = F.when(a & b, F.lit(words[0])).when(a, F.lit(words[1])).when(b, F.lit(words[2]))
    text = F.lower(F.coalesce(F.col(label), F.lit("")))
    return expected.isNotNull() & ~F.contains(text, expected)


def inconsistent_flags(df: DataFrame, first_flag: str, second_flag: str, label: str = "Source") -> DataFrame:
    """Number of rows whose label contradicts their two flags."""
    return df.agg(F.count_if(inconsistent_flags_condition(df, first_flag, second_flag, label)).alias("inconsistent"))


def label_counts(df: DataFrame, column: str, labels: dict[str, str], total_name: str = "total_leads") -> DataFrame:
    """Total rows and, per output name, rows whose label equals the given one
    ignoring case; zeros included."""
    text = F.lower(F.col(column))
    return df.agg(
        F.count(F.lit(1)).alias(total_name),
        *[F.count_if(text == F.lit(label.lower())).alias(name) for name, label in labels.items()],
    )


def constraint_violations(df: DataFrame, key: str, limits: dict[str, int]) -> DataFrame:
    """Rows breaking the target's constraints, one per (row, rule, column).

    ``null_key``: the key is NULL. ``duplicate_key``: the lower-cased key
    occurs on more than one row (one violation per such row). ``too_long``:
    a value longer in characters than its column allows, with its length.
    """
    length_checks = [
        F.when(
            F.length(F.col(c)) > F.lit(n),
            F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column"), F.length(F.col(c)).cast("bigint").alias("length")),
        )
        for c, n in limits.items()
        if c in df.columns
    ]
    null_check = F.when(
        F.col(key).isNull(),
        F.struct(F.lit("null_key").alias("rule"), F.lit(key).alias("column"), F.lit(None).cast("bigint").alias("length")),
    )
    per_row = df.select(
        F.col(key), F.inline(F.filter(F.array(null_check, *length_checks), lambda v: v.isNotNull()))
    )
    lowered = df.select(F.col(key), F.lower(F.col(key)).alias("_k")).filter(F.col("_k").isNotNull())
    repeated = lowered.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_k")
    duplicates = lowered.join(repeated, "_k", "left_semi").select(
        F.col(key),
        F.lit("duplicate_key").alias("rule"),
        F.lit(key).alias("column"),
        F.lit(None).cast("bigint").alias("length"),
    )
    return per_row.unionByName(duplicates)


class ConstraintViolation(Exception):
    """Raised when a batch breaks the target's constraints; nothing is written."""
