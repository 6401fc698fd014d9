"""How a table's text columns differ from an earlier state: how many are filled, how long, and of what form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.text import UNICODE_WHITESPACE
from leadflow.session import materialize

# ASCII punctuation as the inside of a regular expression's character class.
_PUNCTUATION = r"!-/:-@\[-`{-~"

# From where on a column counts as drifted: share filled, median length, share of values with another pattern.
FILLED_LIMIT, LENGTH_LIMIT, PATTERN_LIMIT = 0.1, 2, 0.2


def text_pattern(column: str | Column) -> Column:
    """The form of a text: 9 for a run of digits, a space for one of white space, ``a`` for one of other characters.

    ASCII punctuation stays as it is.
    """
    letters = F.regexp_replace(column, f"[^0-9{UNICODE_WHITESPACE}{_PUNCTUATION}]+", "a")
    return F.regexp_replace(F.regexp_replace(letters, "[0-9]+", "9"), f"[{UNICODE_WHITESPACE}]+", " ")


def _forms(df: DataFrame, columns: list[str], side: str) -> DataFrame:
    """How often each length and pattern occurs in each column; both are NULL for values that aren't filled."""
    values = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c), F.lit("")).alias("value")) for c in columns))))
    forms = values.groupBy("column_name", F.length("value").cast("bigint").alias("length"), text_pattern("value").alias("pattern"))
    return forms.agg(F.count("*").alias("n")).withColumn("side", F.lit(side))


def _median_lengths(forms: DataFrame) -> DataFrame:
    """Per column, the lower median length of the filled values on either side."""
    lengths = forms.where("length is not null").groupBy("column_name", "side", "length").agg(F.sum("n").alias("n"))
    column = Window.partitionBy("column_name", "side")
    half = lengths.withColumns({"up_to": F.sum("n").over(column.orderBy("length")), "total": F.sum("n").over(column)}).where("2 * up_to >= total")
    return half.groupBy("column_name").agg(*(F.min(F.when(F.col("side") == s, F.col("length"))).alias(f"length_{s}") for s in ("before", "now")))


def column_drift(before: DataFrame, now: DataFrame, columns: list[str]) -> DataFrame:
    """One row per text column with its share of filled values, median length and mix of patterns on both sides.

    ``pattern_shift`` is the share of filled values that would have to take
    another pattern to turn one mix into the other. Values are counted by
    length and pattern before anything else, so later steps grow with the
    number of forms, not of rows.
    """
    forms = materialize(_forms(before, columns, "before").unionByName(_forms(now, columns, "now")), "text-forms")

    def count(side: str, filled: Column | None = None) -> Column:
        wanted = F.col("side") == side
        return F.coalesce(F.sum(F.when(wanted if filled is None else wanted & filled, F.col("n"))), F.lit(0))

    filled = F.col("pattern").isNotNull()
    totals = forms.groupBy("column_name").agg(
        count("before").alias("rows_before"), count("now").alias("rows_now"),
        count("before", filled).alias("n_before"), count("now", filled).alias("n_now"),
    )
    patterns = forms.where(filled).groupBy("column_name", "pattern").agg(count("before").alias("before"), count("now").alias("now"))
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    # Shares of both sides on their common denominator n_before * n_now.
    apart = F.abs(whole("before") * whole("n_now") - whole("now") * whole("n_before"))
    shifts = patterns.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.sum(apart).alias("apart"))
    names = before.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    found = names.join(totals, "column_name", "left").join(_median_lengths(forms), "column_name", "left").join(shifts, "column_name", "left")

    share = lambda side: F.coalesce(F.try_divide(F.col(f"n_{side}"), F.col(f"rows_{side}")), F.lit(0.0))
    shift = F.when((F.col("n_before") > 0) & (F.col("n_now") > 0), F.col("apart").cast("double") / (2.0 * F.col("n_before") * F.col("n_now")))
    # Rounded, as 0.4 - 0.3 is a little over 0.1 in binary fractions.
    moved = F.round(F.abs(share("before") - share("now")), 12) > FILLED_LIMIT
    longer = F.abs(F.col("length_before") - F.col("length_now")) > LENGTH_LIMIT
    no = F.lit(False)
    drifted = moved | F.coalesce(longer, no) | F.coalesce(shift > PATTERN_LIMIT, no)
    return found.select(
        "column_name", share("before").alias("filled_before"), share("now").alias("filled_now"), "length_before", "length_now",
        shift.alias("pattern_shift"), drifted.alias("drifted"),
    )
