"""Run-time stamps and export formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def run_timestamp(as_of: dt.datetime) -> Column:
    """A zone-less timestamp literal for one run, truncated to the second.

    It is built from text: a Python datetime literal would pass through the
    session time zone and could shift the wall-clock value.
    """
    text = as_of.replace(microsecond=0, tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast(T.TimestampNTZType())


def stamp_audit_columns(df: DataFrame, as_of: dt.datetime, columns=("CreatedDate", "ModifiedDate")) -> DataFrame:
    """Set each audit column to the run's single as_of time."""
    stamp = run_timestamp(as_of)
    return df.withColumns({c: stamp for c in columns})


def format_for_export(df: DataFrame) -> DataFrame:
    """Format every timestamp column as text and turn NaN into NULL.

    Only floating-point columns get the NaN test; calling ``isnan`` on text
    raises under ANSI mode.
    """
    changes = {}
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            changes[name] = F.date_format(F.col(name), EXPORT_TIMESTAMP_FORMAT)
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            changes[name] = F.when(~F.isnan(F.col(name)), F.col(name))
    return df.withColumns(changes) if changes else df
