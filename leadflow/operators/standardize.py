"""Projections, filters and renames that bring a source into lead shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import is_blank


def drop_opt_outs(df: DataFrame, flag: str = "DoNotCall") -> DataFrame:
    """Remove rows whose opt-out flag is true; NULL and false are kept.

    A plain ``flag != true`` would also drop the NULL rows. A frame without
    the flag column is returned unchanged.
    """
    if flag not in df.columns:
        return df
    return df.filter(~F.col(flag).eqNullSafe(F.lit(True)))


def tag_source(df: DataFrame, flags: dict[str, bool | None], source: str | None) -> DataFrame:
    """Add constant provenance columns: the given boolean flags and ``Source``."""
    columns = {name: F.lit(value).cast("boolean") for name, value in flags.items()}
    if source is not None:
        columns["Source"] = F.lit(source)
    return df.withColumns(columns)


def resolve_email_column(df: DataFrame, names=("email",), contains: str | None = None) -> str | None:
    """Find the key column by name, ignoring case.

    The first column whose lower-cased name is one of ``names`` wins; failing
    that, the first whose name contains ``contains``. None when absent.
    """
    wanted = [n.lower() for n in names]
    for column in df.columns:
        if column.lower() in wanted:
            return column
    if contains:
        for column in df.columns:
            if contains.lower() in column.lower():
                return column
    return None


def map_fields(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename mapped fields; absent ones are skipped and others pass through."""
    present = {old: new for old, new in mapping.items() if old in df.columns and old != new}
    return df.withColumnsRenamed(present) if present else df


def harmonize_source(
    df: DataFrame,
    mapping: dict[str, str],
    email_names=("email", "emailaddress"),
    email_contains: str | None = "mail",
    key: str = "Email",
) -> DataFrame:
    """Find the email column by name ignoring case, call it ``key``, rename
    the mapped fields and pass every other column through."""
    email = resolve_email_column(df, email_names, email_contains)
    if email is None:
        raise ValueError("no email column found")
    renamed = df.withColumnRenamed(email, key) if email != key else df
    return map_fields(renamed, {k: v for k, v in mapping.items() if k != email})


def split_blank_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected) by whether the key is blank.

    A key is blank when NULL, empty or only white space. The kept value is
    not trimmed.
    """
    blank = is_blank(key)
    return df.filter(~blank), df.filter(blank)


def project_load_columns(df: DataFrame, allowed: list[str]) -> DataFrame:
    """Keep the allow-listed columns, in allow-list order; absent ones are NULL."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in allowed])
