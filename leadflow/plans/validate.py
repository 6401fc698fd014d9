"""The quality report on unified leads. It only reports; it never blocks."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import to_flag
from leadflow.operators.quality import inconsistent_flags_condition, key_counts, source_distribution
from leadflow.operators.standardize import resolve_email_column
from leadflow.schemas import CRM_FLAG, ERP_FLAG

REPORT_SCHEMA = "check string, subject string, count bigint, percent double"


def _row(check: str, subject, count) -> F.Column:
    return F.struct(
        F.lit(check).alias("check"),
        (subject if isinstance(subject, F.Column) else F.lit(subject)).cast("string").alias("subject"),
        count.cast("bigint").alias("count"),
        F.lit(None).cast("double").alias("percent"),
    )


def _first_containing(df: DataFrame, *parts: str) -> str | None:
    for part in parts:
        for column in df.columns:
            if part in column.lower():
                return column
    return None


class QualityCheckFailed(Exception):
    """Raised only when the caller asked a finding to block the job."""


def enforce(report: DataFrame, fail_on: tuple[str, ...]) -> None:
    """Raise ``QualityCheckFailed`` when any listed check has a non-zero count.

    The report never blocks on its own; ``fail_on`` is the caller's opt-in,
    e.g. ``("inconsistent", "duplicate_email")``.
    """
    if not fail_on:
        return
    found = report.filter(F.col("check").isin(list(fail_on)) & (F.col("count") > 0)).take(5)
    if found:
        raise QualityCheckFailed(f"quality checks failed: {[r.asDict() for r in found]}")


def validate_leads(leads: DataFrame, key: str | None = None) -> DataFrame:
    """One row per (check, subject): source shares, flag breakdown, duplicate
    measures, repeated emails, missing critical fields, inconsistent labels
    and the verdict.

    The scalar checks share one aggregate pass; the per-email counts are one
    grouped aggregate used twice. The verdict is 'passed' whenever an email
    column exists: the report informs, the load runs regardless.
    """
    key = key or resolve_email_column(leads, ("email",), "mail")
    if key is None:
        return leads.sparkSession.createDataFrame([("verdict", "failed", 0, None)], REPORT_SCHEMA)
    crm_flag = CRM_FLAG if CRM_FLAG in leads.columns else _first_containing(leads, "salesforce")
    erp_flag = ERP_FLAG if ERP_FLAG in leads.columns else _first_containing(leads, "saleslt", "erp")
    if crm_flag is None or erp_flag is None:
        warnings.warn("a source flag column is missing; it is read as NULL on every lead", stacklevel=2)
        leads = leads.withColumns(
            {name: F.lit(None).cast("boolean") for name, found in ((CRM_FLAG, crm_flag), (ERP_FLAG, erp_flag)) if found is None}
        )
        crm_flag, erp_flag = crm_flag or CRM_FLAG, erp_flag or ERP_FLAG
    if "Source" not in leads.columns:
        leads = leads.withColumn("Source", F.lit(None).cast("string"))
    a = to_flag(crm_flag, leads.schema[crm_flag].dataType)
    b = to_flag(erp_flag, leads.schema[erp_flag].dataType)
    scalars = leads.agg(
        F.count_if(a & b).alias("both"),
        F.count_if(a & ~b).alias("crm_only"),
        F.count_if(~a & b).alias("erp_only"),
        F.count_if(F.col(key).isNull()).alias("m_email"),
        F.count_if(F.col(crm_flag).isNull()).alias("m_crm"),
        F.count_if(F.col(erp_flag).isNull()).alias("m_erp"),
        F.count_if(inconsistent_flags_condition(leads, crm_flag, erp_flag, "Source")).alias("inconsistent"),
    ).select(
        F.inline(
            F.array(
                _row("flag_breakdown", "both", F.col("both")),
                _row("flag_breakdown", "crm_only", F.col("crm_only")),
                _row("flag_breakdown", "erp_only", F.col("erp_only")),
                _row("missing", "Email", F.col("m_email")),
                _row("missing", CRM_FLAG, F.col("m_crm")),
                _row("missing", ERP_FLAG, F.col("m_erp")),
                _row("inconsistent", "Source", F.col("inconsistent")),
                _row("verdict", "passed", F.lit(1)),
            )
        )
    )
    distribution = source_distribution(leads, "Source").select(
        F.lit("source_distribution").alias("check"),
        F.col("Source").alias("subject"),
        F.col("count").cast("bigint").alias("count"),
        F.col("percent"),
    )
    counts = key_counts(leads, key)
    duplicates = counts.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("surplus"),
        F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("involved"),
    ).select(
        F.inline(
            F.array(_row("duplicates", "surplus", F.col("surplus")), _row("duplicates", "involved", F.col("involved")))
        )
    )
    repeated = counts.filter(F.col("count") > 1).select(
        F.lit("duplicate_email").alias("check"),
        F.col(key).cast("string").alias("subject"),
        F.col("count").cast("bigint").alias("count"),
        F.lit(None).cast("double").alias("percent"),
    )
    return distribution.unionByName(scalars).unionByName(duplicates).unionByName(repeated)
