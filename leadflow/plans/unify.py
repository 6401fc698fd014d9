"""Unification: one lead per normalised email, CRM values first.

Plan: each source is keyed on its normalised email, blank keys are split off
as rejects, each source is reduced to its first row per email (one shuffle
per source) and the two are paired with a full outer join that reuses that
partitioning. Field survivorship, provenance and the source id are plain
column expressions over the joined row.
"""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.functions.audit import run_timestamp
from leadflow.functions.text import is_blank, normalize_email
from leadflow.operators.matching import (
    first_per_key,
    key_presence,
    label_provenance,
    match_records,
    overlap_counts,
    source_id,
    survive_field,
)
from leadflow.operators.standardize import resolve_email_column
from leadflow.schemas import (
    CRM_CONTACT_SCHEMA,
    CRM_FLAG,
    CRM_RECORD_FIELDS,
    CRM_TO_LEAD,
    ERP_FLAG,
    ERP_TO_LEAD,
    LEAD_FIELDS,
    PROFILE_COLUMNS,
    PROFILE_SCHEMA,
    SOURCE_BOTH,
    SOURCE_CRM,
    SOURCE_ERP,
)

# Order that picks the CRM contact representing an email: by Id, then the
# other record fields in the order the query selects them.
CRM_FIRST_ORDER = list(CRM_RECORD_FIELDS)

# Order that picks the ERP profile row representing an email.
ERP_FIRST_ORDER = ["CustomerID", "PhoneNumber", "AddressLine1"] + [
    c for c in PROFILE_COLUMNS if c not in ("CustomerID", "PhoneNumber", "AddressLine1")
]


def crm_key(normalize: bool = True) -> Column:
    return normalize_email("Email") if normalize else F.col("Email")


def erp_key(normalize: bool = True) -> Column:
    return normalize_email("EmailAddress") if normalize else F.col("EmailAddress")


def keyed(df: DataFrame, key: Column, blank_test: Column) -> tuple[DataFrame, DataFrame]:
    """Add the ``_email`` key and split rows into (kept, rejected)."""
    with_key = df.withColumn("_email", key).withColumn("_blank", blank_test)
    return with_key.filter(~F.col("_blank")).drop("_blank"), with_key.filter(F.col("_blank")).drop("_blank")


def keyed_crm(crm: DataFrame, normalize: bool = True) -> tuple[DataFrame, DataFrame]:
    key = crm_key(normalize)
    return keyed(crm, key, F.coalesce(key, F.lit("")) == F.lit(""))


def keyed_erp(erp: DataFrame, normalize: bool = True) -> tuple[DataFrame, DataFrame]:
    if normalize:
        key = erp_key(True)
        return keyed(erp, key, F.coalesce(key, F.lit("")) == F.lit(""))
    return keyed(erp, F.col("EmailAddress"), is_blank("EmailAddress"))


def first_contact_per_email(crm: DataFrame, normalize: bool = True) -> DataFrame:
    """The CRM contact representing each normalised email (column ``Email``)."""
    kept, _ = keyed_crm(crm, normalize)
    fields = [c for c in CRM_FIRST_ORDER if c in crm.columns]
    first = first_per_key(kept, "_email", fields, keep=fields)
    return first.select(F.col("_email").alias("Email"), *[c for c in fields if c != "Email"])


def first_profile_per_email(erp: DataFrame, normalize: bool = True) -> DataFrame:
    """The ERP profile row representing each normalised email (column ``Email``)."""
    kept, _ = keyed_erp(erp, normalize)
    fields = [c for c in ERP_FIRST_ORDER if c in erp.columns]
    first = first_per_key(kept, "_email", fields, keep=fields)
    return first.select(F.col("_email").alias("Email"), *[c for c in fields if c != "EmailAddress"])


def rejected_rows(crm_rejected: DataFrame, erp_rejected: DataFrame) -> DataFrame:
    """Source rows that cannot become leads: Source, Id, CustomerID, raw_email."""
    c = crm_rejected.select(
        F.lit(SOURCE_CRM).alias("Source"),
        F.col("Id").cast("string").alias("Id"),
        F.lit(None).cast("bigint").alias("CustomerID"),
        F.col("Email").alias("raw_email"),
    )
    e = erp_rejected.select(
        F.lit(SOURCE_ERP).alias("Source"),
        F.lit(None).cast("string").alias("Id"),
        F.col("CustomerID").cast("bigint").alias("CustomerID"),
        F.col("EmailAddress").alias("raw_email"),
    )
    return c.unionByName(e)


class UnifyCounts:
    """Counts of one unification, gathered while its leads are written or collected."""

    def __init__(self) -> None:
        self.crm, self.erp, self.leads = Observation(), Observation(), Observation()

    def values(self) -> dict[str, int]:
        """Rows rejected for a blank email in each source, and emails in both or one of them.

        Waits until the leads have been written or collected.
        """
        rejected = {f"{name}_rejected": source.get["rejected"] for name, source in (("crm", self.crm), ("erp", self.erp))}
        return {**rejected, **self.leads.get}


@dataclass
class Unified:
    """The unified leads with the side outputs of the same plan."""

    leads: DataFrame
    rejected: DataFrame
    presence: DataFrame

    def overlap(self) -> DataFrame:
        """Distinct emails in both sources, in the CRM only and in the ERP only."""
        return overlap_counts(self.presence, "crm", "erp")


def usable_sources(crm: DataFrame, erp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sources with their email column under the name the job expects.

    The email column is found by name ignoring case (``email`` in the CRM,
    ``email`` or ``emailaddress`` in the ERP). A source without one cannot
    be matched; it is replaced by an empty source with a warning, so the
    other source still runs through the normal path.
    """
    spark = crm.sparkSession
    crm_email = resolve_email_column(crm, ("email",))
    erp_email = resolve_email_column(erp, ("email", "emailaddress"))
    if crm_email is None:
        warnings.warn("CRM source has no email column; unifying the ERP source alone", stacklevel=2)
        crm = spark.createDataFrame([], CRM_CONTACT_SCHEMA)
    elif crm_email != "Email":
        crm = crm.withColumnRenamed(crm_email, "Email")
    if erp_email is None:
        warnings.warn("ERP source has no email column; unifying the CRM source alone", stacklevel=2)
        erp = spark.createDataFrame([], PROFILE_SCHEMA)
    elif erp_email != "EmailAddress":
        erp = erp.withColumnRenamed(erp_email, "EmailAddress")
    return crm, erp


def unify_leads(
    crm: DataFrame,
    erp: DataFrame,
    as_of: dt.datetime,
    normalize_secondary: bool = True,
    opted_out_emails: DataFrame | None = None,
    counts: UnifyCounts | None = None,
) -> Unified:
    """Merge CRM contacts and ERP profile rows into one lead per email.

    ``crm`` holds contacts after the opt-out filter, ``erp`` profile rows.
    In both sources: flags true/true, source 'Both', each field the CRM value
    unless NULL or '' (then the ERP's). CRM only: 'Salesforce', true/false,
    CRM values as they are. ERP only: 'ERP', false/true. The source id is
    the CRM Id, else 'ERP-' plus a non-zero CustomerID. With
    ``normalize_secondary=False`` ERP emails are matched as stored (only the
    CRM side is normalised), so an ERP email with capitals stays apart from
    its CRM twin. ``opted_out_emails`` (column ``Email``, normalised)
    removes those emails from the result whichever source has them. A
    source without an email column counts as empty. ``counts`` is filled when
    the leads are written or collected, without another pass.
    """
    crm, erp = usable_sources(crm, erp)
    if counts:
        crm = crm.observe(counts.crm, F.count_if(is_blank("Email")).alias("rejected"))
        erp = erp.observe(counts.erp, F.count_if(is_blank("EmailAddress")).alias("rejected"))
    crm_kept, crm_rejected = keyed_crm(crm, True)
    erp_kept, erp_rejected = keyed_erp(erp, normalize_secondary)

    crm_fields = [c for c in CRM_FIRST_ORDER if c in crm.columns]
    erp_fields = [c for c in ERP_FIRST_ORDER if c in erp.columns]
    crm_first = first_per_key(crm_kept, "_email", crm_fields, keep=[c for c in ["Id", *CRM_TO_LEAD] if c in crm.columns])
    erp_first = first_per_key(erp_kept, "_email", erp_fields, keep=[c for c in ["CustomerID", *ERP_TO_LEAD] if c in erp.columns])

    matched = match_records(crm_first, erp_first, "_email")
    in_crm, in_erp = F.col("primary").isNotNull(), F.col("secondary").isNotNull()
    crm_of = {lead: src for src, lead in CRM_TO_LEAD.items() if src in crm.columns}
    erp_of = {lead: src for src, lead in ERP_TO_LEAD.items() if src in erp.columns}

    fields = {}
    for lead in LEAD_FIELDS:
        c_src, e_src = crm_of.get(lead), erp_of.get(lead)
        c_val = F.col(f"primary.{c_src}") if c_src else F.lit(None).cast("string")
        e_val = F.col(f"secondary.{e_src}") if e_src else F.lit(None).cast("string")
        dtype = crm.schema[c_src].dataType if c_src else T.StringType()
        fields[lead] = survive_field(in_crm, in_erp, c_val, e_val, dtype).alias(lead)

    crm_id = F.col("primary.Id").cast("string") if "Id" in crm.columns else F.lit(None).cast("string")
    erp_id = F.col("secondary.CustomerID") if "CustomerID" in erp.columns else F.lit(None).cast("bigint")
    stamp = run_timestamp(as_of)
    leads = matched.select(
        F.col("_email").alias("Email"),
        *fields.values(),
        in_crm.alias(CRM_FLAG),
        in_erp.alias(ERP_FLAG),
        label_provenance(in_crm, in_erp, (SOURCE_BOTH, SOURCE_CRM, SOURCE_ERP)).alias("Source"),
        source_id(F.when(in_crm, crm_id), F.when(in_erp, erp_id)).alias("SourceId"),
        stamp.alias("CreatedDate"),
        stamp.alias("ModifiedDate"),
    )
    if opted_out_emails is not None:
        leads = leads.join(opted_out_emails.select("Email").distinct(), "Email", "left_anti")
    if counts:
        leads = leads.observe(
            counts.leads,
            F.count_if(F.col(CRM_FLAG) & F.col(ERP_FLAG)).alias("in_both"),
            F.count_if(~F.col(ERP_FLAG)).alias("crm_only"),
            F.count_if(~F.col(CRM_FLAG)).alias("erp_only"),
        )

    presence = key_presence(
        {"crm": crm_kept.select(F.col("_email").alias("Email")), "erp": erp_kept.select(F.col("_email").alias("Email"))},
        "Email",
    )
    return Unified(leads=leads, rejected=rejected_rows(crm_rejected, erp_rejected), presence=presence)


def opted_out_emails(contacts: DataFrame) -> DataFrame:
    """Normalised emails of every contact record with DoNotCall true."""
    key = normalize_email("Email")
    return (
        contacts.filter(F.col("DoNotCall").eqNullSafe(F.lit(True)))
        .select(key.alias("Email"))
        .filter(F.coalesce(F.col("Email"), F.lit("")) != F.lit(""))
    )


def tagged_sources(contacts: DataFrame, profile: DataFrame) -> DataFrame:
    """All CRM records and ERP profile rows under the lead column names, tagged
    by source, before any filtering: no trimming, case change or dedup."""
    crm = contacts.select(
        F.col("Email"),
        F.col("Id"),
        F.lit(None).cast("bigint").alias("CustomerID"),
        *[F.col(src).alias(lead) for src, lead in CRM_TO_LEAD.items()],
        F.col("DoNotCall"),
        F.lit(True).alias(CRM_FLAG),
        F.lit(None).cast("boolean").alias(ERP_FLAG),
        F.lit(SOURCE_CRM).alias("Source"),
    )
    erp = profile.select(
        F.col("EmailAddress").alias("Email"),
        F.lit(None).cast("string").alias("Id"),
        F.col("CustomerID"),
        *[F.col(src).alias(lead) for src, lead in ERP_TO_LEAD.items()],
        F.lit(None).cast("boolean").alias("DoNotCall"),
        F.lit(None).cast("boolean").alias(CRM_FLAG),
        F.lit(True).alias(ERP_FLAG),
        F.lit(SOURCE_ERP).alias("Source"),
    )
    return crm.unionByName(erp)


__all__ = [
    "Unified",
    "UnifyCounts",
    "crm_key",
    "erp_key",
    "first_contact_per_email",
    "first_profile_per_email",
    "opted_out_emails",
    "tagged_sources",
    "unify_leads",
]
