"""Jobs over a folder of input tables, one function per report or load.

Each function takes a session and a folder holding the job's tables as
``<name>.parquet`` files, and returns a DataFrame. Jobs that load the Leads
target write a new target under the session's shared folder and return it.
The run time of these jobs is pinned to ``RUN_AS_OF``, so repeated runs give
identical rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.audit import format_for_export
from leadflow.functions.text import normalize_email
from leadflow.operators import profile as P
from leadflow.operators import quality as Q
from leadflow.operators.dependencies import column_dependencies
from leadflow.operators.drift import column_drift
from leadflow.operators.history import read_history, record_versions, start_history
from leadflow.operators.matching import common_keys, dedup_by_priority as dedup_rows, exclusive_keys, key_presence, last_per_key
from leadflow.operators.standardize import harmonize_source
from leadflow.operators.warehouse import assign_lead_ids as assign_ids
from leadflow.operators.warehouse import changed_fields, match_key, max_lead_id, upsert_preview as preview
from leadflow.plans import extract as X
from leadflow.plans import insights as I
from leadflow.plans import orders as O
from leadflow.plans import unify as U
from leadflow.plans.daily_job import run_leads_job
from leadflow.plans.incremental import refresh_leads, rows_where
from leadflow.plans.load import load_leads as load_into
from leadflow.plans.personal_records import personal_data_index as list_personal_data
from leadflow.plans.validate import validate_leads as validate_report
from leadflow.schemas import (
    CRM_CONTACT_SCHEMA,
    CRM_RECORD_FIELDS,
    CRM_FLAG,
    CRM_TO_LEAD,
    ERP_FLAG,
    ERP_TO_LEAD,
    LEAD_FIELDS,
    LENGTH_LIMITS,
    PROFILE_SCHEMA,
    SOURCE_CRM,
    SOURCE_ERP,
    TAGGED_COLUMNS,
)
from leadflow.session import materialize, new_work_path
from leadflow.sources.bucketed_leads import BucketedLeadsTable
from leadflow.sources.crm import contact_records, page_records, read_crm_pages
from leadflow.sources.leads_table import LeadsTable
from leadflow.sources.tables import ErpTables, read_table, source_or_empty

# The pinned run time of these jobs.
RUN_AS_OF = dt.datetime(2026, 1, 2, 0, 0, 0)

# What the last run before that had seen: ERP rows modified and CRM pages fetched before these times.
SEEN_ERP_BEFORE = dt.datetime(2024, 11, 1)
SEEN_CRM_BEFORE = dt.datetime(2026, 1, 1, 3)

# The day on which customers were last seen waiting for their next order.
WATCHED_UNTIL = dt.date(2026, 1, 1)

# Precision of the HLL sketches behind the approximate counts: 2^21 registers,
# a relative standard error near 0.07%.
SKETCH_LG_K = 21

# The fewest buckets of a bucketed Leads target.
TARGET_BUCKETS = 16

# How many sketches per source the last task of an approximate count merges.
SKETCH_GROUPS = 32


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_crm_pages(spark, f"{folder.rstrip('/')}/crm_contact_pages.parquet")


def _contacts(spark, folder) -> DataFrame:
    return X.crm_contact_extract(_pages(spark, folder))


def _profile(spark, folder, exact: bool = False) -> DataFrame:
    return X.erp_customer_profile(ErpTables.from_folder(spark, folder), RUN_AS_OF, exact_order_count=exact)


def _unified(spark, folder, **kwargs) -> U.Unified:
    return U.unify_leads(_contacts(spark, folder), _profile(spark, folder), RUN_AS_OF, **kwargs)


def _tagged(spark, folder) -> DataFrame:
    return U.tagged_sources(contact_records(_pages(spark, folder)), _profile(spark, folder))


def _warehouse(spark, folder) -> DataFrame:
    return read_table(spark, folder, "warehouse_leads")


def _table_from_folder(spark, folder) -> LeadsTable:
    """A fresh catalog table whose current data is the folder's Leads target."""
    table = LeadsTable(spark, f"leads_{uuid.uuid4().hex}")
    table.attach(f"{folder.rstrip('/')}/warehouse_leads.parquet")
    return table


# ---- extracts -------------------------------------------------------------


def crm_contact_extract(spark: SparkSession, folder: str) -> DataFrame:
    """CRM contacts of every saved page, opt-outs removed, tagged as CRM."""
    return _contacts(spark, folder)


def crm_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every saved page with its page and position, unfiltered."""
    return page_records(_pages(spark, folder))


def erp_customer_profile(spark: SparkSession, folder: str, counts: Observation | None = None) -> DataFrame:
    """The denormalised ERP customer profile with order history; ``counts``
    takes its rows in total and with an email, a phone and an address."""
    return X.observe_completeness(_profile(spark, folder), counts or Observation())


def erp_profile_exact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Profile keys with each customer's true order count and dates."""
    return _profile(spark, folder, exact=True).select(
        "CustomerID", "BusinessEntityID", "EmailAddress", "PhoneNumber", "PhoneType", "AddressLine1", "City",
        "StateProvince", "Country", "Territory", "LastOrderDate", "FirstOrderDate", "TotalOrders",
    )


def order_count_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows whose order count is multiplied by the contact-point fan-out."""
    counts = X.profile_order_counts(ErpTables.from_folder(spark, folder), RUN_AS_OF)
    return counts.filter(F.col("profile_orders") != F.col("true_orders"))


def customer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date, order count and total due per customer."""
    return P.customer_order_history(read_table(spark, folder, "sales_customer"), read_table(spark, folder, "sales_order_header"))


def customers_without_person(spark: SparkSession, folder: str) -> DataFrame:
    """Customers the profile drops because no person backs them."""
    return P.customers_without_person(read_table(spark, folder, "sales_customer"), read_table(spark, folder, "person_person"))


def erp_shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised ERP emails held by two or more persons."""
    emails = read_table(spark, folder, "person_email_address").select(
        normalize_email("EmailAddress").alias("Email"), "BusinessEntityID"
    )
    return (
        emails.filter(F.coalesce(F.col("Email"), F.lit("")) != F.lit(""))
        .groupBy("Email")
        .agg(F.count_distinct("BusinessEntityID").alias("persons"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("persons") >= 2)
    )


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows in total and with an email, a phone and an address line."""
    return X.profile_completeness(_profile(spark, folder))


def resolve_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """CRM contacts and the ERP profile under common names: the email column of
    each is found by name ignoring case and called ``Email``, mapped fields are
    renamed, and other columns pass through (NULL where a source lacks them)."""
    contacts = harmonize_source(_contacts(spark, folder), CRM_TO_LEAD)
    return contacts.unionByName(harmonize_source(_profile(spark, folder), ERP_TO_LEAD), allowMissingColumns=True)


def crm_contact_latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per CRM contact Id, the record of its most recent fetch (latest page
    fetch time, then the later page, then the later position), so a
    re-fetched page's newer phone wins over the stale copy."""
    records = page_records(_pages(spark, folder)).filter(F.col("Id").isNotNull())
    fields = ["page_id", "fetched_at", "position", *[f for f in CRM_RECORD_FIELDS if f != "Id"]]
    latest = last_per_key(records, "Id", ["fetched_at", "page_id", "position"], keep=fields)
    return latest.select("Id", *fields)


# ---- unification ----------------------------------------------------------


def unify_leads(spark: SparkSession, folder: str, counts: U.UnifyCounts | None = None) -> DataFrame:
    """One lead per normalised email from CRM contacts and ERP profiles;
    ``counts`` takes the rejected source rows and the overlap of the sources."""
    return _unified(spark, folder, counts=counts or U.UnifyCounts()).leads


def unify_leads_stored_erp_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Unified leads matching ERP emails as stored, without normalising them."""
    return _unified(spark, folder, normalize_secondary=False).leads


def unify_leads_suppress_opt_outs(spark: SparkSession, folder: str) -> DataFrame:
    """Unified leads without any email whose CRM contact opted out."""
    suppressed = U.opted_out_emails(contact_records(_pages(spark, folder)))
    return _unified(spark, folder, opted_out_emails=suppressed).leads


def unify_leads_crm_only(spark: SparkSession, folder: str) -> DataFrame:
    """Unified leads when the ERP source is missing: CRM contacts alone."""
    erp = source_or_empty(spark, None, PROFILE_SCHEMA)
    return U.unify_leads(_contacts(spark, folder), erp, RUN_AS_OF).leads


def unify_leads_erp_only(spark: SparkSession, folder: str) -> DataFrame:
    """Unified leads when the CRM source is missing: ERP profiles alone."""
    crm = source_or_empty(spark, None, CRM_CONTACT_SCHEMA)
    return U.unify_leads(crm, _profile(spark, folder), RUN_AS_OF).leads


def unify_leads_latest_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Unified leads in which the most recently fetched contact represents each CRM email."""
    contacts = I.latest_contacts(page_records(_pages(spark, folder)))
    return U.unify_leads(contacts, _profile(spark, folder), RUN_AS_OF).leads


def unify_leads_export(spark: SparkSession, folder: str) -> DataFrame:
    """Unified leads as text-ready records: timestamps as text, no NaN."""
    return format_for_export(_unified(spark, folder).leads)


def first_contact_per_email(spark: SparkSession, folder: str) -> DataFrame:
    """The CRM contact representing each normalised email."""
    return U.first_contact_per_email(_contacts(spark, folder))


def first_profile_per_email(spark: SparkSession, folder: str) -> DataFrame:
    """The ERP profile row representing each normalised email."""
    first = U.first_profile_per_email(_profile(spark, folder))
    return first.select(
        "Email", "CustomerID", "BusinessEntityID", "FirstName", "LastName", "FullName", "PhoneNumber", "PhoneType",
        "AddressLine1", "City", "StateProvince", "PostalCode", "Country", "TotalOrders",
    )


def _source_emails(spark, folder) -> tuple[DataFrame, DataFrame]:
    crm, _ = U.keyed_crm(_contacts(spark, folder))
    erp, _ = U.keyed_erp(_profile(spark, folder))
    return crm.select(F.col("_email").alias("Email")), erp.select(F.col("_email").alias("Email"))


def source_overlap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised emails in both sources, CRM only and ERP only."""
    crm, erp = _source_emails(spark, folder)
    presence = key_presence({"crm": crm, "erp": erp}, "Email")
    return presence.agg(
        F.count_if(F.col("crm") & F.col("erp")).alias("in_both"),
        F.count_if(F.col("crm") & ~F.col("erp")).alias("crm_only"),
        F.count_if(~F.col("crm") & F.col("erp")).alias("erp_only"),
    )


def common_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised emails found in both sources."""
    crm, erp = _source_emails(spark, folder)
    return common_keys(crm, erp, "Email")


def exclusive_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised emails found in one source only, with that source."""
    crm, erp = _source_emails(spark, folder)
    return exclusive_keys(crm, erp, "Email", (SOURCE_CRM, SOURCE_ERP))


def _email_sketches(spark, folder) -> DataFrame:
    """One HLL sketch of the normalised emails per source.

    Each input task's sketch is first merged with some others, so that the
    last task merges ``SKETCH_GROUPS`` sketches per source however many tasks ran.
    """
    crm, erp = _source_emails(spark, folder)
    tagged = crm.select(F.lit(SOURCE_CRM).alias("source"), "Email").unionByName(
        erp.select(F.lit(SOURCE_ERP).alias("source"), "Email")
    )
    grouped = tagged.withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS).groupBy("source", "_group")
    partial = grouped.agg(F.hll_sketch_agg("Email", SKETCH_LG_K).alias("sketch"))
    return partial.groupBy("source").agg(F.hll_union_agg("sketch").alias("sketch"))


def approx_distinct_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct normalised emails per source, from HLL sketches; 0 for a source without emails."""
    sources = spark.createDataFrame([(SOURCE_CRM,), (SOURCE_ERP,)], "source string")
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0).cast("bigint"))
    return sources.join(_email_sketches(spark, folder), "source", "left").select("source", estimate.alias("distinct_emails"))


def approx_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated overlap of the sources' emails by inclusion and exclusion
    over HLL sketches: both = |CRM| + |ERP| - |CRM or ERP|."""
    size = F.hll_sketch_estimate("sketch")
    sizes = _email_sketches(spark, folder).agg(
        F.coalesce(F.max(F.when(F.col("source") == SOURCE_CRM, size)), F.lit(0)).alias("nc"),
        F.coalesce(F.max(F.when(F.col("source") == SOURCE_ERP, size)), F.lit(0)).alias("ne"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("nu"),
    )
    both = F.greatest(F.lit(0), F.col("nc") + F.col("ne") - F.col("nu"))
    return sizes.select(
        both.cast("bigint").alias("in_both"),
        F.greatest(F.lit(0), F.col("nu") - F.col("ne")).cast("bigint").alias("crm_only"),
        F.greatest(F.lit(0), F.col("nu") - F.col("nc")).cast("bigint").alias("erp_only"),
    )


def union_tagged_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All CRM records and ERP profile rows under lead names, tagged by source."""
    return _tagged(spark, folder)


def dedup_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """One tagged row per normalised email, preferring Both, then CRM rows."""
    tagged = _tagged(spark, folder).withColumn("Email", normalize_email("Email"))
    tagged = tagged.filter(F.coalesce(F.col("Email"), F.lit("")) != F.lit(""))
    order = ["Id", "CustomerID"] + [c for c in TAGGED_COLUMNS if c not in ("Email", "Id", "CustomerID")]
    return dedup_rows(tagged, "Email", "Source", ["Both", SOURCE_CRM], order).select(*TAGGED_COLUMNS)


def blank_email_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows with a missing or blank email, written to a quarantine
    folder and read back."""
    location = new_work_path(spark, "rejected")
    _unified(spark, folder).rejected.write.parquet(location)
    return spark.read.parquet(location)


# ---- quality --------------------------------------------------------------


def validate_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report on the unified leads, which are written once
    because the report reads them in four branches."""
    return validate_report(materialize(_unified(spark, folder).leads, "leads"))


def lead_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Unified leads that would break the Leads target's constraints; the
    leads are written once because the check reads them twice."""
    return Q.constraint_violations(materialize(_unified(spark, folder).leads, "leads"), "Email", LENGTH_LIMITS)


def email_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus and involved rows of repeated emails among tagged sources."""
    return Q.duplicate_counts(_tagged(spark, folder), "Email")


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Each repeated email value among tagged sources, with its row count."""
    return Q.duplicate_keys(_tagged(spark, folder), "Email")


def sample_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """The five lowest repeated email values among tagged sources."""
    return Q.sample_duplicate_keys(_tagged(spark, folder), "Email", 5)


def sample_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Two example rows of each of the five lowest repeated emails."""
    tagged = _tagged(spark, folder)
    order = ["Id", "CustomerID"] + [c for c in TAGGED_COLUMNS if c not in ("Email", "Id", "CustomerID")]
    return Q.sample_duplicate_rows(
        tagged, "Email", order, ["CustomerID", "Id", "FirstName", "LastName", ERP_FLAG, "Source"], keys=5, rows=2
    )


def missing_critical_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Missing emails and missing source flags among tagged sources."""
    return Q.missing_counts(
        _tagged(spark, folder),
        {"email_nulls": "Email", "salesforce_flag_nulls": CRM_FLAG, "saleslt_flag_nulls": ERP_FLAG},
    )


def opt_out_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged source rows flagged do-not-call."""
    return Q.opt_out_violations(_tagged(spark, folder), "DoNotCall", "opted_out")


def lead_source_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and percentage per source label in the Leads target."""
    return Q.source_distribution(_warehouse(spark, folder), "Source")


def lead_flag_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Leads in both systems, CRM only and ERP only by their flags."""
    return Q.flag_breakdown(_warehouse(spark, folder), CRM_FLAG, ERP_FLAG)


def warehouse_lead_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total leads and counts per source label, zeros included."""
    return Q.label_counts(
        _warehouse(spark, folder),
        "Source",
        {"both_count": "Both", "salesforce_count": SOURCE_CRM, "erp_count": SOURCE_ERP},
    )


def inconsistent_source_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Leads whose source label contradicts their flags."""
    return Q.inconsistent_flags(_warehouse(spark, folder), CRM_FLAG, ERP_FLAG, "Source")


def opted_out_leads_in_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stored leads whose CRM contact has since opted out."""
    opted = U.opted_out_emails(contact_records(_pages(spark, folder))).distinct()
    leads = _warehouse(spark, folder)
    return (
        leads.withColumn("_k", F.lower("Email"))
        .join(opted.withColumnRenamed("Email", "_k"), "_k", "left_semi")
        .select("LeadID", "Email", "Source")
    )


def leads_not_in_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Stored leads whose email occurs in neither source any more (every CRM
    record, opted out or not, and every ERP profile row), for a retention
    review: loads never delete leads."""
    crm, _ = U.keyed_crm(contact_records(_pages(spark, folder)))
    erp, _ = U.keyed_erp(_profile(spark, folder))
    known = crm.select(F.col("_email").alias("_k")).unionByName(erp.select(F.col("_email").alias("_k"))).distinct()
    return (
        _warehouse(spark, folder)
        .withColumn("_k", match_key("Email"))
        .join(known, "_k", "left_anti")
        .select("LeadID", "Email", "Source", "CreatedDate")
    )


def lead_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What today's load would change in the Leads target: per matched lead,
    each lead field, flag, label or source id whose value differs, with the
    stored and the new value as text (the audit dates always change and are
    left out)."""
    columns = [*LEAD_FIELDS, CRM_FLAG, ERP_FLAG, "Source", "SourceId"]
    return changed_fields(_warehouse(spark, folder), _unified(spark, folder).leads, columns)


# ---- questions about leads -------------------------------------------------


def lead_purchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each lead's orders, with scores for how recently, how often and for how much it bought."""
    profile = materialize(_profile(spark, folder), "erp-profile")
    leads = U.unify_leads(_contacts(spark, folder), profile, RUN_AS_OF).leads
    return I.purchase_scores(leads, profile, read_table(spark, folder, "sales_order_header"))


def source_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lead fields that the CRM and the ERP fill with different values."""
    lookups = (read_table(spark, folder, name) for name in ("state_province", "country_region"))
    return I.field_conflicts(first_contact_per_email(spark, folder), first_profile_per_email(spark, folder), *lookups)


def lead_person_groups(spark: SparkSession, folder: str) -> DataFrame:
    """CRM contacts and ERP customers grouped by the person behind them."""
    return I.person_groups(_contacts(spark, folder), _profile(spark, folder))


# ---- loads ----------------------------------------------------------------


def assign_lead_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New emails of the unified batch with the ids they will get."""
    target = _warehouse(spark, folder)
    return assign_ids(_unified(spark, folder).leads, target, base=max_lead_id(target))


def upsert_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Each unified lead labelled insert, update or unchanged, with its id."""
    target = _warehouse(spark, folder)
    batch = materialize(_unified(spark, folder).leads, "leads-batch")
    return preview(target, batch, assign_ids(batch, target, base=max_lead_id(target)))


def _materialized_unified(spark, folder) -> U.Unified:
    """Unification over a written profile, for jobs that read it twice
    (the rejected count and the load)."""
    profile = materialize(_profile(spark, folder), "erp-profile")
    return U.unify_leads(_contacts(spark, folder), profile, RUN_AS_OF)


def _load(spark, folder, preserve=(), table: LeadsTable | None = None):
    unified = _materialized_unified(spark, folder)
    skipped = unified.rejected.count()
    table = table or _table_from_folder(spark, folder)
    return load_into(unified.leads, table, records_skipped=skipped, preserve=preserve)


def upsert_leads_target(spark: SparkSession, folder: str) -> DataFrame:
    """The Leads target after upserting the unified leads."""
    return _load(spark, folder).target


def load_leads_in_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The Leads target after it was put in buckets once and the unified leads were upserted there without shuffling it."""
    table = BucketedLeadsTable(spark, f"leads_{uuid.uuid4().hex}", max(TARGET_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    table.take_over(_warehouse(spark, folder))
    return _load(spark, folder, table=table).target


def load_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of loading the unified leads into the Leads target."""
    return _load(spark, folder).statistics


def load_leads_preserve_created(spark: SparkSession, folder: str) -> DataFrame:
    """The Leads target after an upsert that keeps existing CreatedDate values."""
    return _load(spark, folder, preserve=("CreatedDate",)).target


def load_supplied_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The Leads target after a load that carries only names and phones; all else keeps its stored values."""
    supplied = ["Email", "FirstName", "LastName", "FullName", "Phone", "ModifiedDate"]
    return load_into(_unified(spark, folder).leads.select(*supplied), _table_from_folder(spark, folder)).target


def lead_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each lead after today's load, with its period of validity."""
    history = new_work_path(spark, "lead-versions")
    start_history(_warehouse(spark, folder), history)
    record_versions(_load(spark, folder).target, history, RUN_AS_OF)
    return read_history(spark, history)


def leads_two_day_run(spark: SparkSession, folder: str) -> DataFrame:
    """The target after two daily runs that share only its folder; the ERP is unavailable on the first day."""
    root = new_work_path(spark, "lasting-leads")
    first = LeadsTable(spark, f"leads_{uuid.uuid4().hex}", root)
    first.create(first.new_location())
    first.replace(_warehouse(spark, folder), first.new_location())
    run_leads_job(_pages(spark, folder), None, first, RUN_AS_OF)
    second = LeadsTable(spark, f"leads_{uuid.uuid4().hex}", root)
    erp = ErpTables.from_folder(spark, folder)
    return run_leads_job(_pages(spark, folder), erp, second, RUN_AS_OF + dt.timedelta(days=1)).target


def load_leads_into_empty_target(spark: SparkSession, folder: str) -> DataFrame:
    """A first load: the Leads table is created and filled with the leads."""
    unified = _materialized_unified(spark, folder)
    table = LeadsTable(spark, f"leads_{uuid.uuid4().hex}")
    return load_into(unified.leads, table, records_skipped=unified.rejected.count()).target


def leads_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily job; returns the Leads target after the run."""
    table = _table_from_folder(spark, folder)
    return run_leads_job(_pages(spark, folder), ErpTables.from_folder(spark, folder), table, RUN_AS_OF).target


def leads_job_history(spark: SparkSession, folder: str) -> DataFrame:
    """The run history of the daily job run twice with the same inputs: one
    row per run with its time, load statistics and quality verdict (the
    second run affects nothing)."""
    table = _table_from_folder(spark, folder)
    pages, erp = _pages(spark, folder), ErpTables.from_folder(spark, folder)
    history = new_work_path(spark, "leads-history")
    for _ in range(2):
        run_leads_job(pages, erp, table, RUN_AS_OF, history=history)
    return spark.read.parquet(history).drop("run_folder")


def leads_job_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job stopped before it could repoint the target, then run
    twice more with the same inputs; returns the final target."""
    table = _table_from_folder(spark, folder)
    pages, erp = _pages(spark, folder), ErpTables.from_folder(spark, folder)

    def stop():
        raise InterruptedError("job stopped before replacing the target")

    try:
        run_leads_job(pages, erp, table, RUN_AS_OF, before_replace=stop)
    except InterruptedError:
        pass
    run_leads_job(pages, erp, table, RUN_AS_OF)
    return run_leads_job(pages, erp, table, RUN_AS_OF).target


def changed_leads_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Leads that differ since the last run, found from the source rows that
    came in since; the stored leads of that run are brought up to date."""
    pages, tables = _pages(spark, folder), ErpTables.from_folder(spark, folder)
    seen_page, seen_row = F.col("fetched_at") < F.lit(SEEN_CRM_BEFORE), F.col("ModifiedDate") < F.lit(SEEN_ERP_BEFORE)
    last_contacts = X.crm_contact_extract(pages.where(seen_page))
    last_profile = X.erp_customer_profile(rows_where(tables, seen_row), RUN_AS_OF)
    table = LeadsTable(spark, f"leads_{uuid.uuid4().hex}")
    load_into(U.unify_leads(last_contacts, last_profile, RUN_AS_OF).leads, table)
    return refresh_leads(table, pages, tables, pages.where(~seen_page), rows_where(tables, ~seen_row), RUN_AS_OF)


def order_lead_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the stored lead through which its customer was known at that time."""
    emails = read_table(spark, folder, "person_email_address")
    leads = O.leads_of_customers(_warehouse(spark, folder), read_table(spark, folder, "sales_customer"), emails)
    return O.attribute_orders(read_table(spark, folder, "sales_order_header"), leads)


def reorder_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The share of customers who haven't ordered again after each number of days."""
    return O.reorder_curve(read_table(spark, folder, "sales_order_header"), WATCHED_UNTIL)


def lead_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How today's leads differ from the stored ones in each text column, for a look before they are loaded."""
    return column_drift(_warehouse(spark, folder), _unified(spark, folder).leads, ["Email", *LEAD_FIELDS, "Source", "SourceId"])


def profile_column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which one or two columns of the ERP profile determine which others."""
    columns = PROFILE_SCHEMA.fieldNames()
    described = columns[: columns.index("CustomerModifiedDate") + 1]
    return column_dependencies(materialize(_profile(spark, folder).select(*described), "profile-columns"), described)


def personal_data_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row with data on the person behind an email."""
    return list_personal_data(page_records(_pages(spark, folder)), _warehouse(spark, folder), ErpTables.from_folder(spark, folder))
