"""Each table job against its independent DuckDB statement."""

import duckdb
import pytest

from leadflow.plans import duckdb_sql as S
from leadflow.plans import table_jobs as J
from leadflow.session import new_work_path
from leadflow.streaming.contact_changes import contact_changes
from tests.conftest import canonical

TABLES = [
    "crm_contact_pages", "person_person", "person_email_address", "person_phone", "business_entity_address",
    "person_address", "sales_customer", "sales_order_header", "state_province", "country_region",
    "sales_territory", "warehouse_leads",
]

PAIRS = [
    (J.crm_contact_extract, S.CRM_CONTACTS_SQL),
    (J.crm_page_records, S.CRM_PAGE_RECORDS_SQL),
    (J.erp_profile_exact_orders, S.ERP_PROFILE_EXACT_ORDERS_SQL),
    (J.order_count_inflation, S.ORDER_COUNT_INFLATION_SQL),
    (J.customer_order_history, S.CUSTOMER_ORDER_HISTORY_SQL),
    (J.customers_without_person, S.CUSTOMERS_WITHOUT_PERSON_SQL),
    (J.erp_shared_emails, S.ERP_SHARED_EMAILS_SQL),
    (J.profile_completeness, S.PROFILE_COMPLETENESS_SQL),
    (J.unify_leads, S.UNIFIED_LEADS_SQL),
    (J.unify_leads_stored_erp_emails, S.UNIFIED_LEADS_STORED_ERP_EMAILS_SQL),
    (J.unify_leads_suppress_opt_outs, S.UNIFIED_LEADS_SUPPRESS_OPT_OUTS_SQL),
    (J.unify_leads_crm_only, S.UNIFIED_LEADS_CRM_ONLY_SQL),
    (J.unify_leads_erp_only, S.UNIFIED_LEADS_ERP_ONLY_SQL),
    (J.unify_leads_export, S.UNIFIED_LEADS_EXPORT_SQL),
    (J.first_contact_per_email, S.FIRST_CONTACT_PER_EMAIL_SQL),
    (J.first_profile_per_email, S.FIRST_PROFILE_PER_EMAIL_SQL),
    (J.source_overlap_counts, S.SOURCE_OVERLAP_COUNTS_SQL),
    (J.common_emails, S.COMMON_EMAILS_SQL),
    (J.exclusive_emails, S.EXCLUSIVE_EMAILS_SQL),
    (J.union_tagged_sources, S.TAGGED_SOURCES_SQL),
    (J.dedup_by_priority, S.DEDUP_BY_PRIORITY_SQL),
    (J.blank_email_rejects, S.BLANK_EMAIL_REJECTS_SQL),
    (J.validate_leads, S.VALIDATE_LEADS_SQL),
    (J.email_duplicate_counts, S.EMAIL_DUPLICATE_COUNTS_SQL),
    (J.duplicate_emails, S.DUPLICATE_EMAILS_SQL),
    (J.sample_duplicate_emails, S.SAMPLE_DUPLICATE_EMAILS_SQL),
    (J.sample_duplicate_rows, S.SAMPLE_DUPLICATE_ROWS_SQL),
    (J.missing_critical_fields, S.MISSING_CRITICAL_FIELDS_SQL),
    (J.opt_out_count, S.OPT_OUT_COUNT_SQL),
    (J.lead_source_distribution, S.LEAD_SOURCE_DISTRIBUTION_SQL),
    (J.lead_flag_breakdown, S.LEAD_FLAG_BREAKDOWN_SQL),
    (J.warehouse_lead_counts, S.WAREHOUSE_LEAD_COUNTS_SQL),
    (J.inconsistent_source_labels, S.INCONSISTENT_SOURCE_LABELS_SQL),
    (J.opted_out_leads_in_warehouse, S.OPTED_OUT_LEADS_IN_WAREHOUSE_SQL),
    (J.assign_lead_ids, S.ASSIGN_LEAD_IDS_SQL),
    (J.upsert_preview, S.UPSERT_PREVIEW_SQL),
    (J.upsert_leads_target, S.UPSERTED_LEADS_TARGET_SQL),
    (J.load_leads, S.LOAD_STATISTICS_SQL),
    (J.load_leads_preserve_created, S.UPSERTED_LEADS_PRESERVE_CREATED_SQL),
    (J.load_leads_into_empty_target, S.LOADED_INTO_EMPTY_TARGET_SQL),
    (J.leads_daily_job, S.UPSERTED_LEADS_TARGET_SQL),
    (J.leads_job_rerun, S.UPSERTED_LEADS_TARGET_SQL),
    (J.crm_contact_latest_record, S.CRM_CONTACT_LATEST_RECORD_SQL),
    (J.leads_not_in_sources, S.LEADS_NOT_IN_SOURCES_SQL),
    (J.lead_field_changes, S.LEAD_FIELD_CHANGES_SQL),
    (J.unify_leads_latest_contact, S.UNIFIED_LEADS_LATEST_CONTACT_SQL),
    (J.load_supplied_columns, S.LOADED_SUPPLIED_COLUMNS_SQL),
    (J.lead_version_history, S.LEAD_VERSION_HISTORY_SQL),
    (J.lead_purchase_scores, S.LEAD_PURCHASE_SCORES_SQL),
    (J.order_lead_attribution, S.ORDER_LEAD_ATTRIBUTION_SQL),
    (J.reorder_curve, S.REORDER_CURVE_SQL),
    (J.lead_drift_report, S.LEAD_DRIFT_REPORT_SQL),
    (J.load_leads_in_buckets, S.UPSERTED_LEADS_TARGET_SQL),
    (J.personal_data_index, S.PERSONAL_DATA_INDEX_SQL),
    (contact_changes, S.CONTACT_CHANGES_SQL),
]


@pytest.fixture(scope="module")
def views(spark, data_root):
    """Per dataset, a connection with the tables and the ERP profile as views."""
    connections = {}
    for dataset in ("odd", "sf0.001"):
        folder, profile = f"{data_root}/{dataset}", new_work_path(spark, "erp-profile")
        J.erp_customer_profile(spark, folder).write.parquet(profile)
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        con.execute(f"CREATE VIEW erp_customer_profile AS SELECT * FROM read_parquet('{profile.removeprefix('file:')}/*.parquet')")
        connections[dataset] = con
    return connections


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_root, views, dataset, job, sql):
    df = job(spark, f"{data_root}/{dataset}")
    result = views[dataset].sql(sql)
    assert df.columns == [d[0] for d in result.description]
    assert canonical(df.collect()) == canonical(result.fetchall())
