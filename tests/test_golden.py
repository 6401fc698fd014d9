"""Hand-derived cases for unification, upsert and validation.

All names, emails and phone numbers here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadflow.operators.quality import opt_out_violations
from leadflow.operators.standardize import drop_opt_outs
from leadflow.plans.unify import UnifyCounts, unify_leads
from leadflow.plans.validate import validate_leads

AS_OF = dt.datetime(2026, 1, 2)
CRM_SCHEMA = "Id string, Email string, FirstName string, Phone string, MailingCity string, DoNotCall boolean"
ERP_SCHEMA = "CustomerID bigint, EmailAddress string, FirstName string, PhoneNumber string, City string"

CRM_ROWS = [
    ("C01", " Ann@Example.com ", "Ann", None, "Leeds", False),
    ("C02", "bob@example.com", "Bob", "", " ", None),
    ("C03", "cy@example.com", "Cy", "", "York", False),
    ("C04", "CY@example.com", "Cyril", "777-4", "Hull", False),
    ("C05", "di@example.com", "Di", "777-5", "Bath", True),
    ("C06", "ed@example.com", "Ed", "777-6", "Ely", True),
    ("C07", None, "Flo", "777-7", "Deal", False),
    ("C08", "  ", "Gus", "777-8", "Looe", False),
    ("C09", "hal@example.com", "Hal", "777-9", "Rye", False),
    ("", "ivy@example.com", "Ivy", "777-0", None, False),
]
ERP_ROWS = [
    (0, "zed@example.com", "Zed", "555-0", "Omaha"),
    (1, "ann@example.com", "Anne", "555-1", "Austin"),
    (1, "ann@example.com", "Anne", "555-2", "Austin"),
    (2, "bob@example.com", "Robert", None, "Boston"),
    (3, "di@example.com", "Diana", "555-3", "Dallas"),
    (4, None, "Nil", "555-4", "Reno"),
    (5, "Hal@Example.com", "Harold", "555-5", "Tulsa"),
    (6, "ivy@example.com", "Ivana", "555-6", "Provo"),
]
EXPECTED = {
    ("ann@example.com", "Ann", "555-1", "Leeds", "Both", "C01"),
    ("bob@example.com", "Bob", None, " ", "Both", "C02"),
    ("cy@example.com", "Cy", "", "York", "Salesforce", "C03"),
    ("di@example.com", "Diana", "555-3", "Dallas", "ERP", "ERP-3"),
    ("hal@example.com", "Hal", "777-9", "Rye", "Both", "C09"),
    ("ivy@example.com", "Ivy", "777-0", "Provo", "Both", "ERP-6"),
    ("zed@example.com", "Zed", "555-0", "Omaha", "ERP", None),
}


@pytest.fixture()
def sources(spark):
    crm = spark.createDataFrame(CRM_ROWS, CRM_SCHEMA)
    erp = spark.createDataFrame(ERP_ROWS, ERP_SCHEMA)
    return drop_opt_outs(crm), erp


def _picked(df):
    return {tuple(r) for r in df.select("Email", "FirstName", "Phone", "City", "Source", "SourceId").collect()}


def test_unification(spark, sources):
    crm, erp = sources
    unified = unify_leads(crm, erp, AS_OF)
    assert _picked(unified.leads) == EXPECTED
    assert unified.rejected.count() == 3
    assert {r.CustomerID for r in unified.rejected.collect()} == {None, 4}
    flags = {r.Email: (r.isSalesforce, r.isSalesLT) for r in unified.leads.collect()}
    assert flags["ann@example.com"] == (True, True) and flags["cy@example.com"] == (True, False)
    assert flags["zed@example.com"] == (False, True)
    assert unified.leads.filter(F.col("CreatedDate") != F.lit(AS_OF)).count() == 0
    overlap = unified.overlap().first()
    assert (overlap.in_both, overlap.crm_only, overlap.erp_only) == (4, 1, 2)


def test_counts_come_with_the_leads(sources):
    counts = UnifyCounts()
    unify_leads(*sources, AS_OF, counts=counts).leads.collect()
    assert counts.values() == {"crm_rejected": 2, "erp_rejected": 1, "in_both": 4, "crm_only": 1, "erp_only": 2}


def test_unification_without_erp_normalisation(spark, sources):
    crm, erp = sources
    leads = unify_leads(crm, erp, AS_OF, normalize_secondary=False).leads
    rows = {r.Email: (r.Source, r.SourceId) for r in leads.collect()}
    assert len(rows) == 8
    assert rows["hal@example.com"] == ("Salesforce", "C09")
    assert rows["Hal@Example.com"] == ("ERP", "ERP-5")


def test_unification_suppressing_opt_outs(spark, sources):
    crm, erp = sources
    raw = spark.createDataFrame(CRM_ROWS, CRM_SCHEMA)
    opted = raw.filter("DoNotCall").select(F.lower(F.trim("Email")).alias("Email"))
    leads = unify_leads(crm, erp, AS_OF, opted_out_emails=opted).leads
    assert {r.Email for r in leads.collect()} == {e[0] for e in EXPECTED} - {"di@example.com"}


def test_validation_report(spark):
    rows = [
        ("a@example.com", "true", "true", "Both", False),
        ("a@example.com", "TRUE", "false", "ERP", None),
        ("a@example.com", "false", "true", "ERP", None),
        (None, "true", "false", "Salesforce", True),
        (None, None, "true", None, None),
        ("b@example.com", "1", "false", "Salesforce", False),
    ]
    df = spark.createDataFrame(rows, "Email string, isSalesforce string, isSalesLT string, Source string, DoNotCall boolean")
    report = {(r.check, r.subject): (r["count"], r.percent) for r in validate_leads(df).collect()}
    assert report[("source_distribution", "ERP")] == (2, 33.33)
    assert report[("source_distribution", "Salesforce")] == (2, 33.33)
    assert report[("source_distribution", "Both")] == (1, 16.67)
    assert [report[("flag_breakdown", s)][0] for s in ("both", "crm_only", "erp_only")] == [1, 2, 2]
    assert [report[("duplicates", s)][0] for s in ("surplus", "involved")] == [3, 5]
    assert report[("duplicate_email", "a@example.com")][0] == 3 and report[("duplicate_email", None)][0] == 2
    assert [report[("missing", s)][0] for s in ("Email", "isSalesforce", "isSalesLT")] == [2, 1, 0]
    assert report[("inconsistent", "Source")][0] == 2
    assert report[("verdict", "passed")][0] == 1
    assert opt_out_violations(df).first()[0] == 1


def test_source_without_email_column_counts_as_empty(spark, sources):
    crm, erp = sources
    with pytest.warns(UserWarning):
        leads = unify_leads(crm, erp.withColumnRenamed("EmailAddress", "Contact"), AS_OF).leads
    assert {r.Source for r in leads.collect()} == {"Salesforce"}
    assert leads.count() == 5
    with pytest.warns(UserWarning):
        leads = unify_leads(crm.drop("Email"), erp.withColumnRenamed("EmailAddress", "EMAIL"), AS_OF).leads
    assert {r.Source for r in leads.collect()} == {"ERP"}


def test_quality_gate_is_opt_in(spark):
    from leadflow.plans.validate import QualityCheckFailed, enforce

    rows = [("a@x", True, True, "ERP"), ("a@x", True, False, "Salesforce")]
    report = validate_leads(spark.createDataFrame(rows, "Email string, isSalesforce boolean, isSalesLT boolean, Source string"))
    enforce(report, ())
    with pytest.raises(QualityCheckFailed):
        enforce(report, ("inconsistent",))
    no_flags = validate_leads(spark.createDataFrame([("a@x",)], "Email string"))
    counts = {(r.check, r.subject): r["count"] for r in no_flags.collect()}
    assert counts[("missing", "isSalesforce")] == 1 and counts[("verdict", "passed")] == 1
