"""Hand-derived cases for scores, conflicts, person groups and version history. All people are made up for the tests."""

import datetime as dt
import random

from leadflow.operators.components import connected_components
from leadflow.operators.scoring import class_score
from leadflow.plans import table_jobs
from leadflow.plans.insights import field_conflicts, latest_contacts, person_groups
from leadflow.schemas import CRM_RECORD_FIELDS, CRM_TO_LEAD, ERP_TO_LEAD


def test_scores_follow_the_share_of_lower_values(spark):
    rng = random.Random(3)
    values = [rng.choice([None, *range(12)]) for _ in range(97)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    filled = [v for v in values if v is not None]
    expected = {v: 1 + 5 * sum(x < v for x in filled) // len(filled) for v in filled} | {None: None}
    assert {(r.v, r.s) for r in df.select("v", class_score(df, "v").alias("s")).collect()} == set(expected.items())
    empty = df.where("v is null")
    assert {r.s for r in empty.select(class_score(empty, "v").alias("s")).collect()} == {None}


def test_conflicts_ignore_case_spacing_and_codes(spark):
    crm = {"Name": "-", "FirstName": "ANN ", "LastName": "Lee", "Phone": "(555) 1", "MailingStreet": "1  Elm\nRoad",
           "MailingCity": " ", "MailingState": "tx", "MailingPostalCode": "1", "MailingCountry": "US"}
    erp = {"FullName": "+", "FirstName": "ann", "LastName": "Léé", "PhoneNumber": "5551", "AddressLine1": "1 elm road",
           "City": "York", "StateProvince": "Texas", "PostalCode": "2", "Country": "France"}
    contacts = spark.createDataFrame([("a@x", *(crm[c] for c in CRM_TO_LEAD))], ["Email", *CRM_TO_LEAD])
    profiles = spark.createDataFrame([("a@x", *(erp[c] for c in ERP_TO_LEAD))], ["Email", *ERP_TO_LEAD])
    states = spark.createDataFrame([("TX", "Texas")], "StateProvinceCode string, Name string")
    countries = spark.createDataFrame([("US", "United States"), ("FR", "France")], "CountryRegionCode string, Name string")
    rows = {tuple(r) for r in field_conflicts(contacts, profiles, states, countries).collect()}
    assert rows == {("a@x", "LastName", "Lee", "Léé"), ("a@x", "PostalCode", "1", "2"), ("a@x", "Country", "US", "France")}


def test_persons_are_linked_over_several_steps(spark):
    contacts = spark.createDataFrame(
        [("C1", "Lee", "A@x ", "1-2"), ("C1", "Lee", "b@x", None), ("C2", "Lee", None, "12"), ("C3", "Poe", "a@x", "12"),
         ("", "Lee", "a@x", "12"), (None, "Lee", "a@x", "12"), ("C4", None, "a@x", "")],
        "Id string, LastName string, Email string, Phone string",
    )
    profile = spark.createDataFrame(
        [(7, "LEE", "b@x", "9"), (8, "lee", "c@x", "+9"), (9, "Lee", None, "n/a")],
        "CustomerID long, LastName string, EmailAddress string, PhoneNumber string",
    )
    got = {(r.SourceId, r.person_id, r.members) for r in person_groups(contacts, profile).collect()}
    assert got == {("C1", "C1", 4), ("C2", "C1", 4), ("ERP-7", "C1", 4), ("ERP-8", "C1", 4), ("C3", "C3", 1), ("C4", "C4", 1), ("ERP-9", "ERP-9", 1)}
    assert person_groups(contacts.limit(0), profile.limit(0)).collect() == []


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(99, 98)], "node long, neighbour long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {i: 0 for i in range(41)} | {98: 98, 99: 98}


def test_newest_fetch_represents_an_email(spark):
    def record(page, position, **fields):
        return (page, dt.datetime(2026, 1, page), position, *(fields.get(f) for f in CRM_RECORD_FIELDS))

    records = [
        record(1, 0, Id="1", Email="a@x", Phone="old"), record(2, 0, Id="1", Email="A@x", Phone="new"),
        record(1, 1, Id="2", Email="b@x"), record(2, 1, Id="2", Email="b@x", DoNotCall=True),
        record(1, 2, Id="3", Email="c@x"), record(3, 0, Id="3", Email="d@x"), record(1, 3, Email="e@x"),
    ]
    types = {"DoNotCall": "boolean"}
    schema = "page_id long, fetched_at timestamp, position long, " + ", ".join(f"{f} {types.get(f, 'string')}" for f in CRM_RECORD_FIELDS)
    got = {(r.Id, r.Email, r.Phone) for r in latest_contacts(spark.createDataFrame(records, schema)).collect()}
    assert got == {("1", "A@x", "new"), ("3", "d@x", None), (None, "e@x", None)}


def test_a_source_without_emails_is_estimated_at_zero(spark, monkeypatch):
    emails = spark.createDataFrame([("a@x",), ("b@x",), ("a@x",)], "Email string")
    monkeypatch.setattr(table_jobs, "_source_emails", lambda spark, folder: (emails.limit(0), emails))
    rows = {tuple(r) for r in table_jobs.approx_distinct_emails(spark, "").collect()}
    assert rows == {("Salesforce", 0), ("ERP", 2)}
