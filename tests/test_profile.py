"""The ERP customer profile against rows worked out by hand.

All people, addresses and numbers here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import Observation

from leadflow.plans.extract import erp_customer_profile, observe_completeness, profile_order_counts
from leadflow.sources.tables import ErpTables

AS_OF = dt.datetime(2026, 1, 2)
DAY = [dt.datetime(2025, 1, day) for day in range(1, 10)]

TABLES = {
    "sales_customer": (
        "CustomerID bigint, PersonID bigint, StoreID bigint, TerritoryID bigint, AccountNumber string, ModifiedDate timestamp_ntz",
        [(1, 10, None, 7, "A1", DAY[0]), (2, 20, None, None, "A2", DAY[0]), (3, None, 5, 7, "A3", DAY[0]), (4, 40, None, 9, "A4", DAY[0])],
    ),
    "person_person": (
        "BusinessEntityID bigint, PersonType string, Title string, FirstName string, MiddleName string, LastName string, ModifiedDate timestamp_ntz",
        [(10, "IN", None, "Ann", "B", "Cole", DAY[1]), (20, "IN", "Mr", "Dan", None, "Eck", DAY[1]), (40, "IN", None, "Flo", "", None, DAY[1])],
    ),
    "person_email_address": ("BusinessEntityID bigint, EmailAddress string", [(10, "ann@x"), (10, "cole@x"), (40, "flo@x")]),
    "person_phone": (
        "BusinessEntityID bigint, PhoneNumber string, PhoneNumberTypeID bigint",
        [(10, "555-1", 1), (10, "555-2", 3), (40, "555-4", 8)],
    ),
    "business_entity_address": (
        "BusinessEntityID bigint, AddressID bigint, AddressTypeID bigint",
        [(10, 100, 1), (10, 100, 2), (40, 402, 1), (40, 401, 1)],
    ),
    "person_address": (
        "AddressID bigint, AddressLine1 string, AddressLine2 string, City string, PostalCode string, StateProvinceID bigint",
        [(100, "1 Elm", None, "Leeds", "L1", 1), (401, "4 Oak", "Flat 1", "York", "Y1", 1), (402, "4 Oak", "Flat 2", "York", "Y2", 1)],
    ),
    "state_province": ("StateProvinceID bigint, Name string, CountryRegionCode string", [(1, "Yorkshire", "GB")]),
    "country_region": ("CountryRegionCode string, Name string", [("GB", "United Kingdom")]),
    "sales_territory": ("TerritoryID bigint, Name string, CountryRegionCode string", [(7, "North", "GB")]),
    "sales_order_header": (
        "SalesOrderID bigint, CustomerID bigint, OrderDate timestamp_ntz",
        [(1, 1, DAY[3]), (2, 1, DAY[2]), (3, 1, DAY[4]), (4, 4, DAY[5]), (5, 3, DAY[6])],
    ),
}


@pytest.fixture()
def erp(spark):
    return ErpTables.from_frames({name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()})


def test_one_row_per_combination_of_contact_points(erp):
    columns = ("CustomerID", "FullName", "EmailAddress", "PhoneNumber", "PhoneType", "AddressLine1", "AddressLine2", "PostalCode")
    columns += ("Country", "Territory", "FirstOrderDate", "LastOrderDate", "TotalOrders")
    rows = {tuple(r) for r in erp_customer_profile(erp, AS_OF).select(*columns).collect()}
    # Three orders, and an address that is linked twice.
    ann = ("1 Elm", None, "L1", "United Kingdom", "North", DAY[2], DAY[4], 6)
    assert rows == {
        (1, "Ann B Cole", "ann@x", "555-1", "Cell", *ann),
        (1, "Ann B Cole", "ann@x", "555-2", "Work", *ann),
        (1, "Ann B Cole", "cole@x", "555-1", "Cell", *ann),
        (1, "Ann B Cole", "cole@x", "555-2", "Work", *ann),
        (2, "Dan  Eck", None, None, None, None, None, None, None, None, None, None, 0),
        # Two addresses share their first line; the lower id gives the rest.
        (4, "Flo  ", "flo@x", "555-4", None, "4 Oak", "Flat 1", "Y1", "United Kingdom", None, DAY[5], DAY[5], 2),
    }


def test_columns_of_customer_and_person(erp):
    row = erp_customer_profile(erp, AS_OF).where("CustomerID = 2").first()
    assert (row.AccountNumber, row.BusinessEntityID, row.PersonType, row.Title) == ("A2", 20, "IN", "Mr")
    assert (row.ModifiedDate, row.CustomerModifiedDate, row.ExtractedDate) == (DAY[1], DAY[0], AS_OF)
    assert (row.isSalesLT, row.Source) == (True, "ERP")


def test_true_order_counts(erp):
    exact = erp_customer_profile(erp, AS_OF, exact_order_count=True)
    assert {(r.CustomerID, r.TotalOrders) for r in exact.collect()} == {(1, 3), (2, 0), (4, 1)}
    both = profile_order_counts(erp, AS_OF)
    assert {(r.CustomerID, r.profile_orders, r.true_orders) for r in both.collect()} == {(1, 6, 3), (2, 0, 0), (4, 2, 1)}


def test_completeness_comes_with_the_rows(erp):
    counts = Observation()
    observe_completeness(erp_customer_profile(erp, AS_OF), counts).collect()
    assert counts.get == {"total_rows": 6, "with_email": 5, "with_phone": 5, "with_address": 5}
