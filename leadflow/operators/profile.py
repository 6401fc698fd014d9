"""Operators that denormalise ERP customers into contact-point profiles.

The profile is one row per combination of a customer's email, phone and
address (plus its region lookups), with the customer's order history.

Plan shape, chosen for scale:

* orders are aggregated per customer first (a partial, map-side aggregate, so
  the guest account that holds a tenth of all orders is combined before the
  shuffle) and joined to the customer on ``CustomerID``;
* addresses are resolved per bridge row (``AddressID``) before meeting the
  person, so the fanned-out rows are never shuffled on ``AddressID``;
* customer, person, emails, phones and address rows are all joined on
  ``BusinessEntityID``, so one hash partitioning serves every join and the
  final grouping, whose keys include ``BusinessEntityID``;
* the fixed lookups are broadcast once their row count is checked.

Orders are therefore never multiplied by the contact-point fan-out; the
fanned-out order count that joining every order row and then grouping would
give is recovered exactly as ``rows in the group x orders of the customer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import full_name, phone_type_name
from leadflow.schemas import PHONE_TYPES, PROFILE_KEYS

# Lookup tables of the ERP hold a few rows per country; anything larger than
# this is joined with a shuffle instead of a broadcast.
LOOKUP_BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup for broadcast only after checking its row count.

    The check reads at most ``max_rows + 1`` rows; a larger table is returned
    unmarked and joined with a shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def customer_orders(orders: DataFrame, exact: bool = False) -> DataFrame:
    """Per customer: number of order rows, first and last order date.

    With ``exact`` the count is of distinct ``SalesOrderID`` values.
    """
    count = F.count_distinct("SalesOrderID") if exact else F.count(F.lit(1))
    return orders.groupBy("CustomerID").agg(
        count.alias("order_rows"),
        F.min("OrderDate").alias("FirstOrderDate"),
        F.max("OrderDate").alias("LastOrderDate"),
    )


def join_customer_orders(customer: DataFrame, orders_per_customer: DataFrame) -> DataFrame:
    """Left join of pre-aggregated orders; customers without orders stay."""
    return customer.join(orders_per_customer, "CustomerID", "left")


def join_customer_person(customer: DataFrame, person: DataFrame) -> DataFrame:
    """Inner join on ``PersonID = BusinessEntityID``.

    Customers without a person (store accounts) drop out. The customer's
    ``ModifiedDate`` becomes ``CustomerModifiedDate``; the person's keeps
    its name.
    """
    c = customer.withColumnRenamed("ModifiedDate", "CustomerModifiedDate")
    p = person.select(
        "BusinessEntityID", "PersonType", "Title", "FirstName", "MiddleName", "LastName", "ModifiedDate"
    )
    return c.join(p, c["PersonID"] == p["BusinessEntityID"], "inner").drop("PersonID")


def join_contact_points(df: DataFrame, email: DataFrame, phone: DataFrame) -> DataFrame:
    """Left joins of the person's emails and phones on ``BusinessEntityID``.

    Several emails and phones multiply the rows. The phone type id becomes its
    name (1 Cell, 2 Home, 3 Work, otherwise NULL).
    """
    e = email.select("BusinessEntityID", "EmailAddress")
    p = phone.select(
        "BusinessEntityID",
        "PhoneNumber",
        phone_type_name("PhoneNumberTypeID", PHONE_TYPES).alias("PhoneType"),
    )
    return df.join(e, "BusinessEntityID", "left").join(p, "BusinessEntityID", "left")


def address_rows(bridge: DataFrame, address: DataFrame, state: DataFrame, country: DataFrame) -> DataFrame:
    """Each bridge row with its address, province name and country name.

    Every bridge row is kept, whatever its address type; a missing address
    leaves NULL columns.
    """
    b = bridge.select("BusinessEntityID", "AddressID")
    a = address.select("AddressID", "AddressLine1", "AddressLine2", "City", "PostalCode", "StateProvinceID")
    s = broadcast_if_small(
        state.select("StateProvinceID", F.col("Name").alias("StateProvince"), F.col("CountryRegionCode").alias("_country_code"))
    )
    c = broadcast_if_small(country.select(F.col("CountryRegionCode").alias("_country_code"), F.col("Name").alias("Country")))
    return (
        b.join(a, "AddressID", "left")
        .join(s, "StateProvinceID", "left")
        .join(c, "_country_code", "left")
        .drop("StateProvinceID", "_country_code")
    )


def join_addresses(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join of the person's address rows on ``BusinessEntityID``."""
    return df.join(addresses, "BusinessEntityID", "left")


def join_territory(df: DataFrame, territory: DataFrame) -> DataFrame:
    """Left lookup of the customer's territory name and country code."""
    t = broadcast_if_small(
        territory.select(
            "TerritoryID",
            F.col("Name").alias("Territory"),
            F.col("CountryRegionCode").alias("CountryRegionCode"),
        )
    )
    return df.join(t, "TerritoryID", "left")


# Columns determined by the customer and its person; carried through the
# grouping as extra keys, which adds no groups and needs no per-group pick.
_CUSTOMER_COLUMNS = [
    "AccountNumber",
    "StoreID",
    "PersonType",
    "Title",
    "FirstName",
    "MiddleName",
    "LastName",
    "TerritoryID",
    "CountryRegionCode",
    "ModifiedDate",
    "CustomerModifiedDate",
    "order_rows",
    "FirstOrderDate",
    "LastOrderDate",
]


def order_history(joined: DataFrame, exact_order_count: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Group the fanned-out rows by the ten profile keys (NULLs group together).

    ``TotalOrders`` is the number of order rows that joining every order
    before grouping would give the group, that is rows in the group times the customer's orders, so a
    repeated address link multiplies it. ``exact_order_count`` gives the
    customer's true order count instead. Without orders the count is 0 and
    both dates are NULL. ``AddressLine2`` and ``PostalCode`` come from the
    group's lowest ``AddressID``. ``carry`` names further per-customer
    columns to keep.
    """
    grouped = joined.groupBy(*PROFILE_KEYS, *_CUSTOMER_COLUMNS, *carry).agg(
        F.count(F.lit(1)).alias("_fanout"),
        F.min_by("AddressLine2", "AddressID").alias("AddressLine2"),
        F.min_by("PostalCode", "AddressID").alias("PostalCode"),
    )
    orders = F.coalesce(F.col("order_rows"), F.lit(0)).cast("bigint")
    total = orders if exact_order_count else F.col("_fanout") * orders
    return grouped.withColumn("TotalOrders", total.cast("bigint")).drop("_fanout", "order_rows")


def project_customer_profile(grouped: DataFrame, extracted_at, source: str = "ERP") -> DataFrame:
    """The profile columns in output order, with the ERP provenance tags."""
    return grouped.select(
        "CustomerID",
        "AccountNumber",
        "StoreID",
        "BusinessEntityID",
        "PersonType",
        "Title",
        "FirstName",
        "MiddleName",
        "LastName",
        full_name("FirstName", "MiddleName", "LastName").alias("FullName"),
        "EmailAddress",
        "PhoneNumber",
        "PhoneType",
        "AddressLine1",
        "AddressLine2",
        "City",
        "PostalCode",
        "StateProvince",
        "Country",
        "TerritoryID",
        "Territory",
        "CountryRegionCode",
        "LastOrderDate",
        "FirstOrderDate",
        "TotalOrders",
        "ModifiedDate",
        "CustomerModifiedDate",
        F.lit(True).alias("isSalesLT"),
        F.lit(source).alias("Source"),
        extracted_at.alias("ExtractedDate"),
    )


def customers_without_person(customer: DataFrame, person: DataFrame) -> DataFrame:
    """Customers whose ``PersonID`` is NULL or matches no person."""
    persons = person.select(F.col("BusinessEntityID").alias("PersonID"))
    return customer.join(persons, "PersonID", "left_anti").select("CustomerID", "StoreID", "AccountNumber")


def customer_order_history(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count, first and last order date and total due per customer.

    Every customer gets a row; orders of unknown customers are ignored.
    """
    per_customer = orders.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"),
        F.sum("TotalDue").alias("total_due"),
    )
    return (
        customer.select("CustomerID")
        .join(per_customer, "CustomerID", "left")
        .select(
            "CustomerID",
            F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
            "first_order_date",
            "last_order_date",
            "total_due",
        )
    )
