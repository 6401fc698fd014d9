"""The two extracts of the lead job: CRM contacts and the ERP customer profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from leadflow.functions.audit import run_timestamp
from leadflow.operators import profile as P
from leadflow.operators.quality import completeness
from leadflow.operators.standardize import drop_opt_outs, tag_source
from leadflow.schemas import CRM_FLAG, CRM_RECORD_FIELDS, SOURCE_CRM
from leadflow.sources.crm import contact_records
from leadflow.sources.tables import ErpTables


def crm_contact_extract(pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Contacts of every saved page that have not opted out, tagged as CRM.

    Each record occurrence is its own row; re-fetched pages are not
    deduplicated here. Values stay exactly as stored. Opted-out contacts are
    dropped whether or not ``fields`` names the opt-out column.
    """
    fields = list(fields or CRM_RECORD_FIELDS)
    contacts = contact_records(pages, list(dict.fromkeys([*fields, "DoNotCall"])))
    return tag_source(drop_opt_outs(contacts).select(*fields), {CRM_FLAG: True}, SOURCE_CRM)


def _contact_point_rows(tables: ErpTables, orders: DataFrame) -> DataFrame:
    """One row per customer, email, phone and address link, with the customer's ``orders``."""
    customer = tables.customer.select("CustomerID", "PersonID", "StoreID", "TerritoryID", "AccountNumber", "ModifiedDate")
    customer = P.join_customer_orders(customer, orders)
    rows = P.join_contact_points(P.join_customer_person(customer, tables.person), tables.email, tables.phone)
    rows = P.join_addresses(rows, P.address_rows(tables.bridge, tables.address, tables.state, tables.country))
    # Looked up last, so that no join shuffles the names.
    return P.join_territory(rows, tables.territory)


def erp_customer_profile(tables: ErpTables, as_of: dt.datetime, exact_order_count: bool = False) -> DataFrame:
    """Customers denormalised with person, contact points, regions and orders.

    One row per distinct (customer, person, email, phone, phone type,
    address line, city, province, country, territory); see
    ``leadflow.operators.profile`` for the plan shape.
    """
    rows = _contact_point_rows(tables, P.customer_orders(tables.orders, exact=exact_order_count))
    grouped = P.order_history(rows, exact_order_count=exact_order_count)
    return P.project_customer_profile(grouped, run_timestamp(as_of))


def profile_completeness(profile: DataFrame) -> DataFrame:
    """Total profile rows and rows with an email, a phone and an address line."""
    return completeness(
        profile, {"with_email": "EmailAddress", "with_phone": "PhoneNumber", "with_address": "AddressLine1"}
    )


def observe_completeness(profile: DataFrame, counts: Observation) -> DataFrame:
    """``profile``, whose completeness ``counts`` holds once it has been written or collected."""
    return profile.observe(
        counts,
        F.count(F.lit(1)).alias("total_rows"),
        F.count("EmailAddress").alias("with_email"),
        F.count("PhoneNumber").alias("with_phone"),
        F.count("AddressLine1").alias("with_address"),
    )


def profile_order_counts(tables: ErpTables, as_of: dt.datetime) -> DataFrame:
    """Each profile row's fanned-out order count next to the customer's true one.

    Both counts come from one plan: the true count is the distinct orders of
    the customer, the profile count multiplies the order rows by the rows
    the contact points give the group.
    """
    orders = tables.orders.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("SalesOrderID").alias("true_orders"),
        F.min("OrderDate").alias("FirstOrderDate"),
        F.max("OrderDate").alias("LastOrderDate"),
    )
    grouped = P.order_history(_contact_point_rows(tables, orders), carry=("true_orders",))
    return grouped.select(
        "CustomerID",
        "BusinessEntityID",
        "EmailAddress",
        "PhoneNumber",
        "AddressLine1",
        F.col("TotalOrders").alias("profile_orders"),
        F.coalesce(F.col("true_orders"), F.lit(0)).cast("bigint").alias("true_orders"),
    )
