"""Where data on the person behind an email is stored, for requests for access or erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import is_blank, normalize_email
from leadflow.session import materialize
from leadflow.sources.tables import ErpTables


def _listed(df: DataFrame, key: str | Column, table: str, *parts: str) -> DataFrame:
    """(key, table_name, record) for every row; its parts joined by colons name the row."""
    record = F.concat_ws(":", *(F.col(p).cast("string") for p in parts))
    return df.select(key, F.lit(table).alias("table_name"), record.alias("record"))


def personal_data_index(records: DataFrame, leads: DataFrame, erp: ErpTables) -> DataFrame:
    """(Email, table_name, record): every stored row that belongs to a normalised email, each once.

    CRM ``records``, stored ``leads`` and ERP emails belong to their own email;
    through the persons of the ERP emails come their phones, addresses,
    customers and orders. Persons who share an email are all listed under it.
    Orders meet the emails last and as rows of two columns, so that Spark can
    split an account with a large share of them.
    """

    def own(df: DataFrame, column: str, table: str, *parts: str) -> DataFrame:
        return _listed(df.where(~is_blank(column)), normalize_email(column).alias("Email"), table, *parts)

    persons = erp.email.where(~is_blank("EmailAddress")).select(normalize_email("EmailAddress").alias("Email"), "BusinessEntityID").distinct()
    persons = materialize(persons, "persons-by-email")
    person, link = "BusinessEntityID", erp.bridge.select("BusinessEntityID", "AddressID", "AddressTypeID")
    customers = erp.customer.select(F.col("PersonID").alias(person), "CustomerID")
    of_persons = (
        _listed(erp.person, person, "person_person", person)
        .unionByName(_listed(erp.phone, person, "person_phone", person, "PhoneNumberTypeID", "PhoneNumber"))
        .unionByName(_listed(link, person, "business_entity_address", person, "AddressID", "AddressTypeID"))
        .unionByName(_listed(link.join(erp.address.select("AddressID"), "AddressID"), person, "person_address", "AddressID"))
        .unionByName(_listed(customers, person, "sales_customer", "CustomerID"))
    )
    rows = (
        own(records, "Email", "crm_contact_pages", "page_id", "position")
        .unionByName(own(leads, "Email", "warehouse_leads", "LeadID"))
        .unionByName(own(erp.email, "EmailAddress", "person_email_address", "EmailAddressID"))
        .unionByName(of_persons.join(persons, person).select("Email", "table_name", "record"))
    )
    buyers = materialize(customers.join(persons, person).select("Email", "CustomerID").distinct(), "customers-by-email")
    orders = _listed(erp.orders, "CustomerID", "sales_order_header", "SalesOrderID").join(buyers, "CustomerID")
    return rows.distinct().unionByName(orders.select("Email", "table_name", "record"))
