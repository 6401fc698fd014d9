"""Schemas, field mappings and target constraints of the lead job.

Every lead-specific name lives here so the operators can stay generic: they
take column names as arguments and the plans pass these constants.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen contact fields a saved CRM query page carries per record, in
# the order the query selects them.
CRM_RECORD_FIELDS = [
    "Id",
    "FirstName",
    "LastName",
    "Name",
    "Email",
    "Phone",
    "MailingStreet",
    "MailingCity",
    "MailingState",
    "MailingPostalCode",
    "MailingCountry",
    "Title",
    "DoNotCall",
    "LastModifiedDate",
]

CRM_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            "attributes",
            T.StructType([T.StructField("type", T.StringType()), T.StructField("url", T.StringType())]),
        )
    ]
    + [
        T.StructField(name, T.BooleanType() if name == "DoNotCall" else T.StringType())
        for name in CRM_RECORD_FIELDS
    ]
)

# One saved response page of the CRM contact query.
CRM_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("total_size", T.LongType()),
        T.StructField("done", T.BooleanType()),
        T.StructField("next_records_url", T.StringType()),
        T.StructField("records", T.ArrayType(CRM_RECORD_SCHEMA)),
    ]
)

CRM_CONTACT_SCHEMA = T.StructType([f for f in CRM_RECORD_SCHEMA.fields if f.name != "attributes"])

# Columns of the denormalised ERP customer profile, in output order.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("AccountNumber", T.StringType()),
        T.StructField("StoreID", T.LongType()),
        T.StructField("BusinessEntityID", T.LongType()),
        T.StructField("PersonType", T.StringType()),
        T.StructField("Title", T.StringType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("MiddleName", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("FullName", T.StringType()),
        T.StructField("EmailAddress", T.StringType()),
        T.StructField("PhoneNumber", T.StringType()),
        T.StructField("PhoneType", T.StringType()),
        T.StructField("AddressLine1", T.StringType()),
        T.StructField("AddressLine2", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("PostalCode", T.StringType()),
        T.StructField("StateProvince", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("TerritoryID", T.LongType()),
        T.StructField("Territory", T.StringType()),
        T.StructField("CountryRegionCode", T.StringType()),
        T.StructField("LastOrderDate", T.TimestampNTZType()),
        T.StructField("FirstOrderDate", T.TimestampNTZType()),
        T.StructField("TotalOrders", T.LongType()),
        T.StructField("ModifiedDate", T.TimestampNTZType()),
        T.StructField("CustomerModifiedDate", T.TimestampNTZType()),
        T.StructField("isSalesLT", T.BooleanType()),
        T.StructField("Source", T.StringType()),
        T.StructField("ExtractedDate", T.TimestampNTZType()),
    ]
)
PROFILE_COLUMNS = PROFILE_SCHEMA.fieldNames()

# The ten columns one profile row is unique on.
PROFILE_KEYS = [
    "CustomerID",
    "BusinessEntityID",
    "EmailAddress",
    "PhoneNumber",
    "PhoneType",
    "AddressLine1",
    "City",
    "StateProvince",
    "Country",
    "Territory",
]

# Phone number type names; the ERP ships the ids without their lookup table.
PHONE_TYPES = {1: "Cell", 2: "Home", 3: "Work"}

# Lead field <- CRM field and lead field <- ERP profile field.
CRM_TO_LEAD = {
    "FirstName": "FirstName",
    "LastName": "LastName",
    "Name": "FullName",
    "Phone": "Phone",
    "MailingStreet": "Address",
    "MailingCity": "City",
    "MailingState": "State",
    "MailingPostalCode": "PostalCode",
    "MailingCountry": "Country",
}
ERP_TO_LEAD = {
    "FirstName": "FirstName",
    "LastName": "LastName",
    "FullName": "FullName",
    "PhoneNumber": "Phone",
    "AddressLine1": "Address",
    "City": "City",
    "StateProvince": "State",
    "PostalCode": "PostalCode",
    "Country": "Country",
}
LEAD_FIELDS = list(CRM_TO_LEAD.values())

# Source labels and the flags that go with them.
SOURCE_CRM = "Salesforce"
SOURCE_ERP = "ERP"
SOURCE_BOTH = "Both"
CRM_FLAG = "isSalesforce"
ERP_FLAG = "isSalesLT"

LEAD_SCHEMA = T.StructType(
    [T.StructField("Email", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in LEAD_FIELDS]
    + [
        T.StructField(CRM_FLAG, T.BooleanType()),
        T.StructField(ERP_FLAG, T.BooleanType()),
        T.StructField("Source", T.StringType()),
        T.StructField("SourceId", T.StringType()),
        T.StructField("CreatedDate", T.TimestampNTZType()),
        T.StructField("ModifiedDate", T.TimestampNTZType()),
    ]
)
LEAD_COLUMNS = LEAD_SCHEMA.fieldNames()

# The Leads target: a generated id plus the lead columns.
TARGET_SCHEMA = T.StructType([T.StructField("LeadID", T.LongType())] + LEAD_SCHEMA.fields)
TARGET_COLUMNS = TARGET_SCHEMA.fieldNames()

# Columns a load overwrites on a matched lead: everything but the id and the key.
LOADED_COLUMNS = [c for c in LEAD_COLUMNS if c != "Email"]

# Maximum length in characters of each text column of the Leads target.
LENGTH_LIMITS = {
    "Email": 255,
    "FirstName": 100,
    "LastName": 100,
    "FullName": 255,
    "Phone": 50,
    "Address": 255,
    "City": 100,
    "State": 100,
    "PostalCode": 20,
    "Country": 100,
    "Source": 20,
    "SourceId": 255,
}

# The columns of the tagged-source union used by the quality reports.
TAGGED_SCHEMA = T.StructType(
    [
        T.StructField("Email", T.StringType()),
        T.StructField("Id", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LEAD_FIELDS]
    + [
        T.StructField("DoNotCall", T.BooleanType()),
        T.StructField(CRM_FLAG, T.BooleanType()),
        T.StructField(ERP_FLAG, T.BooleanType()),
        T.StructField("Source", T.StringType()),
    ]
)
TAGGED_COLUMNS = TAGGED_SCHEMA.fieldNames()

# The ERP tables the profile reads, with the column each is keyed on.
ERP_TABLE_KEYS = {
    "sales_customer": "CustomerID",
    "person_person": "BusinessEntityID",
    "person_email_address": "EmailAddressID",
    "person_phone": "BusinessEntityID",
    "business_entity_address": "BusinessEntityID",
    "person_address": "AddressID",
    "state_province": "StateProvinceID",
    "country_region": "CountryRegionCode",
    "sales_territory": "TerritoryID",
    "sales_order_header": "SalesOrderID",
}
