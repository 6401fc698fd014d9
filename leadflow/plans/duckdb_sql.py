"""Independent SQL statements of what the table jobs compute, for DuckDB.

Each constant is one query over views named like the input tables. Those that
build on ERP customers also read the view ``erp_customer_profile``, which holds
the rows of the job of that name; that job has tests with rows worked out by
hand instead. The statements are written from the job's definition, not from
its Spark plan: first rows come from ``row_number()`` windows, and set
relations use plain joins. The tests run them next to the Spark jobs and
compare the rows.

The constants are assembled from shared fragments at import time; each is a
complete statement.
"""

from __future__ import annotations

# Unicode white space as an RE2 class: tab to carriage return, information
# separators, next line and every space, line and paragraph separator.
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def _lower(expr: str) -> str:
    # DuckDB's lower maps every capital sigma to the medial form; Unicode
    # default case mapping uses the final form after a letter at word end.
    # Full stops, colons, apostrophes and combining marks between letters are
    # skipped when looking for the letters around the sigma.
    ign = r"[.:\x{27}\p{Mn}]"
    return (
        f"regexp_replace(lower({expr}), '(\\p{{L}}{ign}*)σ({ign}*(?:[^\\p{{L}}.:\\x{{27}}\\p{{Mn}}]|$))', "
        "'\\1ς\\2', 'g')"
    )


def _norm(expr: str) -> str:
    return _lower(f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')")


def _is_blank(expr: str) -> str:
    return f"coalesce(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g'), '') = ''"


_RECORD_FIELDS = [
    "Id", "FirstName", "LastName", "Name", "Email", "Phone", "MailingStreet", "MailingCity", "MailingState",
    "MailingPostalCode", "MailingCountry", "Title", "DoNotCall", "LastModifiedDate",
]
_PROFILE_FIELDS = [
    "CustomerID", "AccountNumber", "StoreID", "BusinessEntityID", "PersonType", "Title", "FirstName", "MiddleName",
    "LastName", "FullName", "EmailAddress", "PhoneNumber", "PhoneType", "AddressLine1", "AddressLine2", "City",
    "PostalCode", "StateProvince", "Country", "TerritoryID", "Territory", "CountryRegionCode", "LastOrderDate",
    "FirstOrderDate", "TotalOrders", "ModifiedDate", "CustomerModifiedDate", "isSalesLT", "Source", "ExtractedDate",
]
_LEAD_FIELDS = ["FirstName", "LastName", "FullName", "Phone", "Address", "City", "State", "PostalCode", "Country"]
_CRM_MAP = dict(zip(_LEAD_FIELDS, ["FirstName", "LastName", "Name", "Phone", "MailingStreet", "MailingCity", "MailingState", "MailingPostalCode", "MailingCountry"]))
_ERP_MAP = dict(zip(_LEAD_FIELDS, ["FirstName", "LastName", "FullName", "PhoneNumber", "AddressLine1", "City", "StateProvince", "PostalCode", "Country"]))
_RUN = "TIMESTAMP '2026-01-02 00:00:00'"

_ALL_RECORDS = "SELECT " + ", ".join(f"r.{f} AS {f}" for f in _RECORD_FIELDS) + " FROM (SELECT unnest(records) AS r FROM crm_contact_pages)"

CRM_CONTACTS_SQL = (
    "SELECT " + ", ".join(_RECORD_FIELDS) + ", true AS isSalesforce, 'Salesforce' AS Source "
    f"FROM ({_ALL_RECORDS}) WHERE DoNotCall IS DISTINCT FROM true"
)

CRM_PAGE_RECORDS_SQL = (
    "SELECT page_id, fetched_at, CAST(pos - 1 AS BIGINT) AS position, "
    + ", ".join(f"r.{f} AS {f}" for f in _RECORD_FIELDS)
    + " FROM (SELECT page_id, fetched_at, generate_subscripts(records, 1) AS pos, unnest(records) AS r FROM crm_contact_pages)"
)

_PROFILE_KEYS = "CustomerID, BusinessEntityID, EmailAddress, PhoneNumber, PhoneType, AddressLine1, City, StateProvince, Country, Territory"
_TRUE_ORDERS = "(SELECT CAST(count(DISTINCT SalesOrderID) AS BIGINT) FROM sales_order_header o WHERE o.CustomerID = p.CustomerID)"

ERP_PROFILE_EXACT_ORDERS_SQL = f"""
SELECT {_PROFILE_KEYS}, LastOrderDate, FirstOrderDate, {_TRUE_ORDERS} AS TotalOrders FROM erp_customer_profile p
"""

ORDER_COUNT_INFLATION_SQL = f"""
SELECT CustomerID, BusinessEntityID, EmailAddress, PhoneNumber, AddressLine1, TotalOrders AS profile_orders,
       {_TRUE_ORDERS} AS true_orders
FROM erp_customer_profile p WHERE profile_orders <> true_orders
"""

CUSTOMER_ORDER_HISTORY_SQL = """
SELECT c.CustomerID, CAST(count(o.SalesOrderID) AS BIGINT) AS order_count, min(o.OrderDate) AS first_order_date,
       max(o.OrderDate) AS last_order_date, sum(o.TotalDue) AS total_due
FROM sales_customer c LEFT JOIN sales_order_header o ON o.CustomerID = c.CustomerID
GROUP BY c.CustomerID
"""

CUSTOMERS_WITHOUT_PERSON_SQL = """
SELECT CustomerID, StoreID, AccountNumber FROM sales_customer c
WHERE c.PersonID IS NULL OR NOT EXISTS (SELECT 1 FROM person_person p WHERE p.BusinessEntityID = c.PersonID)
"""

ERP_SHARED_EMAILS_SQL = f"""
SELECT Email, CAST(count(DISTINCT BusinessEntityID) AS BIGINT) AS persons, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT {_norm("EmailAddress")} AS Email, BusinessEntityID FROM person_email_address)
WHERE coalesce(Email, '') <> ''
GROUP BY Email HAVING count(DISTINCT BusinessEntityID) >= 2
"""

PROFILE_COMPLETENESS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(EmailAddress) AS BIGINT) AS with_email,
       CAST(count(PhoneNumber) AS BIGINT) AS with_phone, CAST(count(AddressLine1) AS BIGINT) AS with_address
FROM erp_customer_profile
"""

_CRM_ORDER = ", ".join(f"{f} ASC NULLS LAST" for f in _RECORD_FIELDS)
_ERP_ORDER = ", ".join(
    f"{f} ASC NULLS LAST"
    for f in ["CustomerID", "PhoneNumber", "AddressLine1"]
    + [f for f in _PROFILE_FIELDS if f not in ("CustomerID", "PhoneNumber", "AddressLine1")]
)

_CRM_FIRST = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY {_CRM_ORDER}) AS rn
  FROM (SELECT *, {_norm("Email")} AS k FROM ({CRM_CONTACTS_SQL})) WHERE coalesce(k, '') <> ''
) WHERE rn = 1
"""


def _erp_first(normalize: bool) -> str:
    key = _norm("EmailAddress") if normalize else "EmailAddress"
    keep = "coalesce(k, '') <> ''" if normalize else f"NOT ({_is_blank('EmailAddress')})"
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY {_ERP_ORDER}) AS rn
  FROM (SELECT *, {key} AS k FROM erp_customer_profile) WHERE {keep}
) WHERE rn = 1
"""


def _field(lead: str) -> str:
    c, e = f"c.{_CRM_MAP[lead]}", f"e.{_ERP_MAP[lead]}"
    return (
        f"CASE WHEN c.k IS NOT NULL AND e.k IS NOT NULL THEN "
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN {e} ELSE {c} END "
        f"WHEN c.k IS NOT NULL THEN {c} ELSE {e} END AS {lead}"
    )


def _unified(crm_first: str, erp_first: str) -> str:
    fields = ",\n       ".join(_field(f) for f in _LEAD_FIELDS)
    return f"""
SELECT coalesce(c.k, e.k) AS Email,
       {fields},
       c.k IS NOT NULL AS isSalesforce, e.k IS NOT NULL AS isSalesLT,
       CASE WHEN c.k IS NOT NULL AND e.k IS NOT NULL THEN 'Both' WHEN c.k IS NOT NULL THEN 'Salesforce' ELSE 'ERP' END AS Source,
       CASE WHEN c.k IS NOT NULL AND coalesce(c.Id, '') <> '' THEN c.Id
            WHEN e.k IS NOT NULL AND e.CustomerID IS NOT NULL AND e.CustomerID <> 0 THEN 'ERP-' || CAST(e.CustomerID AS VARCHAR)
       END AS SourceId,
       {_RUN} AS CreatedDate, {_RUN} AS ModifiedDate
FROM ({crm_first}) c FULL OUTER JOIN ({erp_first}) e ON c.k = e.k
"""


UNIFIED_LEADS_SQL = _unified(_CRM_FIRST, _erp_first(True))
UNIFIED_LEADS_STORED_ERP_EMAILS_SQL = _unified(_CRM_FIRST, _erp_first(False))
UNIFIED_LEADS_CRM_ONLY_SQL = _unified(_CRM_FIRST, f"SELECT * FROM ({_erp_first(True)}) WHERE false")
UNIFIED_LEADS_ERP_ONLY_SQL = _unified(f"SELECT * FROM ({_CRM_FIRST}) WHERE false", _erp_first(True))

_OPTED_OUT = f"SELECT DISTINCT {_norm('Email')} AS Email FROM ({_ALL_RECORDS}) WHERE DoNotCall = true"

UNIFIED_LEADS_SUPPRESS_OPT_OUTS_SQL = f"""
SELECT * FROM ({UNIFIED_LEADS_SQL}) u WHERE u.Email NOT IN (SELECT Email FROM ({_OPTED_OUT}) WHERE Email IS NOT NULL)
"""

UNIFIED_LEADS_EXPORT_SQL = f"""
SELECT * REPLACE (strftime(CreatedDate, '%Y-%m-%d %H:%M:%S') AS CreatedDate, strftime(ModifiedDate, '%Y-%m-%d %H:%M:%S') AS ModifiedDate)
FROM ({UNIFIED_LEADS_SQL})
"""

FIRST_CONTACT_PER_EMAIL_SQL = (
    "SELECT k AS Email, " + ", ".join(f for f in _RECORD_FIELDS if f != "Email") + f" FROM ({_CRM_FIRST})"
)

FIRST_PROFILE_PER_EMAIL_SQL = f"""
SELECT k AS Email, CustomerID, BusinessEntityID, FirstName, LastName, FullName, PhoneNumber, PhoneType,
       AddressLine1, City, StateProvince, PostalCode, Country, TotalOrders
FROM ({_erp_first(True)})
"""

_CRM_KEYS = f"SELECT DISTINCT {_norm('Email')} AS k FROM ({CRM_CONTACTS_SQL})"
_ERP_KEYS = f"SELECT DISTINCT {_norm('EmailAddress')} AS k FROM erp_customer_profile"

SOURCE_OVERLAP_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE c.k IS NOT NULL AND e.k IS NOT NULL) AS BIGINT) AS in_both,
       CAST(count(*) FILTER (WHERE e.k IS NULL) AS BIGINT) AS crm_only,
       CAST(count(*) FILTER (WHERE c.k IS NULL) AS BIGINT) AS erp_only
FROM (SELECT k FROM ({_CRM_KEYS}) WHERE coalesce(k, '') <> '') c
FULL OUTER JOIN (SELECT k FROM ({_ERP_KEYS}) WHERE coalesce(k, '') <> '') e ON c.k = e.k
"""

COMMON_EMAILS_SQL = f"""
SELECT c.k AS Email FROM ({_CRM_KEYS}) c JOIN ({_ERP_KEYS}) e ON c.k = e.k WHERE coalesce(c.k, '') <> ''
"""

EXCLUSIVE_EMAILS_SQL = f"""
SELECT coalesce(c.k, e.k) AS Email, CASE WHEN e.k IS NULL THEN 'Salesforce' ELSE 'ERP' END AS side
FROM (SELECT k FROM ({_CRM_KEYS}) WHERE coalesce(k, '') <> '') c
FULL OUTER JOIN (SELECT k FROM ({_ERP_KEYS}) WHERE coalesce(k, '') <> '') e ON c.k = e.k
WHERE c.k IS NULL OR e.k IS NULL
"""

TAGGED_SOURCES_SQL = f"""
SELECT Email, Id, CAST(NULL AS BIGINT) AS CustomerID, FirstName, LastName, Name AS FullName, Phone,
       MailingStreet AS Address, MailingCity AS City, MailingState AS State, MailingPostalCode AS PostalCode,
       MailingCountry AS Country, DoNotCall, true AS isSalesforce, CAST(NULL AS BOOLEAN) AS isSalesLT,
       'Salesforce' AS Source
FROM ({_ALL_RECORDS})
UNION ALL
SELECT EmailAddress, NULL, CustomerID, FirstName, LastName, FullName, PhoneNumber, AddressLine1, City,
       StateProvince, PostalCode, Country, NULL, NULL, true, 'ERP'
FROM erp_customer_profile
"""

_TAGGED_ORDER = "Id ASC NULLS LAST, CustomerID ASC NULLS LAST, " + ", ".join(
    f"{f} ASC NULLS LAST" for f in _LEAD_FIELDS + ["DoNotCall", "isSalesforce", "isSalesLT", "Source"]
)

DEDUP_BY_PRIORITY_SQL = f"""
SELECT Email, Id, CustomerID, FirstName, LastName, FullName, Phone, Address, City, State, PostalCode, Country,
       DoNotCall, isSalesforce, isSalesLT, Source
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Email
    ORDER BY CASE Source WHEN 'Both' THEN 1 WHEN 'Salesforce' THEN 2 ELSE 3 END, {_TAGGED_ORDER}) AS rn
  FROM (SELECT * REPLACE ({_norm("Email")} AS Email) FROM ({TAGGED_SOURCES_SQL})) WHERE coalesce(Email, '') <> ''
) WHERE rn = 1
"""

BLANK_EMAIL_REJECTS_SQL = f"""
SELECT 'Salesforce' AS Source, Id, CAST(NULL AS BIGINT) AS CustomerID, Email AS raw_email
FROM ({CRM_CONTACTS_SQL}) WHERE {_is_blank("Email")}
UNION ALL
SELECT 'ERP', NULL, CustomerID, EmailAddress FROM erp_customer_profile WHERE {_is_blank("EmailAddress")}
"""

EMAIL_DUPLICATE_COUNTS_SQL = f"""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS involved
FROM (SELECT Email, count(*) AS n FROM ({TAGGED_SOURCES_SQL}) GROUP BY Email)
"""

DUPLICATE_EMAILS_SQL = f"""
SELECT Email, CAST(count(*) AS BIGINT) AS count FROM ({TAGGED_SOURCES_SQL}) GROUP BY Email HAVING count(*) > 1
"""

SAMPLE_DUPLICATE_EMAILS_SQL = f"""
SELECT * FROM ({DUPLICATE_EMAILS_SQL}) ORDER BY Email ASC NULLS LAST LIMIT 5
"""

SAMPLE_DUPLICATE_ROWS_SQL = f"""
SELECT Email, CAST(rn AS BIGINT) AS rank, CustomerID, Id, FirstName, LastName, isSalesLT, Source FROM (
  SELECT t.*, row_number() OVER (PARTITION BY t.Email ORDER BY {_TAGGED_ORDER}) AS rn
  FROM ({TAGGED_SOURCES_SQL}) t JOIN ({SAMPLE_DUPLICATE_EMAILS_SQL}) s ON t.Email = s.Email
) WHERE rn <= 2
"""

MISSING_CRITICAL_FIELDS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE Email IS NULL) AS BIGINT) AS email_nulls,
       CAST(count(*) FILTER (WHERE isSalesforce IS NULL) AS BIGINT) AS salesforce_flag_nulls,
       CAST(count(*) FILTER (WHERE isSalesLT IS NULL) AS BIGINT) AS saleslt_flag_nulls
FROM ({TAGGED_SOURCES_SQL})
"""

OPT_OUT_COUNT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE DoNotCall = true) AS BIGINT) AS opted_out FROM ({TAGGED_SOURCES_SQL})
"""

LEAD_SOURCE_DISTRIBUTION_SQL = """
SELECT Source, CAST(count(*) AS BIGINT) AS count,
       round_even(CAST(count(*) AS DOUBLE) * 100.0 / CAST((SELECT count(*) FROM warehouse_leads) AS DOUBLE), 2) AS percent
FROM warehouse_leads WHERE Source IS NOT NULL GROUP BY Source
"""

LEAD_FLAG_BREAKDOWN_SQL = """
SELECT CAST(count(*) FILTER (WHERE isSalesforce IS TRUE AND isSalesLT IS TRUE) AS BIGINT) AS both,
       CAST(count(*) FILTER (WHERE isSalesforce IS TRUE AND isSalesLT IS NOT TRUE) AS BIGINT) AS crm_only,
       CAST(count(*) FILTER (WHERE isSalesforce IS NOT TRUE AND isSalesLT IS TRUE) AS BIGINT) AS erp_only
FROM warehouse_leads
"""

WAREHOUSE_LEAD_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_leads,
       CAST(count(*) FILTER (WHERE lower(Source) = 'both') AS BIGINT) AS both_count,
       CAST(count(*) FILTER (WHERE lower(Source) = 'salesforce') AS BIGINT) AS salesforce_count,
       CAST(count(*) FILTER (WHERE lower(Source) = 'erp') AS BIGINT) AS erp_count
FROM warehouse_leads
"""

INCONSISTENT_SOURCE_LABELS_SQL = """
SELECT CAST(count(*) FILTER (WHERE expected IS NOT NULL AND position(expected IN lower(coalesce(Source, ''))) = 0) AS BIGINT) AS inconsistent
FROM (SELECT Source,
             CASE WHEN isSalesforce IS TRUE AND isSalesLT IS TRUE THEN 'both'
                  WHEN isSalesforce IS TRUE THEN 'salesforce'
                  WHEN isSalesLT IS TRUE THEN 'erp' END AS expected
      FROM warehouse_leads)
"""

OPTED_OUT_LEADS_IN_WAREHOUSE_SQL = f"""
SELECT LeadID, Email, Source FROM warehouse_leads w
WHERE {_lower('w.Email')} IN (SELECT Email FROM ({_OPTED_OUT}) WHERE Email IS NOT NULL)
"""

ASSIGN_LEAD_IDS_SQL = f"""
SELECT Email, CAST((SELECT coalesce(max(LeadID), 0) FROM warehouse_leads) + row_number() OVER (ORDER BY Email) AS BIGINT) AS LeadID
FROM ({UNIFIED_LEADS_SQL}) u
WHERE NOT EXISTS (SELECT 1 FROM warehouse_leads w WHERE {_lower('w.Email')} = u.Email)
"""

_LOADED = ["FirstName", "LastName", "FullName", "Phone", "Address", "City", "State", "PostalCode", "Country",
           "isSalesforce", "isSalesLT", "Source", "SourceId", "CreatedDate", "ModifiedDate"]
_CHANGED = " OR ".join(f"u.{c} IS DISTINCT FROM w.{c}" for c in _LOADED)

UPSERT_PREVIEW_SQL = f"""
SELECT u.Email,
       CASE WHEN w.LeadID IS NULL THEN 'insert' WHEN {_CHANGED} THEN 'update' ELSE 'unchanged' END AS action,
       coalesce(w.LeadID, n.LeadID) AS LeadID,
       CAST(CASE WHEN w.LeadID IS NULL THEN 1 WHEN {_CHANGED} THEN 2 ELSE 0 END AS BIGINT) AS affected
FROM ({UNIFIED_LEADS_SQL}) u
LEFT JOIN warehouse_leads w ON {_lower('w.Email')} = u.Email
LEFT JOIN ({ASSIGN_LEAD_IDS_SQL}) n ON n.Email = u.Email
"""


def _upserted(created: str) -> str:
    sets = ", ".join(
        (f"{created} AS CreatedDate" if c == "CreatedDate" else f"u.{c} AS {c}") for c in _LOADED
    )
    return f"""
SELECT w.LeadID, w.Email, {sets}
FROM warehouse_leads w JOIN ({UNIFIED_LEADS_SQL}) u ON {_lower('w.Email')} = u.Email
UNION ALL
SELECT w.* FROM warehouse_leads w WHERE {_lower('w.Email')} NOT IN (SELECT Email FROM ({UNIFIED_LEADS_SQL}))
UNION ALL
SELECT n.LeadID, u.Email, {", ".join(f"u.{c}" for c in _LOADED)}
FROM ({UNIFIED_LEADS_SQL}) u JOIN ({ASSIGN_LEAD_IDS_SQL}) n ON n.Email = u.Email
"""


UPSERTED_LEADS_TARGET_SQL = _upserted("u.CreatedDate")
UPSERTED_LEADS_PRESERVE_CREATED_SQL = _upserted("w.CreatedDate")

LOADED_INTO_EMPTY_TARGET_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Email) AS BIGINT) AS LeadID, * FROM ({UNIFIED_LEADS_SQL})
"""

LOAD_STATISTICS_SQL = f"""
SELECT 'success' AS status, CAST(NULL AS VARCHAR) AS message,
       (SELECT CAST(count(*) AS BIGINT) FROM ({UNIFIED_LEADS_SQL})) AS records_processed,
       (SELECT CAST(count(*) AS BIGINT) FROM ({BLANK_EMAIL_REJECTS_SQL})) AS records_skipped,
       (SELECT CAST(sum(affected) AS BIGINT) FROM ({UPSERT_PREVIEW_SQL})) AS records_affected,
       CAST(count(*) AS BIGINT) AS total_leads,
       CAST(count(*) FILTER (WHERE lower(Source) = 'both') AS BIGINT) AS both_count,
       CAST(count(*) FILTER (WHERE lower(Source) = 'salesforce') AS BIGINT) AS salesforce_count,
       CAST(count(*) FILTER (WHERE lower(Source) = 'erp') AS BIGINT) AS erp_count
FROM ({UPSERTED_LEADS_TARGET_SQL})
"""

VALIDATE_LEADS_SQL = f"""
WITH u AS ({UNIFIED_LEADS_SQL}),
n AS (SELECT count(*) AS total FROM u),
k AS (SELECT Email, count(*) AS c FROM u GROUP BY Email)
SELECT 'source_distribution' AS "check", Source AS subject, CAST(count(*) AS BIGINT) AS count,
       round_even(CAST(count(*) AS DOUBLE) * 100.0 / CAST((SELECT total FROM n) AS DOUBLE), 2) AS percent
FROM u WHERE Source IS NOT NULL GROUP BY Source
UNION ALL SELECT 'flag_breakdown', 'both', CAST(count(*) FILTER (WHERE isSalesforce IS TRUE AND isSalesLT IS TRUE) AS BIGINT), NULL FROM u
UNION ALL SELECT 'flag_breakdown', 'crm_only', CAST(count(*) FILTER (WHERE isSalesforce IS TRUE AND isSalesLT IS NOT TRUE) AS BIGINT), NULL FROM u
UNION ALL SELECT 'flag_breakdown', 'erp_only', CAST(count(*) FILTER (WHERE isSalesforce IS NOT TRUE AND isSalesLT IS TRUE) AS BIGINT), NULL FROM u
UNION ALL SELECT 'duplicates', 'surplus', CAST(coalesce(sum(c - 1), 0) AS BIGINT), NULL FROM k
UNION ALL SELECT 'duplicates', 'involved', CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT), NULL FROM k
UNION ALL SELECT 'duplicate_email', Email, CAST(c AS BIGINT), NULL FROM k WHERE c > 1
UNION ALL SELECT 'missing', 'Email', CAST(count(*) FILTER (WHERE Email IS NULL) AS BIGINT), NULL FROM u
UNION ALL SELECT 'missing', 'isSalesforce', CAST(count(*) FILTER (WHERE isSalesforce IS NULL) AS BIGINT), NULL FROM u
UNION ALL SELECT 'missing', 'isSalesLT', CAST(count(*) FILTER (WHERE isSalesLT IS NULL) AS BIGINT), NULL FROM u
UNION ALL SELECT 'inconsistent', 'Source', CAST(count(*) FILTER (WHERE
    (isSalesforce IS TRUE AND isSalesLT IS TRUE AND position('both' IN lower(coalesce(Source, ''))) = 0)
 OR (isSalesforce IS TRUE AND isSalesLT IS NOT TRUE AND position('salesforce' IN lower(coalesce(Source, ''))) = 0)
 OR (isSalesforce IS NOT TRUE AND isSalesLT IS TRUE AND position('erp' IN lower(coalesce(Source, ''))) = 0)) AS BIGINT), NULL FROM u
UNION ALL SELECT 'verdict', 'passed', CAST(1 AS BIGINT), NULL
"""

CRM_CONTACT_LATEST_RECORD_SQL = (
    "SELECT Id, page_id, fetched_at, position, "
    + ", ".join(f for f in _RECORD_FIELDS if f != "Id")
    + f" FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn"
    + f" FROM ({CRM_PAGE_RECORDS_SQL}) WHERE Id IS NOT NULL) WHERE rn = 1"
)

_ALL_SOURCE_KEYS = f"""
SELECT {_norm("Email")} AS k FROM ({_ALL_RECORDS})
UNION ALL
SELECT {_norm("EmailAddress")} FROM erp_customer_profile
"""

LEADS_NOT_IN_SOURCES_SQL = f"""
SELECT LeadID, Email, Source, CreatedDate FROM warehouse_leads w
WHERE NOT EXISTS (SELECT 1 FROM ({_ALL_SOURCE_KEYS}) s WHERE coalesce(s.k, '') <> '' AND s.k = {_lower('w.Email')})
"""

_CHANGE_COLUMNS = _LEAD_FIELDS + ["isSalesforce", "isSalesLT", "Source", "SourceId"]

LEAD_FIELD_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT u.Email, w.LeadID, '{c}' AS "column", CAST(w.{c} AS VARCHAR) AS old_value, CAST(u.{c} AS VARCHAR) AS new_value
FROM ({UNIFIED_LEADS_SQL}) u JOIN warehouse_leads w ON {_lower('w.Email')} = u.Email
WHERE w.{c} IS DISTINCT FROM u.{c}"""
    for c in _CHANGE_COLUMNS
)

_FETCHED = "fetched_at DESC, page_id DESC, position DESC"
_LATEST_CONTACT = f"""
SELECT *, {_norm('Email')} AS k
FROM (SELECT * FROM ({CRM_PAGE_RECORDS_SQL})
      QUALIFY coalesce(Id, '') = '' OR row_number() OVER (PARTITION BY Id ORDER BY {_FETCHED}) = 1)
WHERE DoNotCall IS DISTINCT FROM true AND coalesce({_norm('Email')}, '') <> ''
QUALIFY row_number() OVER (PARTITION BY {_norm('Email')} ORDER BY {_FETCHED}) = 1
"""
UNIFIED_LEADS_LATEST_CONTACT_SQL = _unified(_LATEST_CONTACT, _erp_first(True))

_SUPPLIED = ["FirstName", "LastName", "FullName", "Phone", "ModifiedDate"]


def _supplied(matched: str) -> str:
    flags = {"isSalesforce": "false", "isSalesLT": "false"}
    new = ", ".join(f"u.{c}" if c in _SUPPLIED else flags.get(c, "NULL") for c in _LOADED)
    return f"""
SELECT w.LeadID, w.Email, {matched}
FROM warehouse_leads w LEFT JOIN ({UNIFIED_LEADS_SQL}) u ON {_lower('w.Email')} = u.Email
UNION ALL
SELECT n.LeadID, u.Email, {new} FROM ({UNIFIED_LEADS_SQL}) u JOIN ({ASSIGN_LEAD_IDS_SQL}) n ON n.Email = u.Email
"""


LOADED_SUPPLIED_COLUMNS_SQL = _supplied(
    ", ".join(f"CASE WHEN u.Email IS NULL THEN w.{c} ELSE u.{c} END AS {c}" if c in _SUPPLIED else f"w.{c}" for c in _LOADED)
)

_VERSIONED = ", ".join(_CHANGE_COLUMNS)
_VERSION_CHANGED = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _CHANGE_COLUMNS)

LEAD_VERSION_HISTORY_SQL = f"""
WITH a AS ({UPSERTED_LEADS_TARGET_SQL}), b AS (SELECT * FROM warehouse_leads),
changed AS (SELECT a.LeadID, b.LeadID IS NULL AS is_new FROM a LEFT JOIN b ON a.LeadID = b.LeadID WHERE b.LeadID IS NULL OR {_VERSION_CHANGED})
SELECT LeadID, Email, {_VERSIONED}, ModifiedDate AS valid_from,
       CASE WHEN LeadID IN (SELECT LeadID FROM changed) THEN {_RUN} END AS valid_to,
       LeadID NOT IN (SELECT LeadID FROM changed) AS is_current
FROM b
UNION ALL
SELECT LeadID, Email, {_VERSIONED}, {_RUN}, NULL, true FROM a WHERE LeadID IN (SELECT LeadID FROM changed)
"""

LEAD_PURCHASE_SCORES_SQL = f"""
WITH p AS (SELECT DISTINCT {_norm('EmailAddress')} AS Email, CustomerID FROM erp_customer_profile),
o AS (SELECT Email, count(*) AS n, max(OrderDate) AS last, CAST(round(sum(CAST(TotalDue AS DECIMAL(24,6))), 2) AS DOUBLE) AS due
      FROM p JOIN sales_order_header USING (CustomerID) GROUP BY Email),
s AS (SELECT u.Email, n, last, due, count(*) OVER () AS leads, rank() OVER (ORDER BY last) - 1 AS r,
             rank() OVER (ORDER BY n) - 1 AS f, rank() OVER (ORDER BY due) - 1 AS m
      FROM ({UNIFIED_LEADS_SQL}) u JOIN o ON o.Email = u.Email)
SELECT u.Email, u.Source, CAST(coalesce(n, 0) AS BIGINT) AS order_count, last AS last_order_date, due AS total_due,
       1 + 5 * r // leads AS recency, 1 + 5 * f // leads AS frequency, 1 + 5 * m // leads AS monetary
FROM ({UNIFIED_LEADS_SQL}) u LEFT JOIN s ON s.Email = u.Email
"""

ORDER_LEAD_ATTRIBUTION_SQL = f"""
    WITH leads AS (
        SELECT DISTINCT c.CustomerID, w.LeadID, w.Source, w.CreatedDate
        FROM sales_customer c JOIN person_email_address e ON e.BusinessEntityID = c.PersonID
        JOIN warehouse_leads w ON {_norm("w.Email")} = {_norm("e.EmailAddress")}
        WHERE NOT {_is_blank("e.EmailAddress")}
    ), ranked AS (
        SELECT o.SalesOrderID, o.CustomerID, o.OrderDate, o.TotalDue, l.LeadID, l.Source, l.CreatedDate,
            row_number() OVER (PARTITION BY o.SalesOrderID ORDER BY l.CreatedDate DESC NULLS LAST, l.LeadID DESC) AS place
        FROM sales_order_header o LEFT JOIN leads l ON l.CustomerID = o.CustomerID AND l.CreatedDate <= o.OrderDate
    )
    SELECT SalesOrderID, CustomerID, OrderDate, TotalDue, LeadID, Source,
        datesub('day', CreatedDate::TIMESTAMP, OrderDate::TIMESTAMP) AS days_as_lead
    FROM ranked WHERE place = 1
"""

REORDER_CURVE_SQL = """
    WITH days AS (
        SELECT DISTINCT CustomerID, OrderDate::DATE AS day FROM sales_order_header WHERE OrderDate::DATE <= DATE '2026-01-01'
    ), waits AS (
        SELECT min(b.day) IS NOT NULL AS ended, coalesce(min(b.day), DATE '2026-01-01') - a.day AS days
        FROM days a LEFT JOIN days b ON a.CustomerID = b.CustomerID AND a.day < b.day GROUP BY a.CustomerID, a.day
    ), lengths AS (
        SELECT DISTINCT days, (SELECT count(*) FROM waits w WHERE w.days >= x.days) AS at_risk,
            (SELECT count(*) FROM waits w WHERE w.days = x.days AND w.ended) AS reordered
        FROM waits x WHERE ended
    )
    SELECT days, at_risk, reordered,
        (SELECT product(1 - y.reordered / y.at_risk) FROM lengths y WHERE y.days <= x.days) AS still_waiting
    FROM lengths x
"""

_FOLLOWED = [f for f in _RECORD_FIELDS if f not in ("Id", "LastModifiedDate")]
_BEFORE = "OVER (PARTITION BY Id ORDER BY fetched_at, page_id, position)"

CONTACT_CHANGES_SQL = f"""
WITH o AS (
  SELECT *, row_number() {_BEFORE} AS nth, {", ".join(f"lag({f}) {_BEFORE} AS old_{f}" for f in _FOLLOWED)}
  FROM ({CRM_PAGE_RECORDS_SQL}) WHERE Id <> ''
)
""" + " UNION ALL ".join(
    f"SELECT Id, page_id, position, '{f}' AS field, CAST(old_{f} AS VARCHAR) AS old_value, CAST({f} AS VARCHAR) AS new_value "
    f"FROM o WHERE nth > 1 AND {f} IS DISTINCT FROM old_{f}"
    for f in _FOLLOWED
)

_TEXT_COLUMNS = ["Email", *_LEAD_FIELDS, "Source", "SourceId"]
_SPACE = _WS[1:-1]
_PATTERN = (
    f"regexp_replace(regexp_replace(regexp_replace(v, '[^0-9{_SPACE}!-/:-@\\[-`{{-~]+', 'a', 'g'), '[0-9]+', '9', 'g'), '{_WS}+', ' ', 'g')"
)


def _texts(table: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS c, nullif({c}, '') AS v FROM {table}" for c in _TEXT_COLUMNS)


LEAD_DRIFT_REPORT_SQL = f"""
WITH u AS MATERIALIZED ({UNIFIED_LEADS_SQL}),
t AS (SELECT c, v, length(v) AS len, {_PATTERN} AS pattern, old FROM (SELECT *, true AS old FROM ({_texts("warehouse_leads")}) UNION ALL SELECT *, false FROM ({_texts("u")}))),
s AS (SELECT c, count(*) FILTER (old) AS rb, count(*) FILTER (NOT old) AS rn, count(v) FILTER (old) AS b, count(v) FILTER (NOT old) AS n,
      quantile_disc(len, 0.5) FILTER (old) AS lb, quantile_disc(len, 0.5) FILTER (NOT old) AS ln FROM t GROUP BY c),
p AS (SELECT c, sum(abs(pb / b - pn / n)) / 2 AS shift
      FROM (SELECT c, pattern, count(*) FILTER (old) AS pb, count(*) FILTER (NOT old) AS pn FROM t WHERE v IS NOT NULL GROUP BY ALL) JOIN s USING (c)
      WHERE b > 0 AND n > 0 GROUP BY c)
SELECT c AS column_name, b / rb AS filled_before, n / rn AS filled_now, lb AS length_before, ln AS length_now, shift AS pattern_shift,
       abs(b / rb - n / rn) > 0.1 OR coalesce(abs(lb - ln) > 2, false) OR coalesce(shift > 0.2, false) AS drifted
FROM s LEFT JOIN p USING (c)
"""

PERSONAL_DATA_INDEX_SQL = f"""
WITH p AS (SELECT DISTINCT {_norm("EmailAddress")} AS Email, BusinessEntityID AS id FROM person_email_address),
r AS (
  SELECT {_norm("Email")} AS Email, 'crm_contact_pages' AS table_name, page_id || ':' || position AS record FROM ({CRM_PAGE_RECORDS_SQL})
  UNION SELECT {_norm("Email")}, 'warehouse_leads', CAST(LeadID AS VARCHAR) FROM warehouse_leads
  UNION SELECT {_norm("EmailAddress")}, 'person_email_address', CAST(EmailAddressID AS VARCHAR) FROM person_email_address
  UNION SELECT Email, 'person_person', CAST(id AS VARCHAR) FROM p JOIN person_person t ON t.BusinessEntityID = id
  UNION SELECT Email, 'person_phone', id || ':' || PhoneNumberTypeID || ':' || PhoneNumber FROM p JOIN person_phone t ON t.BusinessEntityID = id
  UNION SELECT Email, 'business_entity_address', id || ':' || AddressID || ':' || AddressTypeID FROM p JOIN business_entity_address t ON t.BusinessEntityID = id
  UNION SELECT Email, 'person_address', CAST(a.AddressID AS VARCHAR)
        FROM p JOIN business_entity_address t ON t.BusinessEntityID = id JOIN person_address a ON a.AddressID = t.AddressID
  UNION SELECT Email, 'sales_customer', CAST(CustomerID AS VARCHAR) FROM p JOIN sales_customer c ON c.PersonID = id
  UNION SELECT Email, 'sales_order_header', CAST(SalesOrderID AS VARCHAR)
        FROM p JOIN sales_customer c ON c.PersonID = id JOIN sales_order_header o ON o.CustomerID = c.CustomerID
)
SELECT * FROM r WHERE coalesce(Email, '') <> ''
"""
