"""Questions about leads that marketing asks of both sources: who bought, who is one person, where sources disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import UNICODE_WHITESPACE, is_blank, normalize_email
from leadflow.operators.components import connected_components
from leadflow.operators.matching import last_per_key
from leadflow.operators.profile import broadcast_if_small
from leadflow.operators.scoring import class_score
from leadflow.operators.standardize import drop_opt_outs, tag_source
from leadflow.schemas import CRM_FLAG, CRM_RECORD_FIELDS, CRM_TO_LEAD, ERP_TO_LEAD, SOURCE_CRM, SOURCE_ERP
from leadflow.session import materialize


def _digits(column: str | Column) -> Column:
    return F.regexp_replace(column, "[^0-9]", "")


def latest_contacts(records: DataFrame) -> DataFrame:
    """The most recently fetched contact of each normalised email, opted-out contacts left out.

    ``records`` holds every record with its page, the page's fetch time and
    its position there. Of records with the same Id only the latest counts,
    so a contact that opted out or changed its email since does not return
    through an older copy. Records without an Id each count.
    """
    fetched = ["fetched_at", "page_id", "position"]
    columns = [*fetched, *CRM_RECORD_FIELDS]
    has_id = F.coalesce("Id", F.lit("")) != ""
    current = last_per_key(records.where(has_id), "Id", fetched, keep=columns).select(*columns)
    current = current.unionByName(records.where(~has_id).select(*columns))
    contacts = drop_opt_outs(current).where(~is_blank("Email")).withColumn("_email", normalize_email("Email"))
    latest = last_per_key(contacts, "_email", fetched, keep=columns)
    return tag_source(latest.select(*CRM_RECORD_FIELDS), {CRM_FLAG: True}, SOURCE_CRM)


def purchase_scores(leads: DataFrame, profile: DataFrame, orders: DataFrame) -> DataFrame:
    """Each lead's orders, and its scores from 1 to 5 for recency, frequency and money spent.

    A lead's orders are those of every customer with its email, each counted
    once. Orders are summed per customer before they meet the emails, so an
    account with a large share of all orders is one row there. Amounts are
    added as decimals, which makes equal totals equal in any order.
    """
    bought = orders.groupBy("CustomerID").agg(
        F.count("*").alias("order_count"),
        F.max("OrderDate").alias("last_order_date"),
        F.sum(F.col("TotalDue").cast("decimal(24,6)")).alias("total_due"),
    )
    customers = profile.select(normalize_email("EmailAddress").alias("Email"), "CustomerID").distinct()
    per_email = customers.join(bought, "CustomerID").groupBy("Email").agg(
        F.sum("order_count").alias("order_count"),
        F.max("last_order_date").alias("last_order_date"),
        F.round(F.sum("total_due"), 2).cast("double").alias("total_due"),
    )
    scored = materialize(leads.select("Email", "Source").join(per_email, "Email", "left"), "lead-purchases")
    return scored.select(
        "Email",
        "Source",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        "last_order_date",
        "total_due",
        class_score(scored, "last_order_date").alias("recency"),
        class_score(scored, "order_count").alias("frequency"),
        class_score(scored, "total_due").alias("monetary"),
    )


def _comparable(column: str | Column) -> Column:
    """Lower-cased text without outer white space, each inner run of it as one space."""
    return F.regexp_replace(normalize_email(column), f"[{UNICODE_WHITESPACE}]+", " ")


def _codes_by_name(lookup: DataFrame, code: str, name: str) -> DataFrame:
    codes = lookup.groupBy(_comparable("Name").alias(name)).agg(F.collect_set(_comparable(code)).alias(f"{name}_codes"))
    return broadcast_if_small(codes)


def field_conflicts(contacts: DataFrame, profiles: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per email and lead field that both sources fill with different values.

    ``contacts`` and ``profiles`` hold one row per email. Case and the width
    of white space make no difference, nor does anything but the digits of a
    phone; a state or country may be given by its code.
    """
    crm = contacts.select("Email", F.struct(*(F.col(c).alias(lead) for c, lead in CRM_TO_LEAD.items())).alias("crm"))
    erp = profiles.select("Email", F.struct(*(F.col(c).alias(lead) for c, lead in ERP_TO_LEAD.items())).alias("erp"))
    both = crm.join(erp, "Email").withColumns({"state": _comparable("erp.State"), "country": _comparable("erp.Country")})
    both = both.join(_codes_by_name(states, "StateProvinceCode", "state"), "state", "left")
    both = both.join(_codes_by_name(countries, "CountryRegionCode", "country"), "country", "left")

    def conflict(field: str) -> Column:
        a, b = F.col(f"crm.{field}"), F.col(f"erp.{field}")
        same = _digits(a) == _digits(b) if field == "Phone" else _comparable(a) == _comparable(b)
        if field in ("State", "Country"):
            same |= F.coalesce(F.array_contains(f"{field.lower()}_codes", _comparable(a)), F.lit(False))
        row = F.struct(F.lit(field).alias("field"), a.alias("crm_value"), b.alias("erp_value"))
        return F.when(~is_blank(a) & ~is_blank(b) & ~same, row)

    fields = [f for f in CRM_TO_LEAD.values() if f != "FullName"]
    return both.select("Email", F.inline(F.array_compact(F.array(*map(conflict, fields)))))


def person_groups(contacts: DataFrame, profile: DataFrame) -> DataFrame:
    """Contacts and customers with the person each belongs to and how many belong to that person.

    Two of them are one person if they share a last name together with an
    email or a phone's digits, directly or through others. Each shared value
    links its holders to the lowest of them, so a value that many share gives
    one link per holder, never all pairs.
    """

    def links(df: DataFrame, source: str, source_id: Column, email: str, phone: str) -> DataFrame:
        values = F.array(
            F.struct(F.lit("email").alias("kind"), normalize_email(email).alias("value")),
            F.struct(F.lit("phone").alias("kind"), _digits(phone).alias("value")),
        )
        member = F.struct(source_id.alias("SourceId"), F.lit(source).alias("Source"))
        return df.select(member.alias("member"), normalize_email("LastName").alias("name"), F.explode(values).alias("link"))

    crm = links(contacts.where("Id <> ''"), SOURCE_CRM, F.col("Id"), "Email", "Phone")
    erp_id = F.concat(F.lit("ERP-"), F.col("CustomerID").cast("string"))
    erp = links(profile, SOURCE_ERP, erp_id, "EmailAddress", "PhoneNumber")
    found = materialize(crm.unionByName(erp).distinct(), "person-links")
    shared = found.where("name <> '' and link.value <> ''")
    # Written, so that the join stands alone and Spark can split a value that many share.
    lowest = materialize(shared.groupBy("name", "link").agg(F.min("member").alias("neighbour")), "lowest-holders")
    edges = shared.join(lowest, ["name", "link"]).select(F.col("member").alias("node"), "neighbour")
    roots = connected_components(edges).withColumnRenamed("node", "member")
    members = found.select("member").distinct().join(roots, "member", "left")
    members = materialize(members.select("member", F.coalesce("root", "member").alias("person")), "person-members")
    sizes = materialize(members.groupBy("person").agg(F.count("*").alias("members")), "person-sizes")
    return members.join(sizes, "person").select(
        "member.Source", "member.SourceId", F.col("person.SourceId").alias("person_id"), "members"
    )
