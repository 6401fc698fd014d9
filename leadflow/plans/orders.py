"""What orders tell marketing: which lead brought them, and how long customers take to come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.text import is_blank, normalize_email
from leadflow.session import materialize


def leads_of_customers(leads: DataFrame, customers: DataFrame, emails: DataFrame) -> DataFrame:
    """(CustomerID, CreatedDate, LeadID, Source): the stored leads with an email of the customer's person."""
    known = emails.where(~is_blank("EmailAddress")).select(F.col("BusinessEntityID").alias("PersonID"), normalize_email("EmailAddress").alias("_email"))
    stored = leads.select(F.col("CreatedDate").cast("timestamp_ntz").alias("CreatedDate"), "LeadID", "Source", normalize_email("Email").alias("_email"))
    persons = stored.join(known, "_email").select("PersonID", "CreatedDate", "LeadID", "Source").distinct()
    return customers.select("CustomerID", "PersonID").join(persons, "PersonID").drop("PersonID").distinct()


def attribute_orders(orders: DataFrame, customer_leads: DataFrame) -> DataFrame:
    """Each order with the customer's latest lead at that time, and the whole days since then; NULL without one.

    Of leads created at the same time the highest LeadID counts. Orders and
    leads are put in one row of time, in which each order takes the last lead
    before it. Every customer's time is cut into months that are worked on
    apart, so an account with a large share of all orders fills no task; each
    month starts with the last lead of those before it.
    """
    lead = F.struct("CreatedDate", "LeadID", "Source")
    columns = ("SalesOrderID", "CustomerID", "OrderDate", "TotalDue")
    events = (
        orders.select(*columns, F.col("OrderDate").alias("time"))
        .unionByName(
            customer_leads.where(F.col("CreatedDate").isNotNull()).select("CustomerID", F.col("CreatedDate").alias("time"), lead.alias("lead")),
            allowMissingColumns=True,
        )
        .withColumn("month", F.date_trunc("month", "time"))
    )
    months = events.groupBy("CustomerID", "month").agg(F.max("lead").alias("last"))
    before = Window.partitionBy("CustomerID").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = materialize(months.select("CustomerID", "month", F.max("last").over(before).alias("earlier")), "lead-months")
    # Rows of the same time see each other, so a lead counts from the moment it was created.
    within = F.max("lead").over(Window.partitionBy("CustomerID", "month").orderBy("time"))
    placed = events.withColumn("lead", within).where(F.col("SalesOrderID").isNotNull())
    found = placed.join(months, ["CustomerID", "month"], "left").withColumn("lead", F.coalesce("lead", "earlier"))
    days = F.timestamp_diff("DAY", F.col("lead.CreatedDate"), F.col("OrderDate"))
    return found.select(*columns, "lead.LeadID", "lead.Source", days.cast("bigint").alias("days_as_lead"))


def reorder_curve(orders: DataFrame, until: dt.date) -> DataFrame:
    """How many customers take how many days to order again, counting those who haven't yet.

    Each day on which a customer ordered starts a wait, which ends with the
    next such day or is still open on ``until``. For each length at which a
    wait ended: ``at_risk``, the waits of at least this length, ``reordered``,
    those that ended then, and ``still_waiting``, the share that lasts longer
    by the product-limit estimate, in which open waits count for as long as
    they were watched. Later orders are left out.
    """
    day = F.to_date("OrderDate")
    days = orders.where(day <= F.lit(until)).select("CustomerID", day.alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("CustomerID").orderBy("day"))
    waits = days.withColumn("next", following)
    length = F.date_diff(F.coalesce("next", F.lit(until)), "day").cast("bigint")
    # One row for each length from here on, at most as many as the calendar has days.
    lengths = waits.groupBy(length.alias("days")).agg(F.count("*").alias("waits"), F.count("next").alias("reordered"))
    lengths = lengths.withColumn("at_risk", F.sum("waits").over(Window.orderBy(F.desc("days")))).where("reordered > 0")
    staying = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return lengths.select("days", "at_risk", "reordered", staying.alias("still_waiting"))
