"""Saved CRM contact query pages.

The CRM answers a contact query in pages of up to 2,000 records; each saved
page keeps its records as an array of structs. These readers flatten the
records without ever moving a page through the driver: ``inline`` and
``posexplode`` run inside the scan's tasks. The wanted fields are taken out
of the array first (``records.Email`` is the array of every record's email)
and zipped back together, which lets the parquet scan read only those
fields of the nested records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.schemas import CRM_PAGE_SCHEMA, CRM_RECORD_FIELDS, CRM_RECORD_SCHEMA


def read_crm_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages stored as a parquet table, read with the declared schema."""
    return spark.read.schema(CRM_PAGE_SCHEMA).parquet(path)


def read_crm_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw query responses landed as JSON files, one response per file.

    A response is an object with a ``records`` array; a response without one
    contributes no records. Missing page fields read as NULL. A response that
    was cut short fails the read, with an error that names its file.
    """
    return spark.read.schema(CRM_PAGE_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path)


def _records(fields: list[str]):
    return F.arrays_zip(*[F.col(f"records.{f}").alias(f) for f in fields])


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record occurrence, with its page and 0-based position.

    Nothing is filtered or deduplicated: re-fetched pages repeat records.
    """
    return pages.select(
        "page_id",
        "fetched_at",
        F.posexplode(_records(CRM_RECORD_FIELDS)).alias("position", "record"),
    ).select(
        "page_id",
        "fetched_at",
        F.col("position").cast("bigint").alias("position"),
        *[F.col(f"record.{f}").alias(f) for f in CRM_RECORD_FIELDS],
    )


def contact_records(pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The contact fields of every record, with the attributes entry dropped."""
    fields = list(fields or CRM_RECORD_FIELDS)
    unknown = [f for f in fields if f not in CRM_RECORD_SCHEMA.fieldNames()]
    if unknown:
        raise ValueError(f"unknown contact fields: {unknown}")
    return pages.select(F.inline(_records(fields)))
