"""What later fetches changed in CRM contacts, reported while pages arrive.

Each micro-batch appends its record occurrences to a log, each with the fields
in which it differs from the contact's occurrence just before it. A page that
arrives late comes between two others; the later one is then appended again,
and its newest entry counts. So the report depends on the pages alone, not on
when they came, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadflow.schemas import CRM_RECORD_FIELDS, CRM_RECORD_SCHEMA
from leadflow.session import new_work_path
from leadflow.sources.crm import page_records
from leadflow.streaming.crm_stream import pages_source, read_page_stream

# The fields that sales staff follow: everything but the id and the CRM's own time of change.
FOLLOWED_FIELDS = [f for f in CRM_RECORD_FIELDS if f not in ("Id", "LastModifiedDate")]

_CONTACT = ", ".join(f"{f}: {CRM_RECORD_SCHEMA[f].dataType.simpleString()}" for f in FOLLOWED_FIELDS)
LOG_SCHEMA = (
    f"Id string, fetched_at timestamp, page_id bigint, position bigint, contact struct<{_CONTACT}>, batch bigint, "
    "changes array<struct<field: string, old_value: string, new_value: string>>"
)


def contact_occurrences(pages: DataFrame) -> DataFrame:
    """Every occurrence of a contact with an Id: where it stands, and its followed fields in one struct."""
    records = page_records(pages).where("Id <> ''")
    return records.select("Id", F.col("fetched_at").cast("timestamp").alias("fetched_at"), "page_id", "position", F.struct(*FOLLOWED_FIELDS).alias("contact"))


def with_previous(occurrences: DataFrame, value: Column) -> DataFrame:
    """``occurrences`` with ``value`` of the same contact's occurrence just before as ``previous``, NULL at the first.

    Occurrences are compared within their page first. Only the last one of
    each page then meets the contact's other pages, so a contact that fills
    many pages puts one row for each of them into a task.
    """
    rows = occurrences.withColumn("_value", value)
    page = Window.partitionBy("Id", "page_id").orderBy("position")
    lasts = rows.groupBy("Id", "page_id").agg(F.max("fetched_at").alias("_time"), F.max_by("_value", "position").alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy("Id").orderBy("_time", "page_id"))
    before_page = lasts.select("Id", "page_id", earlier.alias("_earlier"))
    return (
        rows.withColumn("_within", F.lag("_value").over(page))
        .join(before_page, ["Id", "page_id"])
        .withColumn("previous", F.coalesce("_within", "_earlier"))
        .drop("_value", "_within", "_earlier")
    )


def _changes(old: str, new: str) -> Column:
    """The followed fields in which two contacts differ, with both values as text; none without an old contact."""

    def change(field: str) -> Column:
        a, b = F.col(f"{old}.{field}"), F.col(f"{new}.{field}")
        row = F.struct(F.lit(field).alias("field"), a.cast("string").alias("old_value"), b.cast("string").alias("new_value"))
        return F.when(F.col(old).isNotNull() & ~a.eqNullSafe(b), row)

    return F.array_compact(F.array(*map(change, FOLLOWED_FIELDS)))


def log_changes(pages: DataFrame, log: str, batch: int) -> None:
    """Append the occurrences on ``pages`` to the ``log``, and those of earlier batches that now follow one of them."""
    arrived = contact_occurrences(pages).withColumn("new", F.lit(True))
    known = pages.sparkSession.read.schema(LOG_SCHEMA).parquet(log).where(F.col("batch") < batch).drop("batch", "changes")
    known = known.join(arrived.select("Id").distinct(), "Id", "left_semi").withColumn("new", F.lit(False))
    # A corrected or replayed occurrence is in the log more than once.
    rows = arrived.unionByName(known).dropDuplicates(["Id", "page_id", "position"])
    placed = with_previous(rows, F.struct("contact", "new")).withColumn("old", F.col("previous.contact"))
    touched = placed.where(F.col("new") | F.col("previous.new"))
    columns = ("Id", "fetched_at", "page_id", "position", "contact", F.lit(batch).cast("bigint").alias("batch"), _changes("old", "contact").alias("changes"))
    touched.select(*columns).write.mode("append").parquet(log)


def read_changes(spark: SparkSession, log: str) -> DataFrame:
    """One row per occurrence and field that differs from the contact's occurrence before it, as known by now."""
    entries = spark.read.schema(LOG_SCHEMA).parquet(log).groupBy("Id", "page_id", "position")
    return entries.agg(F.max_by("changes", "batch").alias("changes")).select("Id", "page_id", "position", F.inline("changes"))


def contact_changes_stream(
    spark: SparkSession,
    source: str,
    log: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Follow the pages landing in ``source``; the ``log`` belongs to the checkpoint and is kept with it."""
    # Lets the log be read before the first batch has come.
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(log)
    pages = read_page_stream(spark, source, max_files_per_trigger, file_pattern)
    writer = pages.writeStream.foreachBatch(lambda batch, number: log_changes(batch, log, number)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def contact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All changes in the folder's saved pages, read as a stream that is stopped and resumed from its checkpoint."""
    log, checkpoint = new_work_path(spark, "contact-changes"), new_work_path(spark, "contact-changes-checkpoint")
    for _ in range(2):
        contact_changes_stream(spark, log=log, checkpoint=checkpoint, **pages_source(spark, folder)).awaitTermination()
    return read_changes(spark, log)
