"""CRM contact pages as a stream.

Saved response pages land as parquet files in a folder. A Structured
Streaming file source picks them up in whatever order and batches they
arrive; the progress (which files were read) lives in the checkpoint, so a
stopped query resumes exactly where it left off.

* ``contacts_stream`` applies the batch extract to the stream: flatten the
  records, drop opt-outs, tag as CRM. The parquet file sink commits each
  micro-batch through its own log, so every batch is written exactly once.
* ``upsert_contacts_stream`` appends the leads of each micro-batch to a folder
  of changes with ``foreachBatch``, and upserts them into the Leads table every
  few batches. A replayed batch appends and upserts identical rows, which
  changes nothing, so replays after a failure are harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadflow.operators.matching import first_per_key, last_per_key
from leadflow.plans.extract import crm_contact_extract, erp_customer_profile
from leadflow.plans.load import load_leads
from leadflow.plans.unify import ERP_FIRST_ORDER, keyed_crm, keyed_erp, unify_leads
from leadflow.schemas import CRM_FLAG, CRM_PAGE_SCHEMA, LEAD_SCHEMA
from leadflow.session import new_work_path
from leadflow.sources.leads_table import LeadsTable
from leadflow.sources.tables import ErpTables

# Pinned run time of the registered stream jobs, as for the batch jobs.
RUN_AS_OF = dt.datetime(2026, 1, 2, 0, 0, 0)

# A lead as a micro-batch leaves it, with the number of the batch.
CHANGE_SCHEMA = T.StructType([*LEAD_SCHEMA.fields, T.StructField("batch", T.LongType())])

# File name of the saved pages among a folder's tables.
PAGES_FILE = "crm_contact_pages.parquet"


def read_page_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_pattern: str | None = None
) -> DataFrame:
    """Pages landing in the folder ``path`` (parquet), read with the declared
    schema; ``file_pattern`` keeps only matching file names."""
    reader = spark.readStream.schema(CRM_PAGE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def contacts_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start the extract stream from the ``source`` folder into a parquet folder."""
    pages = read_page_stream(spark, source, max_files_per_trigger, file_pattern)
    writer = (
        crm_contact_extract(pages)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_changes(changes: DataFrame, table: LeadsTable, merge_every: int, last_batch: int | None = None) -> None:
    """Upsert the ``changes`` of one group of ``merge_every`` batches into the Leads table.

    The group ends with ``last_batch``. Without it, the newest group is merged,
    complete or not, which a stream that has ended needs. The latest batch that
    holds an email decides its values.
    """
    if last_batch is None:
        last_batch = changes.agg(F.max("batch")).first()[0]
        if last_batch is None:
            return
    group = changes.where(F.col("batch").between(last_batch - last_batch % merge_every, last_batch))
    load_leads(last_per_key(group, "Email", ["batch"]).drop("batch"), table)


def upsert_contacts_stream(
    spark: SparkSession,
    source: str,
    erp: ErpTables,
    table: LeadsTable,
    checkpoint: str,
    changes: str,
    as_of: dt.datetime,
    merge_every: int = 10,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Upsert landed pages into the Leads table, ``merge_every`` micro-batches at a time.

    When the stream starts, the ERP profile is reduced to the row that
    represents each email and written to the shared folder. Each batch reads
    from it only the rows of its own emails, and appends the leads its contacts
    produce (CRM-only or in both sources) to the folder ``changes``, which
    belongs to the checkpoint and is kept with it. Only a merge reads and
    rewrites the target. When the stream has ended, ``merge_changes`` brings in
    the batches behind the last merge.
    """
    profile_path = new_work_path(spark, "erp-profile")
    profiles, _ = keyed_erp(erp_customer_profile(erp, as_of))
    first_per_key(profiles, "_email", ERP_FIRST_ORDER).write.parquet(profile_path)
    # Lets the changes be read before the first batch has come.
    spark.createDataFrame([], CHANGE_SCHEMA).write.mode("append").parquet(changes)

    def upsert_batch(batch: DataFrame, epoch_id: int) -> None:
        contacts = crm_contact_extract(batch)
        emails = keyed_crm(contacts)[0].select("_email").distinct()
        profile = spark.read.parquet(profile_path).join(emails, "_email", "left_semi").drop("_email")
        unified = unify_leads(contacts, profile, as_of)
        touched = unified.leads.filter(F.col(CRM_FLAG)).withColumn("batch", F.lit(epoch_id).cast("long"))
        touched.write.mode("append").parquet(changes)
        if (epoch_id + 1) % merge_every == 0:
            merge_changes(spark.read.parquet(changes), table, merge_every, epoch_id)

    pages = read_page_stream(spark, source, max_files_per_trigger, file_pattern)
    writer = pages.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def pages_source(spark: SparkSession, folder: str) -> dict[str, str | None]:
    """The saved pages of a table folder as stream options: their own folder, or a single file beside other tables."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{PAGES_FILE}")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return {"source": path.toString(), "file_pattern": None}
    return {"source": folder, "file_pattern": PAGES_FILE}


def crm_contacts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the folder's saved pages as a stream, run it to completion,
    then restart it from its checkpoint (which finds nothing new); returns
    everything the sink committed."""
    output, checkpoint = new_work_path(spark, "crm-contacts"), new_work_path(spark, "crm-contacts-checkpoint")
    for _ in range(2):
        query = contacts_stream(spark, output=output, checkpoint=checkpoint, **pages_source(spark, folder))
        query.awaitTermination()
    return spark.read.parquet(output)


def incremental_leads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the folder's saved pages into a copy of its Leads target as a
    stream, one page file per micro-batch; returns the target afterwards."""
    changes, merge_every = new_work_path(spark, "leads-stream-changes"), 10
    table = LeadsTable(spark, f"leads_stream_{new_work_path(spark, 'x').rsplit('-', 1)[-1]}")
    table.attach(f"{folder.rstrip('/')}/warehouse_leads.parquet")
    query = upsert_contacts_stream(
        spark,
        erp=ErpTables.from_folder(spark, folder),
        table=table,
        checkpoint=new_work_path(spark, "leads-stream-checkpoint"),
        changes=changes,
        as_of=RUN_AS_OF,
        merge_every=merge_every,
        max_files_per_trigger=1,
        **pages_source(spark, folder),
    )
    query.awaitTermination()
    merge_changes(spark.read.parquet(changes), table, merge_every)
    return table.read()
