"""The whole daily lead job as one Spark application.

Extract CRM contacts and the ERP profile, unify them, write the quality
report, upsert the Leads target and write the load statistics. One ``as_of``
is computed once and used by every step. The ERP profile and the unified leads
are each written once to the run's folder and read back, so the side
outputs, the report and the load read the same materialised rows instead of
recomputing the joins, and a lost executor costs a re-read rather than a
recomputation of the whole lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from leadflow.functions.audit import run_timestamp
from leadflow.operators.quality import flag_breakdown
from leadflow.operators.warehouse import STORED_KEY
from leadflow.plans.extract import crm_contact_extract, erp_customer_profile, profile_completeness
from leadflow.plans.load import LoadResult, load_leads
from leadflow.plans.unify import unify_leads
from leadflow.plans.validate import enforce, validate_leads
from leadflow.schemas import CRM_FLAG, ERP_FLAG, PROFILE_SCHEMA
from leadflow.session import TABLE_COMPRESSION, new_work_path
from leadflow.sources.bucketed_leads import write_in_buckets
from leadflow.sources.leads_table import LeadsTable
from leadflow.sources.tables import ErpTables, source_or_empty


@dataclass
class JobOutputs:
    """Where one run wrote its side outputs, and the load result."""

    run_folder: str
    load: LoadResult

    @property
    def target(self) -> DataFrame:
        return self.load.target

    def read(self, name: str) -> DataFrame:
        """A side output of the run: profile, leads, rejected, quality_report,
        profile_completeness, overlap or load_statistics."""
        spark = self.load.target.sparkSession
        return spark.read.parquet(f"{self.run_folder}/{name}").drop(STORED_KEY)


def run_leads_job(
    pages: DataFrame,
    erp: ErpTables | None,
    table: LeadsTable,
    as_of: dt.datetime | None = None,
    run_folder: str | None = None,
    before_replace=None,
    fail_on: tuple[str, ...] = (),
    history: str | None = None,
) -> JobOutputs:
    """Run extract, unify, report and load once; return the run's outputs.

    Without ``erp`` (the system is unavailable) the run has the CRM's leads
    alone. ``as_of`` defaults to the current time, read once. Rows of the sources
    whose email is blank are written to ``rejected`` (the quarantine). The
    report never blocks the load unless ``fail_on`` names checks that must
    find nothing (see ``leadflow.plans.validate.enforce``). With ``history``
    (a parquet folder), one row per completed run is appended there: the
    run time, the load statistics and the quality verdict.
    """
    spark = pages.sparkSession
    as_of = (as_of or dt.datetime.now()).replace(microsecond=0, tzinfo=None)
    # Each attempt writes to a folder of its own, so a stopped run can be started again.
    run_folder = f"{run_folder.rstrip('/')}/attempt-{uuid.uuid4().hex}" if run_folder else new_work_path(spark, "leads-run")

    contacts = crm_contact_extract(pages)
    # The profile (ten joins and a grouping) feeds four outputs; it is
    # written once and every later step reads the written rows.
    extracted = erp_customer_profile(erp, as_of) if erp else source_or_empty(spark, None, PROFILE_SCHEMA)
    extracted.write.parquet(f"{run_folder}/profile", compression=TABLE_COMPRESSION)
    profile = spark.read.parquet(f"{run_folder}/profile")
    profile_completeness(profile).write.parquet(f"{run_folder}/profile_completeness")
    unified = unify_leads(contacts, profile, as_of)

    rejected_obs = Observation("rejected")
    unified.rejected.observe(rejected_obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{run_folder}/rejected")
    skipped = int(rejected_obs.get["rows"] or 0)

    # In as many buckets as a join has partitions, so that the load need not shuffle them.
    keyed = write_in_buckets(unified.leads, int(spark.conf.get("spark.sql.shuffle.partitions")), f"{run_folder}/leads")
    leads = keyed.drop(STORED_KEY)
    # One lead stands for one email, so its flags give the overlap without reading the sources again.
    flag_breakdown(leads, CRM_FLAG, ERP_FLAG).withColumnRenamed("both", "in_both").write.parquet(f"{run_folder}/overlap")
    validate_leads(leads).write.parquet(f"{run_folder}/quality_report")
    enforce(spark.read.parquet(f"{run_folder}/quality_report"), fail_on)

    result = load_leads(keyed, table, records_skipped=skipped, before_replace=before_replace)
    result.statistics.write.parquet(f"{run_folder}/load_statistics")
    if history is not None:
        verdict = spark.read.parquet(f"{run_folder}/quality_report").filter(F.col("check") == "verdict").first()
        (
            result.statistics.select(
                run_timestamp(as_of).alias("as_of"),
                F.lit(run_folder).alias("run_folder"),
                "*",
                F.lit(verdict.subject if verdict else None).cast("string").alias("verdict"),
            )
            .write.mode("append")
            .parquet(history)
        )
    return JobOutputs(run_folder=run_folder, load=result)
