"""Loads into a bucketed target: same rows as elsewhere, and no shuffle of what is stored."""

import uuid

from leadflow.operators.warehouse import merge_batch
from leadflow.plans import table_jobs as J
from leadflow.schemas import TARGET_SCHEMA
from leadflow.session import new_work_path
from leadflow.sources.bucketed_leads import write_in_buckets
from tests.conftest import canonical


def _name():
    return f"leads_{uuid.uuid4().hex}"


def _batch(spark, **phones):
    return spark.createDataFrame([(f"{name}@x", phone) for name, phone in phones.items()], "Email string, Phone string")


def _stored_side(df):
    """The steps of the plan between the scan of the stored leads and the join that merges the batch."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line)
    return "\n".join(lines[join + 1 : scan + 1])


def test_same_rows_as_an_unbucketed_load(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert canonical(J.load_leads_in_buckets(spark, folder).collect()) == canonical(J.upsert_leads_target(spark, folder).collect())


def test_batch_in_buckets_is_not_shuffled_again(spark):
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain, ids = _batch(spark, a="1", B="2"), spark.createDataFrame([("a@x", 5)], "Email string, LeadID long")
    bucketed = write_in_buckets(plain, n, new_work_path(spark, "leads"))
    target = spark.createDataFrame([], TARGET_SCHEMA)
    merged = [merge_batch(target, batch, ids, loaded=["Phone"]) for batch in (plain, bucketed)]
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in merged]
    assert shuffles[1] == shuffles[0] - 1
    assert canonical(merged[0].collect()) == canonical(merged[1].collect())
