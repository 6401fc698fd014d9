"""JDBC range reads and the CRM page stream, on data the tests build.

Contacts below are made up for the tests. The database is an embedded,
in-memory Apache Derby database that only this process can see.
"""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from leadflow.plans.extract import crm_contact_extract
from leadflow.schemas import CRM_PAGE_SCHEMA, CRM_RECORD_FIELDS
from leadflow.session import new_work_path
from leadflow.sources.crm import read_crm_json
from leadflow.streaming.crm_stream import contacts_stream


def _page(page_id, ids, opt_out_every=3):
    records = []
    for i in ids:
        rec = {f: None for f in CRM_RECORD_FIELDS}
        rec.update(Id=f"C{i:04d}", Email=f"user{i}@example.test", DoNotCall=(i % opt_out_every == 0) if i % 5 else None)
        rec["attributes"] = {"type": "Contact", "url": f"/c/{i}"}
        records.append(rec)
    return (page_id, dt.datetime(2026, 1, 1), 100, False, None, records)


def test_page_stream_resumes_without_loss_or_repeats(spark):
    landing = new_work_path(spark, "landing")
    output, checkpoint = new_work_path(spark, "out"), new_work_path(spark, "ckpt")
    pages = [_page(1, range(0, 40)), _page(2, range(40, 80)), _page(3, range(0, 20)), _page(4, [])]
    for step in (pages[:2], pages[2:]):
        spark.createDataFrame(step, CRM_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        contacts_stream(spark, landing, output, checkpoint).awaitTermination()
    contacts_stream(spark, landing, output, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(output).collect())
    want = sorted(tuple(r) for r in crm_contact_extract(spark.createDataFrame(pages, CRM_PAGE_SCHEMA)).collect())
    assert got == want
    assert len(got) == len([1 for p in pages for r in p[5] if r["DoNotCall"] is not True])


def test_json_pages_round_trip(spark, tmp_path):
    import json

    page = _page(9, range(4))
    doc = {"totalSize": 4, "done": True, "records": page[5]}
    (tmp_path / "p1.json").write_text(json.dumps(doc, indent=2))
    (tmp_path / "p2.json").write_text(json.dumps({"totalSize": 0, "done": True}))
    contacts = crm_contact_extract(read_crm_json(spark, str(tmp_path)))
    assert sorted(r.Id for r in contacts.collect()) == ["C0000", "C0001", "C0002"]
    assert contacts.filter(F.col("Source") != "Salesforce").count() == 0


def test_job_history_has_one_row_per_run(spark, data_root):
    from leadflow.plans import table_jobs as J

    rows = sorted(J.leads_job_history(spark, f"{data_root}/sf0.001").collect(), key=lambda r: -r.records_affected)
    assert len(rows) == 2
    assert rows[0].records_affected > 0 and rows[1].records_affected == 0
    assert all(r.status == "success" and r.verdict == "passed" for r in rows)
    assert rows[0].total_leads == rows[1].total_leads
    assert rows[0].as_of == dt.datetime(2026, 1, 2)
