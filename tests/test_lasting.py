"""Loads that outlive a session, partial columns, skipped rows, and inputs that must not vanish silently."""

import datetime as dt
import json
import uuid

import pytest
from leadflow.plans.extract import crm_contact_extract
from leadflow.sources.crm import read_crm_json, read_crm_pages
from leadflow.streaming.crm_stream import crm_contacts_stream


def test_opted_out_contacts_never_pass(spark, data_root):
    pages = read_crm_pages(spark, f"{data_root}/sf0.001/crm_contact_pages.parquet")
    narrow = crm_contact_extract(pages, ["Id", "Email"])
    assert narrow.count() == crm_contact_extract(pages).count()
    assert "DoNotCall" not in narrow.columns


def test_cut_response_fails(spark, tmp_path):
    page = json.dumps({"totalSize": 1, "done": True, "records": [{"Id": "1", "Email": "a@x"}]})
    (tmp_path / "whole.json").write_text(page)
    assert read_crm_json(spark, str(tmp_path)).count() == 1
    (tmp_path / "cut.json").write_text(page[:-20])
    with pytest.raises(Exception, match="cut.json"):
        read_crm_json(spark, str(tmp_path)).collect()


def test_stream_reads_a_folder_of_pages(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001/crm_contact_pages.parquet"
    read_crm_pages(spark, source).repartition(3).write.parquet(str(tmp_path / "crm_contact_pages.parquet"))
    assert crm_contacts_stream(spark, str(tmp_path)).count() == crm_contact_extract(read_crm_pages(spark, source)).count()
