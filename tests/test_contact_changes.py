"""Changes of contacts on pages that arrive late, in any batches, with a restart between them. All contacts are made up."""

import datetime as dt
import random

from leadflow.schemas import CRM_PAGE_SCHEMA
from leadflow.session import new_work_path
from leadflow.streaming.contact_changes import FOLLOWED_FIELDS, contact_changes_stream, read_changes


def _pages(rng):
    """Pages of records (Id, phone, opted out); two of them were fetched at the same time."""
    return {
        page: (dt.datetime(2026, 1, max(page, 2)), [(rng.choice(["1", "2", "", None]), rng.choice(["a", "", None]), rng.choice([True, None])) for _ in range(5)])
        for page in range(1, 7)
    }


def _expected(pages):
    latest, rows = {}, set()
    for _, page, position, (contact, *values) in sorted(
        ((time, page, i, r) for page, (time, records) in pages.items() for i, r in enumerate(records)), key=lambda o: o[:3]
    ):
        if not contact:
            continue
        for field, old, new in zip(("Phone", "DoNotCall"), latest.get(contact, values), values):
            if old != new:
                text = [str(v).lower() if isinstance(v, bool) else v for v in (old, new)]
                rows.add((contact, page, position, field, *text))
        latest[contact] = values
    return rows


def test_changes_depend_on_the_pages_alone(spark):
    assert len(FOLLOWED_FIELDS) == 12
    rng = random.Random(5)
    pages = _pages(rng)
    source, log, checkpoint = (new_work_path(spark, name) for name in ("pages", "changes", "changes-checkpoint"))
    arrival = rng.sample(sorted(pages), len(pages))
    for start in range(0, len(arrival), 3):
        for page in arrival[start : start + 3]:
            time, records = pages[page]
            record = [{"Id": i, "Phone": phone, "DoNotCall": out} for i, phone, out in records]
            row = {"page_id": page, "fetched_at": time, "records": record}
            spark.createDataFrame([row], CRM_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        contact_changes_stream(spark, source, log, checkpoint, max_files_per_trigger=2).awaitTermination()
    rows = [tuple(r) for r in read_changes(spark, log).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _expected(pages)
