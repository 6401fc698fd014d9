"""Properties checked against brute-force versions on rows the tests build.

The emails and names below are made up for the tests.
"""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.functions.text import UNICODE_WHITESPACE, normalize_email
from leadflow.operators.matching import first_per_key
from leadflow.operators.quality import constraint_violations
from leadflow.operators.warehouse import dense_rank_by_key
from leadflow.schemas import LENGTH_LIMITS

ODD_TEXT = [
    "Ann@Example.com", "  ann@example.com\t", "　ΣΑΣ@X.ORG ", "DORΣ5@x", "İstanbul@x", "", "  ", None,
    "b@x", "B@X", "a", "ä@x", "z@x", "Zed@X", " c@x\n",
]


def test_normalize_email_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXT], "e string")
    got = [r.n for r in df.select(normalize_email("e").alias("n")).collect()]
    want = [None if t is None else t.lower().strip(UNICODE_WHITESPACE) for t in ODD_TEXT]
    assert got == want


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_rank_is_global_code_point_rank(spark, partitions):
    rnd = random.Random(7)
    keys = {f"{rnd.choice('abcxyzΣé')}{rnd.randint(0, 10_000)}@ex" for _ in range(500)} | {"", "A", "é"}
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(partitions)
    ranks = {r.k: r["rank"] for r in dense_rank_by_key(df, "k").collect()}
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert ranks == {k: i + 1 for i, k in enumerate(ordered)}


def test_first_per_key_shuffles_no_column_behind_the_kept_ones(spark):
    df = spark.createDataFrame([(1, 2, "x", "late"), (1, 2, "w", "later"), (1, 3, "a", "early")], "key int, a int, b string, c string")
    first = first_per_key(df, "key", ["a", "b", "c"], keep=["b"])
    assert [tuple(r) for r in first.collect()] == [(1, "w")]
    assert "c#" not in first._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]


def test_first_per_key_is_first_row_nulls_last(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}"
        a = rnd.choice([None, "x", "y", "", "Z"])
        b = rnd.choice([None, 1, 2, 3])
        rows.append((key, a, b, i))
    df = spark.createDataFrame(rows, "key string, a string, b int, i int").repartition(5)
    got = {r.key: (r.a, r.b, r.i) for r in first_per_key(df, "key", ["a", "b", "i"]).collect()}

    def order(row):
        return tuple((v is None, v if v is not None else 0) if not isinstance(v, str) else (False, v.encode()) for v in row)

    want = {}
    for key, a, b, i in rows:
        cand = (a, b, i)
        cur = want.get(key)
        sort_key = ((a is None, (a or "").encode()), (b is None, b or 0), (False, i))
        if cur is None or sort_key < cur[0]:
            want[key] = (sort_key, cand)
    assert got == {k: v[1] for k, v in want.items()}


def test_constraint_violations(spark):
    rows = [("a@x", "x" * 101, "p"), ("A@X", "ok", "p" * 51), (None, "ok", "p"), ("b@x", "ok", "p")]
    df = spark.createDataFrame(rows, "Email string, FirstName string, Phone string")
    found = sorted(((r.Email, r.rule, r.column, r.length) for r in constraint_violations(df, "Email", LENGTH_LIMITS).collect()), key=repr)
    assert found == sorted([
        ("a@x", "too_long", "FirstName", 101),
        ("A@X", "too_long", "Phone", 51),
        (None, "null_key", "Email", None),
        ("a@x", "duplicate_key", "Email", None),
        ("A@X", "duplicate_key", "Email", None),
    ], key=repr)


def test_unify_plan_stays_in_the_jvm(spark, data_root):
    from leadflow.plans import table_jobs as J

    plan = J.unify_leads(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sketch_estimates_are_within_bounds(spark, data_root):
    from leadflow.plans import table_jobs as J

    folder = f"{data_root}/sf0.01"
    exact = J.source_overlap_counts(spark, folder).first()
    approx = J.approx_source_overlap(spark, folder).first()
    total = exact.in_both + exact.crm_only + exact.erp_only
    for name in ("in_both", "crm_only", "erp_only"):
        allowed = max(0.05 * exact[name], 0.005 * total)
        assert abs(approx[name] - exact[name]) <= allowed
    sizes = {r.source: r.distinct_emails for r in J.approx_distinct_emails(spark, folder).collect()}
    assert abs(sizes["Salesforce"] - (exact.in_both + exact.crm_only)) <= 0.05 * (exact.in_both + exact.crm_only)
    assert abs(sizes["ERP"] - (exact.in_both + exact.erp_only)) <= 0.05 * (exact.in_both + exact.erp_only)


def test_harmonized_source_names(spark):
    from leadflow.operators.standardize import harmonize_source
    from leadflow.schemas import ERP_TO_LEAD

    df = spark.createDataFrame([(1, "x@y", "Ann", "555", "Main 1", "Extra")], "CustomerID long, EMAILADDRESS string, FirstName string, PhoneNumber string, AddressLine1 string, Note string")
    out = harmonize_source(df, ERP_TO_LEAD)
    assert out.columns == ["CustomerID", "Email", "FirstName", "Phone", "Address", "Note"]


def test_run_stamp_ignores_session_time_zone(spark):
    import datetime as dt

    from leadflow.functions.audit import format_for_export, stamp_audit_columns

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = stamp_audit_columns(spark.range(1), dt.datetime(2026, 1, 2, 3, 4, 5, 999))
        assert df.first().CreatedDate == dt.datetime(2026, 1, 2, 3, 4, 5)
        assert format_for_export(df).first().ModifiedDate == "2026-01-02 03:04:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_unify_does_not_depend_on_partitioning(spark, data_root):
    from leadflow.plans import table_jobs as J

    folder = f"{data_root}/odd"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, J.unify_leads(spark, folder).collect()), key=repr))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_first_rows_combine_before_the_shuffle(spark):
    from leadflow.operators.matching import first_per_key

    hot = spark.createDataFrame([("hot" if i % 3 else f"k{i}", i) for i in range(300)], "key string, i int")
    plan = first_per_key(hot, "key", ["i"])._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:]


def test_unified_keys_are_the_valid_source_keys(spark, data_root):
    import pyarrow.parquet as pq

    from leadflow.plans import table_jobs as J

    folder = f"{data_root}/odd"

    def key(text):
        return None if text is None else text.lower().strip(UNICODE_WHITESPACE)

    pages = pq.read_table(f"{folder}/crm_contact_pages.parquet").to_pylist()
    crm = {key(r["Email"]) for p in pages for r in (p["records"] or []) if r["DoNotCall"] is not True}
    erp = {key(r.EmailAddress) for r in J.erp_customer_profile(spark, folder).select("EmailAddress").collect()}
    want = {k for k in crm | erp if k}
    got = [r.Email for r in J.unify_leads(spark, folder).select("Email").collect()]
    assert len(got) == len(set(got)) and set(got) == want


@settings(max_examples=12, deadline=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
            st.one_of(st.none(), st.text(alphabet="aZé ", max_size=2)),
            st.one_of(st.none(), st.integers(-3, 3)),
            st.one_of(st.none(), st.booleans()),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_first_per_key_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "k string, a string, b int, c boolean")
    got = {r.k: (r.a, r.b, r.c) for r in first_per_key(df, "k", ["a", "b", "c"]).collect()}

    def nulls_last(row):
        return tuple((v is None, v.encode() if isinstance(v, str) else v if v is not None else 0) for v in row)

    want = {}
    for k, *rest in rows:
        if k not in want or nulls_last(rest) < nulls_last(want[k]):
            want[k] = tuple(rest)
    assert got == want
