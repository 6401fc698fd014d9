"""Dependencies between columns against a search through all pairs of rows' values."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from leadflow.operators import dependencies
from leadflow.operators.dependencies import column_dependencies, compared_together
from leadflow.plans import table_jobs as J
from leadflow.schemas import PROFILE_SCHEMA


def _expected(rows, columns):
    found = {}
    for size in range(3):
        for members in combinations(range(len(columns)), size):
            for c in set(range(len(columns))) - set(members):
                if any(set(s) <= set(members) for s in found.get(c, [])):
                    continue
                seen = {}
                if all(seen.setdefault(tuple(r[i] for i in members), r[c]) == r[c] for r in rows):
                    found.setdefault(c, []).append(members)
    return {(",".join(columns[i] for i in s), columns[c]) for c, sets in found.items() for s in sets}


@pytest.mark.parametrize("seed", range(3))
def test_small_tables(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([1, 2, None]), rng.choice(["", None, "a"]), rng.randrange(9), "x") for _ in range(12)]
    rows = [(*r, f"{r[0]}-{r[1]}", (r[2] or 0) // 3) for r in rows] * 2
    df = spark.createDataFrame(rows, "a int, b string, c int, d string, e string, f int")
    got = [tuple(r) for r in column_dependencies(df, df.columns).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, df.columns)


@pytest.mark.parametrize("looked_at", [2, 10_000])
def test_rare_exceptions_count(spark, monkeypatch, looked_at):
    monkeypatch.setattr(dependencies, "TRIED_ROWS", 20)
    monkeypatch.setattr(dependencies, "SETS_AT_ONCE", 4)
    monkeypatch.setattr(dependencies, "MIXED_GROUPS", looked_at)
    # The id determines b but for one of its values, and d but for four others.
    rows = [(i // 2, i // 2 % 7 + (i == 333), "x" if i % 3 else None, i // 2 % 5 + (i in (11, 401, 501, 601)), i % 4) for i in range(800)]
    df = spark.createDataFrame(rows, "id int, b int, c string, d int, e int")
    got = [tuple(r) for r in column_dependencies(df, df.columns).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, df.columns)


def test_all_rows_are_shuffled_as_few_numbers(spark):
    values = spark.range(9).select(F.array(F.col("id").cast("string")).alias("texts"), *(F.xxhash64("id", F.lit(c)).alias(f"h{c}") for c in range(9)))
    groups = compared_together(values, {(0, 1): set(range(2, 9)), (2,): {0, 3, 4}})
    assert groups.columns == ["set", "group", "low", "high"] and groups.where("low != high").isEmpty()
    plan = groups._jdf.queryExecution().optimizedPlan().toString()
    assert "texts" not in plan and plan.count("Aggregate") == 1


def test_table_without_rows(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert {tuple(r) for r in column_dependencies(df, df.columns).collect()} == {("", "a"), ("", "b")}


def test_profile(spark, data_root):
    folder, columns = f"{data_root}/odd", PROFILE_SCHEMA.fieldNames()[:27]
    rows = [tuple(r) for r in J.erp_customer_profile(spark, folder).select(*columns).distinct().collect()]
    assert {tuple(r) for r in J.profile_column_dependencies(spark, folder).collect()} == _expected(rows, columns)
