"""Drift between two states of a table, worked out by hand."""

from leadflow.operators.drift import column_drift, text_pattern


def test_patterns(spark):
    texts = {"(555) 12-3": "(9) 9-9", "Ann  Lee　Ö": "a a a", "a@x.org": "a@a.a", "😀é1": "a9", "[~`]": "[~`]", "": ""}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.p for r in df.select("t", text_pattern("t").alias("p")).collect()} == texts


def test_only_changed_columns_drift(spark):
    schema = "same string, emptied string, reformatted string, longer string"
    before = spark.createDataFrame([("a", "b", "12", "abc")] * 9 + [(None, "", "1-2", "abcdefg")], schema)
    now = spark.createDataFrame([("b", None, "1-2", "abcdef")] * 9 + [("", "b", "12", "a")], schema)
    rows = {r.column_name: tuple(r)[1:] for r in column_drift(before, now, before.columns).collect()}
    assert rows == {
        "same": (0.9, 0.9, 1, 1, 0.0, False), "emptied": (0.9, 0.1, 1, 1, 0.0, True),
        "reformatted": (1.0, 1.0, 2, 3, 0.8, True), "longer": (1.0, 1.0, 3, 6, 0.0, True),
    }
    nothing = column_drift(before.limit(0), now, ["same"]).first()
    assert tuple(nothing) == ("same", 0.0, 0.9, None, 1, None, True)
    assert tuple(column_drift(before.limit(0), now.limit(0), ["same"]).first()) == ("same", 0.0, 0.0, None, None, None, False)
