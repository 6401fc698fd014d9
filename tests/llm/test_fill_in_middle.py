import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from leadflow.llm.fill_in_middle import LineEnds, _Array, _Bitmap, _Runs, fill_in_middle, restored_text


def _lines(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def test_line_ends_equal_a_split():
    """Made-up texts over several spans, so that each kind of container occurs."""
    rng = random.Random(1)
    texts = ["", "\n", "a", "a\n", "\n\nab\n", "x" * 65_536, "x" * 65_535 + "\ny", "\n" * 70_000, "a\n" * 80_000, "é\n𝒳" * 9]
    texts += ["".join(rng.choice(("word ", "\n", "\n\n\n", "𝒳")) for _ in range(60_000)), "z" * 200_000 + "\nend"]
    kinds = set()
    for text in texts:
        ends, lines = LineEnds(text), _lines(text)
        kinds |= {type(c) for c in ends.containers}
        assert len(ends) == len(lines)
        offsets = [0]
        for line in lines:
            offsets.append(offsets[-1] + len(line))
        for k in {0, len(lines), *(rng.randrange(len(lines) + 1) for _ in range(300))}:
            assert ends.after(k) == offsets[k]
    assert kinds == {_Array, _Runs, _Bitmap, type(None)}


def _expected(doc_id, text, seed, percent, suffix_first):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    text = text or ""
    lines = _lines(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return "plain", text, len(lines), None, None
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(lines), len(prefix), len(middle)
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(lines), len(prefix), len(middle)


def test_equals_brute_force_and_restores_every_text(spark):
    rng = random.Random(2)
    odd = [None, "", "\n", "one line", "a<S>b\nc", "ends with <\n<P\n<", "\r\n\r\n", "𝒳é\n" * 5, "x\n" * 70_000]
    texts = odd + ["".join(rng.choice(("ab ", "<", "S>", "é", "\n")) for _ in range(rng.randrange(40))) for _ in range(200)]
    rows = [(None if i == 3 else i, t, "kept") for i, t in enumerate(texts)] + [(5, texts[5], "kept")]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    for percent, suffix_first in ((100, 50), (60, 0)):
        out = fill_in_middle(df, seed=7, percent=percent, suffix_first_percent=suffix_first)
        out = out.withColumn("restored", restored_text(F.col("middle.form"), F.col("middle.text")))
        found = out.collect()
        assert len(found) == len(rows)
        for r in found:
            assert tuple(r.middle) == _expected(r.doc_id, r.text, 7, percent, suffix_first)
            assert r.restored == (r.text or "") and r.form == "kept"
    assert fill_in_middle(df.limit(0)).count() == 0


def test_marks_that_can_overlap_are_refused(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for marks in (("ab", "ba", "c"), ("<P>", "<P>", "<M>"), ("<P>", "<P>x", "<M>"), ("aa", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(df, marks=marks)
