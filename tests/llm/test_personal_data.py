import random
import re
import time

from pyspark.sql import functions as F

from leadflow.llm.personal_data import KINDS, find_personal_data, plain_entities, span_text


def _luhn(digits):
    total = 0
    for place, d in enumerate(reversed(digits)):
        d = int(d) * (1 + place % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _expected(text):
    """The fixed patterns written out plainly."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    tests = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    )
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(tests) for m in re.finditer(p, text) if ok(m.group()))


def test_fixed_patterns_equal_brute_force():
    """Made-up strings of the characters that the patterns use."""
    rng = random.Random(4)
    parts = ["a", "Z9", "@", ".", "-", "+", "%", " ", "1", "255", "256", "0", "(", ")", "é", "\n", "a.b@c.de", "+1 (017) 555-7713"]
    parts += ["4111 1111 1111 1111", "10.0.0.1", "٣"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(20_000)]
    texts += ["a@b.c%d@e.f@g.h", "1.2.3.4.5.6.7.8", "0001.02.3.4", "@@a@b", "+1" + "2" * 9]
    for text in texts:
        assert plain_entities(text) == _expected(text), repr(text)


def test_long_strings_take_linear_time():
    start = time.time()
    for text in ("a" * 1_000_000, "7" * 1_000_000, "1." * 500_000, "1 " * 500_000, "a@" * 300_000, "+1 " * 300_000):
        plain_entities(text)
    assert time.time() - start < 30


def _people(rng, n):
    """Made-up texts: contact data between words that repeat, and numbers that identify nobody."""
    rows = []
    for i in range(n):
        number = f"{rng.randrange(1000):03} 555-{rng.randrange(10_000):04}"
        noise = " ".join(f"w{rng.randrange(50)}".replace("0", "x") for _ in range(5))
        shown = f"+1 {number}" if i % 6 else number
        rows.append((i, f"{noise}\nPlease call me at {shown} today. {noise} order {10_000 + i} shipped.", "p", bool(i % 6)))
    return rows


def test_learns_from_the_words_around(spark):
    rows = _people(random.Random(5), 60)
    rows += [(100, None, "p", True), (101, "", "p", True), (102, "The year 2024 had 31536000 seconds.", "p", True)]
    rows += [rows[0]] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, start string, plain boolean").repartition(4)
    found = find_personal_data(df).withColumn("spans", span_text(F.col("personal_data"))).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        spans = [(KINDS[s.kind], texts[r.doc_id][s.start : s.end], s.learned) for s in r.personal_data]
        if r.doc_id >= 100:
            assert not spans and r.spans == ""
            continue
        (kind, value, learned), = spans
        assert kind == "phone" and learned is not r.plain and r.start == "p"
        assert value == re.search(r"at (.*) today", texts[r.doc_id]).group(1)
        assert r.spans == f"phone:{r.personal_data[0].start}:{r.personal_data[0].end}"


def test_copies_do_not_make_a_pattern(spark):
    """Made-up texts: one number in many copies, and another behind the same words."""
    df = spark.createDataFrame([("call us on +1 212 555 0100 now",)] * 50 + [("call us on 212 555 0199 now",)], "text string")
    found = find_personal_data(df).collect()
    assert sorted(len(r.personal_data) for r in found) == [0] + [1] * 50
    assert find_personal_data(df.limit(0)).count() == 0
