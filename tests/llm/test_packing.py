import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadflow.llm.packing import attention_cost, best_fit, pack_documents, pack_tokens


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=30))
def test_bins_hold_their_items(sizes):
    bins, offsets, lengths = best_fit(sizes, (4, 8, 16))
    spans = defaultdict(list)
    for size, number, offset in zip(sizes, bins, offsets):
        spans[number].append((offset, offset + size))
    assert sorted(spans) == list(range(len(lengths)))
    for number, own in spans.items():
        own.sort()
        assert own[0][0] == 0 and all(a[1] == b[0] for a, b in zip(own, own[1:]))
        assert lengths[number] == min(c for c in (4, 8, 16) if c >= own[-1][1])


def _least_cost(sizes, capacities, cost, rooms=()):
    if not sizes:
        return sum(cost(min(c for c in capacities if c >= r)) for r in rooms)
    best = _least_cost(sizes[1:], capacities, cost, (*rooms, sizes[0]))
    for i, used in enumerate(rooms):
        if used + sizes[0] <= max(capacities):
            best = min(best, _least_cost(sizes[1:], capacities, cost, (*rooms[:i], used + sizes[0], *rooms[i + 1 :])))
    return best


def test_close_to_the_least_cost():
    rng = random.Random(6)
    capacities, cost = (8, 16, 32), lambda c: c + 2
    total = best = 0
    for _ in range(40):
        sizes = [rng.randrange(1, 33) for _ in range(7)]
        total += sum(map(cost, best_fit(sizes, capacities, cost)[2]))
        best += _least_cost(tuple(sizes), capacities, cost)
    assert best <= total <= 1.1 * best


def test_every_token_once(spark):
    rng = random.Random(7)
    rows = [(i // 2, rng.choice((0, 1, 30, 500, 5_000, 40_001)), "x") for i in range(300)] + [(None, 77, "y"), (900, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, n long, start string")
    got = pack_documents(df, F.col("n"), items_per_task=50).collect()
    assert len({r.sequence_id >> 32 for r in got}) > 3
    tokens = defaultdict(int)
    for r in got:
        tokens[r.doc_id] += r.length
    expected = defaultdict(int)
    for i, n, _ in rows:
        if n:
            expected[i] += n
    assert tokens == expected
    ends = defaultdict(list)
    for r in got:
        ends[r.sequence_id, r.sequence_length].append((r.position, r.position + r.length))
    assert all(max(e for _, e in own) <= size and sum(e - s for s, e in own) == max(e for _, e in own) for (_, size), own in ends.items())
    assert len(ends) == len({k for k, _ in ends})
    assert pack_documents(df.limit(0), F.col("n")).collect() == []


def test_little_waste():
    rng = random.Random(8)
    sizes = [min(16384, int(rng.lognormvariate(7.4, 1))) + 1 for _ in range(20_000)]
    sizes = [min(s, 16384) for s in sizes]
    lengths = best_fit(sizes)[2]
    assert sum(lengths) < 1.02 * sum(sizes)
    assert sum(map(attention_cost, lengths)) < sum(sizes) * 1.02 * attention_cost(16384) / 16384


def test_tokens_of_any_size_come_back(spark):
    lists = [[0, 65535], [65536, 3], [-1, 2**31 - 1], [32767, 32768, 1] * 9000, [5, None, 7], [None], [], None]
    for kind, more in (("int", []), ("long", [[2**40, 1]])):
        df = spark.createDataFrame([*enumerate(lists + more)], f"doc_id long, ids array<{kind}>")
        packed = pack_tokens(df)
        assert packed.schema["ids"].dataType == df.schema["ids"].dataType
        got = defaultdict(list)
        for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.start)):
            assert r.start == len(got[r.doc_id]) and r.length == len(r.ids)
            got[r.doc_id] += r.ids
        assert got == {i: x for i, x in enumerate(lists + more) if x}


def test_tokens_are_shuffled_in_two_bytes_each(spark, shuffled_bytes):
    df = spark.range(50).select(F.col("id").alias("doc_id"), F.sequence(F.lit(40_000), F.lit(49_999)).alias("ids"))
    assert 2 * 50 * 10_000 < shuffled_bytes(lambda: pack_tokens(df)) < 2.2 * 50 * 10_000
