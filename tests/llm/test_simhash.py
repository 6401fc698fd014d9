import random

import xxhash
from pyspark.sql import functions as F

from leadflow.operators.components import connected_components
from leadflow.llm.simhash import fingerprint_links, near_duplicates, text_fingerprint


def _components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_definition():
    text = "The quick  brown\tfox the QUICK brown fox É"
    words = "the quick brown fox the quick brown fox É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))
    assert text_fingerprint(text, 3) % 2**64 == expected
    assert text_fingerprint("Two words", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert text_fingerprint(None, 3) == text_fingerprint(" \n", 3) == 0


def test_long_text_is_read_whole():
    words = [f"w{i % 977}" for i in range(70_000)]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))
    assert text_fingerprint(" ".join(words), 3) % 2**64 == expected


def test_links_equal_brute_force(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(4):
            for _ in range(rng.choice((1, 2, 3, 4))):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = [p - (p >> 63 << 64) for p in prints] + [0, 1, -1]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {r.node: r.root for r in connected_components(fingerprint_links(df)).collect()}
    expected = _components(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert {n: got.get(n, n) for n in signed} == expected


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("node"), (F.col("id") - 1).alias("neighbour"))
    rows = connected_components(edges).collect()
    assert {(r.node, r.root) for r in rows} == {(n, 0) for n in range(60)} and len(rows) == 60


def test_near_duplicates_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [
        (7, base, "a"), (3, base, "b"), (9, base.replace("word200", "other"), "c"),
        (4, None, "d"), (5, "", "e"), (5, "", "e"), (None, base, "f"), (8, "alone here now", None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(df).collect())
    near = ((text_fingerprint(base, 3) ^ text_fingerprint(rows[2][1], 3)) % 2**64).bit_count() <= 3
    assert got == [(-1, 3), (3, 3), (4, 4), (5, 4), (5, 4), (7, 3), (8, 8), (9, 3 if near else 9)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
