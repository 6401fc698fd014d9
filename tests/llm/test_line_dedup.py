import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.llm.line_dedup import common_blocks, patience_matches, remove_repeated_blocks

LINES = st.lists(st.integers(0, 6), max_size=14)


@settings(max_examples=300, deadline=None)
@given(LINES, LINES)
def test_alignment_is_increasing_and_equal(early, late):
    pairs = patience_matches(early, late)
    assert all(early[i] == late[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert bool(pairs) == bool(set(early) & set(late))


@settings(max_examples=300, deadline=None)
@given(LINES)
def test_copy_aligns_whole(lines):
    assert patience_matches(lines, lines) == [(i, i) for i in range(len(lines))]


def test_moved_blocks_are_found():
    assert sorted(common_blocks([1, 2, 3, 4, 5], [4, 5, 9, 1, 2, 3], [10] * 6, 20)) == [0, 1, 3, 4, 5]
    assert common_blocks([1, 2, 3], [3, 9, 1], [10] * 3, 20) == []


def test_short_common_lines_do_not_hide_a_block():
    assert common_blocks([1, 2], [2, 1], [60, 1], 20) == [0]
    assert common_blocks([1, 3, 1, 2], [1, 2, 3], [10] * 3, 20) == [0, 1]


@settings(max_examples=500, deadline=None)
@given(LINES, LINES, st.lists(st.integers(1, 25), min_size=7, max_size=7))
def test_blocks_equal_brute_force(early, late, words):
    expected = set()
    for a in range(len(early)):
        for b in range(len(late)):
            n = 0
            while a + n < len(early) and b + n < len(late) and early[a + n] == late[b + n]:
                n += 1
                if sum(words[x] for x in late[b : b + n]) >= 20:
                    expected.update(range(b, b + n))
    assert sorted(common_blocks(early, late, [words[x] for x in late], 20)) == sorted(expected)


def _line(rng, n):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def _bounds(rows, min_words):
    """Per text, the lines that must go and those that may.

    They may go in any long enough run of lines that an earlier row holds.
    They must if the run is the shortest from its first line.
    """
    texts = [(i, t.split("\n")) for i, t in rows]
    out = {}
    for i, late in texts:
        must, may = set(), set()
        for early in (x for j, x in texts if j < i):
            for a in range(len(early)):
                for b in range(len(late)):
                    n = words = 0
                    while a + n < len(early) and b + n < len(late) and early[a + n] == late[b + n]:
                        was, words, n = words, words + len(late[b + n].split()), n + 1
                        if words >= min_words:
                            may.update(range(b, b + n))
                            if was < min_words:
                                must.update(range(b, b + n))
        out[i] = (late, must, may)
    return out


def test_lies_within_brute_force_bounds(spark):
    rng = random.Random(1)
    header, passage = _line(rng, 6), _line(rng, 55)
    pool = [_line(rng, rng.choice((3, 9, 25))) for _ in range(40)]
    rows = []
    for i in range(60):
        kind = rng.randrange(4)
        own = [_line(rng, rng.choice((4, 12, 30))) for _ in range(rng.randrange(1, 6))]
        if kind == 0 and i:
            rows.append((i, rows[rng.randrange(i)][1]))
            continue
        if kind == 1:
            own.insert(rng.randrange(len(own)), passage)
        if kind == 2:
            start = rng.randrange(30)
            own += pool[start : start + rng.randrange(1, 6)]
        rows.append((i, "\n".join([header, *own])))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeated_blocks(df).collect()}
    for i, (lines, must, may) in _bounds(rows, 20).items():
        kept = got[i].text.split("\n") if got[i].n_removed < len(lines) else []
        assert len(kept) + got[i].n_removed == len(lines)
        assert set(kept) >= {x for k, x in enumerate(lines) if k not in may}
        assert not set(kept) & {lines[k] for k in must}


def test_odd_rows(spark):
    long_line = " ".join(f"x{i}" for i in range(30))
    other = " ".join(f"y{i}" for i in range(30))
    rows = [
        (1, f"short\n{long_line}\n", "a"), (2, f"{long_line}\nown", "b"), (2, f"{long_line}\nown", "b"),
        (2, f"{other}", "c"), (3, None, "d"), (4, "", None), (None, other, "e"), (5, long_line, "f"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    got = sorted(((r.doc_id, r.text, r.doc, r.n_removed, r.earlier_ids) for r in remove_repeated_blocks(df).collect()), key=repr)
    assert got == sorted([
        (1, f"short\n{long_line}\n", "a", 0, []), (2, "own", "b", 1, [1]), (2, "own", "b", 1, [1]), (2, "", "c", 1, []),
        (3, None, "d", 0, []), (4, "", None, 0, []), (None, other, "e", 0, []), (5, "", "f", 1, [1]),
    ], key=repr)
    assert remove_repeated_blocks(df.limit(0)).collect() == []


def test_block_of_words_between_empty_lines(spark):
    block = "\n\n".join(f"z{i}" for i in range(25))
    df = spark.createDataFrame([(1, f"{block}\nfirst"), (2, f"{block}\nsecond")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_blocks(df).collect()} == {1: f"{block}\nfirst", 2: "second"}


def test_lines_without_words_do_not_cut_a_block(spark):
    lines = [" ".join(f"v{i}x{k}" for k in range(8)) for i in range(10)]
    texts = {1: "\n".join(lines), 2: "\n\n".join(lines) + "\nown", 3: "own\n" + "\n \n\t\n".join(lines)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_blocks(df).collect()} == {1: texts[1], 2: "own", 3: "own"}


def test_end_of_a_block_finds_its_own_earliest_holder(spark):
    passage, end = " ".join(f"u{i}" for i in range(30)), "a short end\nand another"
    texts = {1: f"{passage}\nfirst", 2: f"{passage}\n{end}", 3: f"{passage}\n{end}\nthird"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_blocks(df).collect()} == {1: texts[1], 2: end, 3: "third"}


def test_time_grows_with_the_lines_of_a_text(spark):
    """Made-up logs: a long text and a copy whose middle differs."""
    times = []
    for n in (25_000, 100_000):
        lines = [f"{i} a line of this log that has some ten words" for i in range(n)]
        other = lines[: n // 2] + ["something else"] + lines[n // 2 :]
        df = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(other))], "doc_id long, text string")
        start = time.time()
        found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_blocks(df).collect()}
        times.append(time.time() - start)
        assert found == {1: ("\n".join(lines), 0), 2: ("something else", n)}
    assert times[1] < 10 * times[0]
