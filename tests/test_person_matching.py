"""Matching without a shared key. All people are made up for the tests."""

import itertools
import math
import random

from leadflow.plans import person_matching as module
from leadflow.plans.person_matching import FIELDS, compare_candidates, learn_match_probabilities, match_people

SYLLABLES = "an be cor da el fi gus ha in jo ka li mo nu or pe qui ro sa ti ul vi wen xa yo zed".split()


def _people(rng, n, cities):
    name = lambda: "".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(2, 4))).title()
    return [(i, name(), name(), f"+{rng.randrange(10**9)}", f"{rng.randrange(900)} {name()} St", rng.choice(cities)) for i in range(n)]


def _typo(rng, text):
    at = rng.randrange(len(text) - 1)
    return rng.choice((text[:at] + text[at + 1 :], text[:at] + text[at + 1] + text[at] + text[at + 2 :], text[:at] + "q" + text[at + 1 :]))


def _matched(spark, contacts, persons):
    fields = ", ".join(f"{c} string" for c in FIELDS)
    found = match_people(
        spark.createDataFrame(contacts, f"contact string, {fields}"), spark.createDataFrame(persons, f"person long, {fields}"), "contact", "person"
    )
    return {r.contact: r.person for r in found.collect()}


def test_finds_damaged_copies_and_no_strangers(spark, monkeypatch):
    """Most people live in one city, so its keys are replaced by finer ones."""
    monkeypatch.setattr(module, "_LARGE_BLOCK", 10)
    rng = random.Random(11)
    people = _people(rng, 1500, ["Northport"] * 8 + ["Westham", None])
    # A relative shares everything but the first name.
    people += [(1500 + i, f"Rel{i}ative", *p[2:]) for i, p in enumerate(people[:200])]
    known = [p for p in people if p[0] % 3]
    contacts = []
    for i, first, last, phone, address, city in people:
        hidden = rng.randrange(3)
        contacts.append((f"c{i}", _typo(rng, first), _typo(rng, last).upper(), None if hidden == 1 else phone, None if hidden == 2 else address, city))
    found = _matched(spark, contacts, known)
    right = sum(contact == f"c{person}" for contact, person in found.items())
    assert right >= 0.97 * len(found) and right >= 0.9 * len(known)


def test_each_pair_counts_once_and_only_counts_are_kept(spark):
    """Most pairs meet in several blocks; a city's pairs become a few rows for each contact."""
    rng = random.Random(13)
    ends = ["ma", "lo", "ti"]
    name = lambda: rng.choice([None, *(a + "x" * n + b for a in ends for b in ends for n in range(3))])
    record = lambda i: (i, name(), name(), *(rng.choice([None, 1, 2, 3]) for _ in range(3)))
    left, right = ([record(i) for i in range(150)] for _ in range(2))
    two_letters = lambda text: {(0, text and text[:2]), (1, text and text[-2:])}

    def candidates(a, b):
        shared = [a[3] and a[3] == b[3], a[4] and a[4:] == b[4:], a[5] and a[5] == b[5]]
        return any(shared) and all(two_letters(a[c]) & two_letters(b[c]) for c in (1, 2))

    schema = "id long, FirstName string, LastName string, Phone long, Address long, City long"
    found = compare_candidates(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()
    expected = {a[0]: n for a in left if (n := sum(candidates(a, b) for b in right))}
    totals = dict.fromkeys(expected, 0)
    for row in found:
        totals[row.left_id] += row.n
    assert totals == expected
    assert len(found) == len({(r.left_id, r.pattern) for r in found}) < sum(expected.values())


def test_missing_fields_and_empty_tables(spark):
    persons = [(1, None, None, None, None, None), (2, "", " ", "", "", ""), (3, "Ann", "Lee", "12", "1 Elm", "York")]
    contacts = [("a", None, None, None, None, None), ("b", "Ann", "Lee", "1-2", None, None)]
    assert set(_matched(spark, contacts, persons).items()) <= {("b", 3)}
    assert _matched(spark, [], persons) == _matched(spark, contacts, []) == {}


def test_equal_candidates_make_neither_likely(spark):
    rng = random.Random(12)
    people = _people(rng, 300, ["Northport", "Westham"])
    twins = people + [(1000, *people[0][1:])]
    found = _matched(spark, [(f"c{i}", *rest) for i, *rest in people], twins)
    assert found.keys() >= {f"c{i}" for i in range(1, 300)} and found.get("c0") in (None, 0)


def test_learns_the_frequencies_behind_the_counts():
    """Counts made up from known frequencies: 1 pair in 20 is one person."""
    same = [(0.5, 0.3, 0.1, 0.1), (0.8, 0.1, 0.05, 0.05), (0.9, 0, 0, 0.1), (0.7, 0, 0, 0.3)]
    other = [(0.05, 0.05, 0.1, 0.8), (0.2, 0.1, 0.1, 0.6), (0.1, 0, 0, 0.9), (0.3, 0, 0, 0.7)]
    counts, expected = {}, {}
    for pattern in itertools.product(range(4), repeat=4):
        a = 0.05 * math.prod(f[x] for f, x in zip(same, pattern))
        b = 0.95 * math.prod(f[x] for f, x in zip(other, pattern))
        if a + b:
            counts[pattern], expected[pattern] = 10**6 * (a + b), a / (a + b)
    found = learn_match_probabilities(counts)
    assert max(abs(found[p] - expected[p]) for p in counts) < 0.02
    assert learn_match_probabilities({}) == {}
