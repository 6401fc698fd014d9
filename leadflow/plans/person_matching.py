"""Recognising ERP persons among contacts without a shared key, by learned weights of agreeing fields.

Records that share a phone, an address or a city and have similar names are
compared field by field. How much an agreement or a typing error tells is
learned from these pairs themselves, without known matches.

Pairs are compared where a block's records meet and leave that task only as
counts for each contact, so what is shuffled grows with the records, not with
the pairs.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import UNICODE_WHITESPACE, normalize_email
from leadflow.operators.profile import broadcast_if_small
from leadflow.session import materialize
from leadflow.sources.tables import ErpTables

NAMES = ("FirstName", "LastName")
CONTACT_POINTS = ("Phone", "Address", "City")
FIELDS = (*NAMES, *CONTACT_POINTS)

# Levels of agreement: equal, one or two typing errors apart, different; or not known, as a value is missing.
_EQUAL, _DIFFERENT, _UNKNOWN = 0, 3, 4
_MAX_ERRORS = 2

# First guesses of how often each level occurs among pairs of one person and of two; only their order matters.
_SAME_PERSON = (0.7, 0.2, 0.07, 0.03)
_TWO_PERSONS = (0.1, 0.05, 0.05, 0.8)

# Records in one block from which on only those with similar whole names are compared.
_LARGE_BLOCK = 2000

# A city's records are divided by the start or the end of their first and of their last name.
_AT_END = ((False, False), (False, True), (True, False), (True, True))


def person_records(tables: ErpTables) -> DataFrame:
    """(BusinessEntityID, FirstName, LastName, Phone, Address, City) of each ERP person.

    Of several phones the lowest counts, and of several addresses that with
    the lowest id.
    """
    phone = tables.phone.groupBy("BusinessEntityID").agg(F.min("PhoneNumber").alias("Phone"))
    first = tables.bridge.groupBy("BusinessEntityID").agg(F.min("AddressID").alias("AddressID"))
    address = tables.address.select("AddressID", F.col("AddressLine1").alias("Address"), "City")
    person = tables.person.select("BusinessEntityID", *NAMES)
    return (
        person.join(phone, "BusinessEntityID", "left")
        .join(first.join(address, "AddressID"), "BusinessEntityID", "left")
        .select("BusinessEntityID", *FIELDS)
    )


def _prepared(records: DataFrame, id_col: str) -> DataFrame:
    """The fields in comparable form: names in lower case with single blanks, of the others a hash; NULL if nothing is left."""
    plain = lambda c: F.regexp_replace(normalize_email(c), f"[{UNICODE_WHITESPACE}]+", " ")
    values = {c: F.nullif(F.regexp_replace(c, "[^0-9]", "") if c == "Phone" else plain(c), F.lit("")) for c in FIELDS}
    hashes = {c: F.when(values[c].isNotNull(), F.xxhash64(F.lit(c), values[c])) for c in CONTACT_POINTS}
    return records.select(F.col(id_col).alias("id"), *(v.alias(c) for c, v in (values | hashes).items()))


def _one_error_forms(name: Column) -> Column:
    """The name, and the name without each of its characters: names one typing error apart share a form."""
    places = F.sequence(F.lit(1), F.length(name))
    shorter = F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.when(name.isNull(), F.array(F.lit(""))).otherwise(F.array_distinct(F.concat(F.array(name), shorter)))


def _pairings(first: Column, last: Column, point: Column) -> Column:
    """A hash for each combination of a form of both names."""
    return F.flatten(F.transform(first, lambda x: F.transform(last, lambda y: F.xxhash64(point, x, y))))


def _points() -> dict[str, Column]:
    """What brings two records together: their phone, their address in its city, and their city."""
    address = F.when(F.col("Address").isNotNull(), F.xxhash64("Address", "City"))
    return {"Phone": F.col("Phone"), "Address": address, "City": F.col("City")}


def _two_letters(name: Column, at_end: bool) -> Column:
    return F.substring(name, -2, 2) if at_end else F.substring(name, 1, 2)


def _in_blocks(records: DataFrame) -> DataFrame:
    """A row for each block of each record, with the block's ``kind``, ``point`` and ``key``; none for large points.

    All records with a phone or an address are one block. Those of a city are
    divided by two letters at the start or end of each name, of which a
    typing error leaves one intact.
    """
    points, blocks = _points(), []
    for c in ("Phone", "Address"):
        blocks.append((c, points[c], ~F.col(f"large_{c}")))
    for at_end in _AT_END:
        exists = ~F.col("large_City")
        for name, end in zip(NAMES, at_end):
            # A missing name has one block, not two.
            exists = exists & F.col(name).isNotNull() if end else exists
        letters = (F.coalesce(_two_letters(F.col(name), end), F.lit("")) for name, end in zip(NAMES, at_end))
        blocks.append(("City", F.xxhash64("City", F.lit(len(blocks)), F.concat_ws("\n", *letters)), exists))
    rows = [
        F.when(points[c].isNotNull() & exists, F.struct(F.lit(kind).alias("kind"), points[c].alias("point"), key.alias("key")))
        for kind, (c, key, exists) in enumerate(blocks)
    ]
    return records.select("*", F.inline(F.array_compact(F.array(*rows))))


def _share(point: str) -> Column:
    """Whether both records of a pair have this phone, address or city, and it isn't large."""
    same = F.col(f"left_{point}") == F.col(f"right_{point}")
    if point == "Address":
        same = same & F.col("left_City").eqNullSafe(F.col("right_City"))
    return F.coalesce(same & ~F.col(f"left_large_{point}"), F.lit(False))


def _same_letters(name: str, at_end: bool) -> Column:
    return _two_letters(F.col(f"left_{name}"), at_end).eqNullSafe(_two_letters(F.col(f"right_{name}"), at_end))


def _similar_names() -> Column:
    first, last = (_same_letters(c, False) | _same_letters(c, True) for c in NAMES)
    return first & last


def _first_shared_block() -> Column:
    """Whether two records that meet in a block of ``kind`` are candidates and share no block of an earlier kind."""
    kind = F.col("kind")
    in_city = ~_share("Phone") & ~_share("Address")
    for i, name in enumerate(NAMES):
        # They meet by the end of a name only if it starts differently.
        by_end = [k for k, at_end in enumerate(_AT_END, start=2) if at_end[i]]
        in_city = in_city & ~(kind.isin(by_end) & _same_letters(name, False))
    return F.when(kind == 0, _similar_names()).when(kind == 1, ~_share("Phone") & _similar_names()).otherwise(in_city)


def _level(field: str) -> Column:
    a, b = F.col(f"left_{field}"), F.col(f"right_{field}")
    if field in NAMES:
        # More errors than the limit are given as -1.
        level = F.pmod(F.levenshtein(a, b, _MAX_ERRORS), F.lit(_DIFFERENT + 1))
    else:
        level = F.when(a == b, _EQUAL).when(a != b, _DIFFERENT)
    return F.coalesce(level, F.lit(_UNKNOWN))


def _pattern() -> Column:
    """The levels of all fields as the digits of one number."""
    return reduce(add, (_level(c) * (_UNKNOWN + 1) ** i for i, c in enumerate(FIELDS)))


def _levels(pattern: int) -> tuple[int | None, ...]:
    digits = (pattern // (_UNKNOWN + 1) ** i % (_UNKNOWN + 1) for i in range(len(FIELDS)))
    return tuple(None if x == _UNKNOWN else x for x in digits)


def _mark_large(records: DataFrame, large: DataFrame | None) -> DataFrame:
    """Adds for each phone, address and city whether it is one of the ``large`` points."""
    for c, point in _points().items():
        if large is None:
            records = records.withColumn(f"large_{c}", F.lit(False))
        else:
            found = large.select(F.col("point").alias("_point"), F.lit(True).alias("_found"))
            records = records.withColumn("_of", point).join(found, F.col("_of") == F.col("_point"), "left")
            records = records.withColumn(f"large_{c}", F.col("_found").isNotNull()).drop("_of", "_point", "_found")
    return records


def compare_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left_id, pattern, n, right_id): the number of candidates that agree with a record in one way, and the lowest id of them.

    Candidates share a phone, an address or a city, and two letters at the start
    or end of each name. Where that makes a large block, as in a huge city, the
    whole names must be alike but for one error in each, so no large block is
    compared whole.
    """
    members = [_in_blocks(_mark_large(side, None)).select("point", "key") for side in (left, right)]
    sizes = members[0].unionAll(members[1]).groupBy("point", "key").agg(F.count("*").alias("n"))
    large = materialize(sizes.where(F.col("n") > _LARGE_BLOCK).select("point").distinct(), "large-points")
    any_large = not large.isEmpty()
    left, right = (_mark_large(side, broadcast_if_small(large) if any_large else None) for side in (left, right))

    of_left = [F.col(c).alias(f"left_{c}") for c in left.columns]
    of_right = [F.col(c).alias(f"right_{c}") for c in ("id", *FIELDS)]
    pairs = _in_blocks(left).select("key", "kind", *of_left).join(_in_blocks(right).select("key", *of_right), "key")
    # Records may meet in several blocks; they are compared in the first.
    pairs = pairs.where(_first_shared_block()).select("left_id", "right_id", _pattern().alias("pattern"))
    if any_large:

        def by_whole_names(side: DataFrame, id_col: str) -> DataFrame:
            points = F.array_compact(F.array(*(F.when(F.col(f"large_{c}"), point) for c, point in _points().items())))
            first, last = (_one_error_forms(F.col(c)) for c in NAMES)
            keys = lambda point: F.flatten(F.transform(first, lambda x: F.transform(last, lambda y: F.xxhash64(point, x, y))))
            return side.select(F.col("id").alias(id_col), F.explode(F.flatten(F.transform(points, keys))).alias("key"))

        compared = (_share("Phone") | _share("Address") | _share("City")) & _similar_names()
        alike = by_whole_names(left, "left_id").join(by_whole_names(right, "right_id"), "key").select("left_id", "right_id").distinct()
        alike = alike.join(left.select(*of_left), "left_id").join(right.select(*of_right), "right_id").where(~compared)
        pairs = pairs.unionByName(alike.select("left_id", "right_id", _pattern().alias("pattern")))
    return pairs.groupBy("left_id", "pattern").agg(F.count("*").alias("n"), F.min("right_id").alias("right_id"))


def learn_match_probabilities(counts: dict[tuple, int], rounds: int = 1000) -> dict[tuple, float]:
    """The probability that a pair is one person, for each pattern of levels, by expectation maximisation.

    ``counts`` has the number of pairs for each pattern: one level for each
    field, or None. Pairs of one person and pairs of two persons are taken as
    two groups that differ in how often each field has each level; sizes and
    frequencies are estimated in turns until they no longer change.
    """
    n_fields = len(next(iter(counts), ()))
    same, other, share = [list(_SAME_PERSON)] * n_fields, [list(_TWO_PERSONS)] * n_fields, 0.5
    found: dict[tuple, float] = {}
    for _ in range(rounds):
        before, found = found, {}
        for pattern in counts:
            odds = math.log(share / (1 - share))
            odds += sum(math.log(same[f][x] / other[f][x]) for f, x in enumerate(pattern) if x is not None)
            found[pattern] = 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0
        if before and max(abs(found[p] - before[p]) for p in counts) < 1e-7:
            break

        def frequencies(weight) -> list[list[float]]:
            result = []
            for f in range(n_fields):
                # A small count of its own keeps each level possible.
                levels = [0.1] * len(_SAME_PERSON)
                for pattern, n in counts.items():
                    if pattern[f] is not None:
                        levels[pattern[f]] += n * weight(found[pattern])
                result.append([x / sum(levels) for x in levels])
            return result

        same, other = frequencies(lambda p: p), frequencies(lambda p: 1 - p)
        total = sum(counts.values())
        share = (sum(n * found[p] for p, n in counts.items()) + 0.1) / (total + 0.2)
    return found


def match_people(
    contacts: DataFrame, persons: DataFrame, contact_id: str, person_id: str, min_probability: float = 0.5
) -> DataFrame:
    """(contact, person, ``probability``) for each contact that is recognised as one of ``persons``.

    Both tables have the columns ``FIELDS`` beside their id; any of them may be
    NULL. A contact is at most one person, so its candidates compete: if two
    fit equally well, neither is likely. Of equal candidates the lowest id
    counts. Contacts whose best candidate stays below ``min_probability`` are
    left out.
    """
    left = materialize(_prepared(contacts, contact_id), "contacts")
    right = materialize(_prepared(persons, person_id), "persons")
    compared = materialize(compare_candidates(left, right), "compared-candidates")
    # At most 5 x 5 x 3 x 3 x 3 patterns, however many pairs there are.
    counts = {r.pattern: r.n for r in compared.groupBy("pattern").agg(F.sum("n").alias("n")).collect()}
    probabilities = learn_match_probabilities({_levels(p): n for p, n in counts.items()})
    learned = contacts.sparkSession.createDataFrame([(p, probabilities[_levels(p)]) for p in counts], "pattern int, p double")

    odds = F.col("p") / F.greatest(1 - F.col("p"), F.lit(1e-12))
    # Dealt out by contact before the odds are added, as the plain rows are the smallest.
    scored = compared.repartition("left_id").join(F.broadcast(learned), "pattern").withColumn("odds", odds)
    best = scored.groupBy("left_id").agg(F.min_by("right_id", F.struct(-F.col("odds"), "right_id")).alias(person_id),
                                         F.max("odds").alias("best"), F.sum(F.col("n") * F.col("odds")).alias("all"))
    probability = F.round(F.col("best") / (1 + F.col("all")), 6)
    found = best.select(F.col("left_id").alias(contact_id), person_id, probability.alias("probability"))
    return found.where(F.col("probability") >= min_probability)
