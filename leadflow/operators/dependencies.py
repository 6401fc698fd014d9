"""Which columns of a table determine which others."""

from __future__ import annotations

from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadflow.session import materialize

# About so many rows are tried with every set. A table of at most so many is then done.
TRIED_ROWS = 1000

# Of what is left, one in so many values of a set's most varied column is tried, with all its rows.
TRIED_SHARES = (512, 64)

# So many sets are confirmed on all rows at once.
SETS_AT_ONCE = 16

# So many groups that speak against a set are looked at closely at once.
MIXED_GROUPS = 10_000

Sets = dict[tuple[int, ...], set[int]]


def _numbered(sets: list[tuple[int, ...]], which: list[int]) -> Column:
    """An array of the sets at the places ``which``, each with its number and members."""
    return F.array(*(F.struct(F.lit(i).alias("set"), F.array(*map(F.lit, sets[i])).cast("array<int>").alias("members")) for i in which))


def _hashes(columns) -> list[Column]:
    return [F.col(f"h{c}") for c in sorted(columns)]


def _keep_undisputed(rows: DataFrame, open_columns: Sets, n_columns: int) -> Sets:
    """The open columns of each set that have one value wherever the whole set agrees in ``rows``.

    ``rows`` has a row of the table for each set ``s`` to be tried with it. The
    answer has one row for each set, however many rows the table has.
    """
    sets = list(open_columns)
    keyed = rows.withColumn("key", F.transform("s.members", lambda i: F.get("texts", i)))
    groups = keyed.groupBy("s.set", "key").agg(*((F.min(f"h{c}") == F.max(f"h{c}")).alias(f"same{c}") for c in range(n_columns)))
    answers = groups.groupBy("set").agg(*(F.bool_and(f"same{c}").alias(f"same{c}") for c in range(n_columns))).collect()
    disputed = {sets[r["set"]]: {c for c in range(n_columns) if not r[f"same{c}"]} for r in answers}
    # Nothing speaks against a set without rows.
    left = {s: found - disputed.get(s, set()) for s, found in open_columns.items()}
    return {s: found for s, found in left.items() if found}


def _whole_groups(values: DataFrame, sets: list[tuple[int, ...]], varied: list[int], share: int) -> DataFrame:
    """For each set, all rows with some values of its most varied column."""
    by_column: dict[int, list[int]] = {}
    for i, members in enumerate(sets):
        by_column.setdefault(max(members, key=varied.__getitem__), []).append(i)
    tried = (F.when(F.pmod(F.col(f"h{c}"), F.lit(share)) == 0, _numbered(sets, which)) for c, which in by_column.items())
    return values.select("*", F.explode(F.flatten(F.array_compact(F.array(*tried)))).alias("s"))


def _group_key(number: int, members: tuple[int, ...]) -> Column:
    return F.xxhash64(F.lit(number), *_hashes(members))


def compared_together(values: DataFrame, open_columns: Sets) -> DataFrame:
    """(set, group, low, high): the least and greatest hash of all open columns in each group of rows that agree in a set."""
    pairs = (F.struct(F.lit(i).alias("set"), _group_key(i, s).alias("group"), F.xxhash64(*_hashes(left)).alias("rest")) for i, (s, left) in enumerate(open_columns.items()))
    return values.select(F.inline(F.array(*pairs))).groupBy("set", "group").agg(F.min("rest").alias("low"), F.max("rest").alias("high"))


def _confirm(values: DataFrame, open_columns: Sets, n_columns: int) -> Sets:
    """The open columns that each set determines in all rows.

    A set's open columns are first compared together, so that only a few numbers
    for each row and set are shuffled. Only groups in which they differ are
    looked at column by column.
    """
    confirmed: Sets = {}
    while open_columns:
        sets = list(open_columns)
        place = F.row_number().over(Window.partitionBy("set").orderBy("group"))
        mixed = compared_together(values, open_columns).where("low != high").select("set", "group", place.alias("place"))
        mixed = materialize(mixed.where(F.col("place") <= MIXED_GROUPS).drop("place"), "mixed-groups")
        found = {sets[r["set"]]: r["n"] for r in mixed.groupBy("set").agg(F.count("*").alias("n")).collect()}
        confirmed |= {s: left for s, left in open_columns.items() if s not in found}
        if not found:
            break
        keys = (F.struct(_numbered(sets, [i])[0].alias("s"), F.lit(i).alias("set"), _group_key(i, s).alias("group")) for i, s in enumerate(sets) if s in found)
        rows = values.select("*", F.inline(F.array(*keys))).join(F.broadcast(mixed), ["set", "group"], "left_semi")
        left = {s: c for s, c in _keep_undisputed(rows, open_columns, n_columns).items() if s in found}
        # If not all groups against a set were looked at, what is left of it is compared again.
        confirmed |= {s: c for s, c in left.items() if found[s] < MIXED_GROUPS}
        open_columns = {s: c for s, c in left.items() if found[s] == MIXED_GROUPS}
    return confirmed


def column_dependencies(df: DataFrame, columns: list[str], max_size: int = 2) -> DataFrame:
    """(determinant, dependent): every column with each minimal set of at most ``max_size`` others that determines it.

    No two rows that agree in the whole set, NULLs included, differ in the
    column. A column with a single value has the empty set. Sets are tried by
    size: a column that a part of a set determines isn't asked for again, and a
    set that holds such a column can't be minimal. What is left is refuted on
    some rows where possible, and confirmed on all rows. Sets are grouped by
    their values; within a group, the other columns are compared by 64-bit
    hashes.
    """
    texts = F.array(*(F.col(c).cast("string") for c in columns)).alias("texts")
    values = df.select(texts, *(F.xxhash64(c).alias(f"h{i}") for i, c in enumerate(columns)))
    size_of = df.agg(F.count("*"), *(F.approx_count_distinct(c) for c in columns)).first()
    n_rows, varied = size_of[0], list(size_of[1:])
    one_in = max(1, n_rows // TRIED_ROWS)
    some_rows = values.where(F.pmod(F.xxhash64(F.lit(0), *_hashes(range(len(columns)))), F.lit(one_in)) == 0)
    known: Sets = {}
    minimal: list[tuple[str, str]] = []
    for size in range(max_size + 1):
        open_columns: Sets = {}
        for members in combinations(range(len(columns)), size):
            by_parts = set().union(*(known.get(part, set()) for n in range(size) for part in combinations(members, n)))
            if not by_parts & set(members) and (left := set(range(len(columns))) - by_parts - set(members)):
                open_columns[members] = left
        if open_columns:
            every_set = F.explode(_numbered(list(open_columns), list(range(len(open_columns))))).alias("s")
            open_columns = _keep_undisputed(some_rows.select("*", every_set), open_columns, len(columns))
        if one_in > 1:
            for share in TRIED_SHARES if size else ():
                if open_columns:
                    tried = _whole_groups(values, list(open_columns), varied, share)
                    open_columns = _keep_undisputed(tried, open_columns, len(columns))
            parts = [_confirm(values, dict(part), len(columns)) for part in batched(open_columns.items(), SETS_AT_ONCE)]
            open_columns = {s: c for part in parts for s, c in part.items()}
        known |= open_columns
        minimal += [(",".join(columns[i] for i in s), columns[c]) for s, found in open_columns.items() for c in sorted(found)]
    return df.sparkSession.createDataFrame(minimal, "determinant string, dependent string")
