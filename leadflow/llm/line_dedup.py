"""Removal of text blocks that an earlier document already holds, by pairwise line alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.session import materialize

_WORD_RUN = r"[^\x20\x09-\x0D]+"


def _anchors(early: list[int], late: list[int], a: range, b: range) -> list[tuple[int, int]]:
    """Patience step: the longest increasing chain of lines that are unique on both sides."""
    counts_a, counts_b = Counter(early[i] for i in a), Counter(late[j] for j in b)
    place = {early[i]: i for i in a if counts_a[early[i]] == 1}
    pairs = [(place[late[j]], j) for j in b if counts_b[late[j]] == 1 and late[j] in place]
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (i, _) in enumerate(pairs):
        pile = bisect_left(tops, i)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [i]
        ends[pile : pile + 1] = [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def patience_matches(early: list[int], late: list[int]) -> list[tuple[int, int]]:
    """Aligned (early, late) positions of equal lines, ascending in both.

    Common heads and tails are matched first, then lines unique on both sides
    anchor the rest. A stretch without such lines is split at its longest
    common block.
    """
    matches, todo = [], [(0, len(early), 0, len(late))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and early[a0] == late[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and early[a1 - 1] == late[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1 or not set(early[a0:a1]) & set(late[b0:b1]):
            continue
        anchors = _anchors(early, late, range(a0, a1), range(b0, b1))
        if not anchors:
            block = SequenceMatcher(None, early[a0:a1], late[b0:b1], autojunk=False).find_longest_match()
            anchors = [(a0 + block.a, b0 + block.b)]
        for i, j in [*anchors, (a1, b1)]:
            todo.append((a0, i, b0, j))
            a0, b0 = i, j
        # Each later stretch starts with its anchor, which the head match above takes.
    return sorted(matches)


def _shortest_runs(words: list[int | None], min_words: int) -> Iterator[tuple[int, int]]:
    """(first, last) of the shortest runs with ``min_words`` words, from each line on and up to each line.

    Together they cover every longer run. None ends a run.
    """
    start = first = total = 0
    for last, n in enumerate(words):
        if n is None:
            start = first = last + 1
            total = 0
            continue
        total += n
        if start < first and total < min_words:
            yield first - 1, last
        while total >= min_words:
            yield first, last
            total -= words[first]
            first += 1


def common_blocks(
    early: list[int | None], late: list[int | None], late_words: list[int], min_words: int
) -> list[int]:
    """Positions of ``late`` in blocks of at least ``min_words`` words that ``early`` holds too.

    Runs of lines with just enough words are aligned instead of single lines,
    so that short common lines cannot keep a block from its place. Blocks may
    stand in another order or repeat: what is left is aligned again until the
    two have no run in common.

    Lines without words, given as None or by their count, need not be equal
    inside a block and go with it; next to it they go as far as ``early`` has
    such lines there too.
    """
    words = dict(zip(late, late_words)) | {None: 0}
    shared = set(early) & set(late)

    def runs(lines: list[int | None]) -> list[tuple[tuple[int, ...], int, int]]:
        places = [i for i, x in enumerate(lines) if words.get(x) != 0]
        worded = [lines[i] for i in places]
        spans = _shortest_runs([words[x] if x in shared else None for x in worded], min_words)
        return [(tuple(worded[first : last + 1]), places[first], places[last]) for first, last in spans]

    def wordless(lines: list[int | None], place: int, step: int) -> int:
        """Lines without words in a row next to ``place``."""
        n = 0
        while 0 <= place + step * (n + 1) < len(lines) and words.get(lines[place + step * (n + 1)]) == 0:
            n += 1
        return n

    held, rest = runs(early), runs(late)
    found: set[int] = set()
    while matches := patience_matches([run for run, *_ in held], [run for run, *_ in rest]):
        aligned = {held[i][0]: held[i][1:] for i, _ in matches}
        for run, first, last in rest:
            if run in aligned:
                before, behind = aligned[run]
                first -= min(wordless(late, first, -1), wordless(early, before, -1))
                last += min(wordless(late, last, 1), wordless(early, behind, 1))
                found.update(range(first, last + 1))
        held = [r for r in held if r[0] not in aligned]
        rest = [r for r in rest if r[0] not in aligned]
    return sorted(found)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once; an expression named inside a lambda is computed for each element."""
    return F.transform(F.array(value), use)[0]


def _line_runs(lines: Column, min_words: int) -> Column:
    """Hashes of the shortest runs with ``min_words`` words, from each line on and up to each line.

    Lines without words are passed over. Every line left has a word, so
    ``min_words`` lines always reach that number if enough text is there.
    """

    def grown(lines: Column) -> Column:
        runs = F.transform(
            lines,
            lambda line, i: F.aggregate(
                F.slice(lines, i + 1, F.lit(min_words)),
                F.struct(F.lit(0).alias("n"), F.array().cast("array<bigint>").alias("run")),
                lambda run, x: F.when(run["n"] >= min_words, run).otherwise(
                    F.struct((run["n"] + x["n_words"]).alias("n"), F.array_append(run["run"], x["hash"]).alias("run"))
                ),
            ),
        )
        return F.transform(F.filter(runs, lambda run: run["n"] >= min_words), lambda run: run["run"])

    # Hashed in the order of the text, so that a run found from both its ends counts once.
    onward = lambda lines: F.transform(grown(lines), lambda run: F.xxhash64(run))
    backward = lambda lines: F.transform(grown(lines), lambda run: F.xxhash64(F.reverse(run)))
    return _once(
        F.filter(lines, lambda x: x["n_words"] > 0), lambda x: F.array_union(onward(x), _once(F.reverse(x), backward))
    )


def remove_repeated_blocks(
    docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the blocks of lines that a document with a smaller id holds too.

    A block is a run of whole, equal lines with at least ``min_words`` words,
    whatever lines without words stand between them; shorter common lines
    (headings, licence notes) stay. Adds ``n_removed``
    (lines removed) and ``earlier_ids`` (documents they were found in). The
    earliest holder of a block always keeps it, so no text is lost.

    A single line is often frequent, so it is hashed with the lines behind it
    until ``min_words`` words are covered, which makes the hash rare, and also
    with the lines before it, so that short lines at the end of a block find
    the earliest holder of that end. Each document is paired with the earliest
    holder of each of its hashes; a group of copies of any size so gives one
    pair per document, and only line hashes meet.

    A null text stays null, and an empty one stays empty; a text whose lines
    are all repeats becomes empty. Ids that repeat are told apart by their text;
    rows that repeat both are one document, and all stay or lose the same lines.
    A null id counts as smaller than all others. Other columns pass through.
    """
    words = lambda line: F.regexp_count(line, F.lit(_WORD_RUN))
    lines = F.transform(
        F.split(text_col, "\n"), lambda x: F.struct(F.xxhash64(x).alias("hash"), words(x).alias("n_words"))
    )
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    hashed = docs.where(F.col(text_col).isNotNull()).select(key.alias("doc"), lines.alias("lines"))
    # Written, so that the joins below stand alone and Spark can split a document that most pairs hold.
    sequences = materialize(hashed.dropDuplicates(["doc"]), "line-hashes")
    runs = sequences.select("doc", F.explode(_line_runs(F.col("lines"), min_words)).alias("run"))
    # Most runs are in one document only. The others are written too, so that Spark can split one that many share.
    shared = runs.groupBy("run").agg(F.min("doc").alias("early"), F.max("doc").alias("last")).where("early < last")
    shared = materialize(shared.drop("last"), "shared-runs")
    pairs = runs.join(shared, "run").where("early < doc").select("doc", "early").distinct()

    late = sequences.select("doc", F.col("lines.hash").alias("late"), F.col("lines.n_words").alias("n_words"))
    early_lines = F.transform("lines", lambda x: F.when(x["n_words"] > 0, x["hash"]))
    early = sequences.select(F.col("doc").alias("early"), early_lines.alias("early_lines"))
    joined = pairs.join(late, "doc").join(early, "early").select(
        "doc", F.col("early.id").alias("early_id"), "early_lines", "late", "n_words"
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = [
                common_blocks(a.as_py(), b.as_py(), n.as_py(), min_words)
                for a, b, n in zip(batch.column("early_lines"), batch.column("late"), batch.column("n_words"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("early_id"), pa.array(positions, pa.list_(pa.int32()))],
                names=["doc", "early_id", "positions"],
            )

    schema = joined.select("doc", "early_id").withColumn("positions", F.array().cast("array<int>")).schema
    removed = (
        joined.mapInArrow(align, schema)
        .where(F.size("positions") > 0)
        .groupBy("doc")
        .agg(F.flatten(F.collect_list("positions")).alias("_removed"), F.sort_array(F.collect_set("early_id")).alias("_earlier"))
        .withColumnRenamed("doc", "_doc")
    )
    places = lambda split: F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_removed"))
    rest = _once(
        F.split(text_col, "\n"), lambda split: F.array_join(F.transform(places(split), lambda i: F.get(split, i)), "\n")
    )
    return (
        docs.join(removed, key == F.col("_doc"), "left")
        .withColumn("n_removed", F.coalesce(F.size(F.array_distinct("_removed")), F.lit(0)))
        .withColumn("earlier_ids", F.coalesce("_earlier", F.array().cast(removed.schema["_earlier"].dataType)))
        .withColumn(text_col, F.when(F.col("_doc").isNull(), F.col(text_col)).otherwise(rest))
        .drop("_doc", "_removed", "_earlier")
    )
