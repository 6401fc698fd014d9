"""Fill-in-middle training texts: cuts at line ends, found in a compressed set of the text's boundaries."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_SPAN = 1 << 16
_BITMAP_BYTES = _SPAN // 8
_LINE_FEED = 10


class _Array:
    """Ascending offsets, each stored: for few line ends."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class _Runs:
    """Offsets in a row stored by first offset and running length: for stretches of empty lines."""

    def __init__(self, offsets: np.ndarray, breaks: np.ndarray):
        self.before = np.r_[0, breaks]
        self.first = offsets[self.before].astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


class _Bitmap:
    """One bit for each character, with running counts by byte: for many very short lines."""

    def __init__(self, is_end: np.ndarray):
        self.bytes = np.packbits(is_end, bitorder="little")
        self.counts = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int32)

    def select(self, k: int) -> int:
        place = int(np.searchsorted(self.counts, k, side="right"))
        left = k - int(self.counts[place - 1]) if place else k
        return 8 * place + int(np.flatnonzero(np.unpackbits(self.bytes[place : place + 1], bitorder="little"))[left])


def _container(is_end: np.ndarray) -> _Array | _Runs | _Bitmap:
    """The smallest of the three forms that hold the marked offsets of one span."""
    offsets = np.flatnonzero(is_end)
    breaks = np.flatnonzero(np.diff(offsets) != 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(offsets), _BITMAP_BYTES):
        return _Runs(offsets, breaks)
    return _Array(offsets) if 2 * len(offsets) <= _BITMAP_BYTES else _Bitmap(is_end)


class LineEnds:
    """The offsets behind each line of a text, in code points; a last line needs no line feed.

    Each span of 65,536 characters has a container of its own, and running
    counts over the containers lead to the one that holds the k-th line.
    """

    def __init__(self, text: str):
        self.containers, counts = [], [0]
        for start in range(0, len(text), _SPAN):
            is_end = np.frombuffer(text[start : start + _SPAN].encode("utf-32-le"), "<u4") == _LINE_FEED
            if start + _SPAN >= len(text):
                is_end[-1] = True
            self.containers.append(_container(is_end) if is_end.any() else None)
            counts.append(counts[-1] + int(np.count_nonzero(is_end)))
        self.counts = np.array(counts)

    def __len__(self) -> int:
        return int(self.counts[-1])

    def after(self, lines: int) -> int:
        """The offset behind the first ``lines`` lines."""
        if not lines:
            return 0
        span = int(np.searchsorted(self.counts, lines, side="left")) - 1
        return span * _SPAN + self.containers[span].select(lines - 1 - int(self.counts[span])) + 1


@F.arrow_udf(StructType().add("n_lines", LongType()).add("first", LongType()).add("second", LongType()))
def _line_cuts(text: pa.Array, draw: pa.Array, other_draw: pa.Array) -> pa.Array:
    """A text's number of lines, and the offsets behind as many lines as two draws say, the smaller first."""
    found = []
    for t, a, b in zip(text, draw, other_draw):
        ends = LineEnds(t.as_py())
        places = len(ends) + 1
        low, high = sorted((a.as_py() % places, b.as_py() % places))
        found.append((len(ends), ends.after(low), ends.after(high)))
    columns = zip(*found) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_lines", "first", "second"])


def _check_marks(marks: Sequence[str]) -> None:
    for mark in marks:
        for other in marks:
            if any(other.startswith(mark[i:]) for i in range(1, len(mark))) or (mark != other and mark in other):
                raise ValueError(f"the marks {mark!r} and {other!r} can overlap, so texts could not be restored")
    if len(set(marks)) != 3 or "" in marks:
        raise ValueError("three different marks are needed")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 0,
    percent: int = 100,
    suffix_first_percent: int = 50,
    marks: tuple[str, str, str] = MARKS,
    id_col: str = "doc_id",
    text_col: str = "text",
    into: str = "middle",
) -> DataFrame:
    """``docs`` with a column ``into`` that holds each text rearranged, so that a model learns to fill its middle.

    A text is cut behind two randomly drawn lines into prefix, middle and
    suffix. ``into`` is a struct: ``form`` (``psm``: prefix, suffix, middle,
    each behind its mark; ``spm``: suffix first; ``plain``: the text as it
    is), ``text``, ``n_lines``, and ``prefix_chars`` and ``middle_chars`` in
    code points, null if plain. ``percent`` of the texts are rearranged, and
    ``suffix_first_percent`` of these have the suffix first.

    The draws depend only on ``seed`` and the id, so a run can be repeated; a
    missing id draws like an empty one, and repeated rows come out alike. Null
    texts read as empty. Empty texts and those that hold a mark stay plain. A
    text without a line feed is one line. Other columns pass through; a column
    named ``into`` is replaced. :func:`restored_text` undoes the change.
    """
    _check_marks(marks)
    prefix_mark, suffix_mark, middle_mark = map(F.lit, marks)
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    digest = F.sha2(key.cast("binary"), 256)
    draws = [F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint") for start in (1, 9, 17, 25)]

    holds_mark = F.contains(text, prefix_mark) | F.contains(text, suffix_mark) | F.contains(text, middle_mark)
    plain = (text == "") | holds_mark | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    docs = docs.withColumn(into, F.struct(form.alias("form"), _line_cuts(text, draws[0], draws[1]).alias("cut")))

    form, first, second = F.col(into)["form"], F.col(into)["cut"]["first"], F.col(into)["cut"]["second"]
    prefix = F.concat(prefix_mark, F.substring(text, F.lit(1), first.cast("int")))
    middle = F.concat(middle_mark, F.substring(text, (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(suffix_mark, F.substring(text, (second + 1).cast("int"), F.length(text)))
    output = (
        F.when(form == "psm", F.concat(prefix, suffix, middle)).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(text)
    )
    return docs.withColumn(
        into,
        F.struct(
            form.alias("form"),
            output.alias("text"),
            F.col(into)["cut"]["n_lines"].alias("n_lines"),
            F.when(form != "plain", first).alias("prefix_chars"),
            F.when(form != "plain", second - first).alias("middle_chars"),
        ),
    )


def restored_text(form: Column, text: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original of a text that :func:`fill_in_middle` gave this form."""
    quoted = "|".join(r"\Q" + mark + r"\E" for mark in marks)
    parts = F.split(text, quoted, -1)
    return (
        F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
        .otherwise(text)
    )
