"""Packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from leadflow.session import materialize

SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)


def attention_cost(length: int) -> float:
    """Relative cost of a training step on one sequence: a linear part and a quadratic one for attention."""
    return length * (1 + length / 65536)


def best_fit(
    sizes: list[int], capacities: tuple[int, ...] = SEQUENCE_LENGTHS, cost: Callable[[int], float] = attention_cost
) -> tuple[list[int], list[int], list[int]]:
    """Packs items that fit the largest capacity; returns (bin, offset) of each item and the capacity of each bin.

    Items go, largest first, into the open bin with the least room that holds
    them. Where none does, a bin of the size opens that costs least per unit
    it is going to hold: the item and what the items still to come can add to
    the room behind it. Last, each bin shrinks to the cheapest size that holds
    its contents.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    ascending = [sizes[i] for i in reversed(order)]
    volume = [0]
    for size in ascending:
        volume.append(volume[-1] + size)
    bins, offsets, used = [0] * len(sizes), [0] * len(sizes), []
    rooms: list[int] = []
    with_room: dict[int, list[tuple[int, int]]] = {}
    for done, item in enumerate(order):
        size, waiting = sizes[item], len(sizes) - done - 1
        place = bisect_left(rooms, size)
        if place < len(rooms):
            room = rooms[place]
            number, capacity = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[place]
        else:

            def unit_cost(c: int) -> float:
                more = volume[min(bisect_right(ascending, c - size), waiting)]
                return cost(c) / (size + min(c - size, more))

            capacity = min((c for c in capacities if c >= size), key=unit_cost)
            number, room = len(used), capacity
            used.append(0)
        bins[item], offsets[item] = number, used[number]
        used[number] += size
        if left := room - size:
            if left not in with_room:
                insort(rooms, left)
                with_room[left] = []
            with_room[left].append((number, capacity))
    return bins, offsets, [min((c for c in capacities if c >= u), key=cost) for u in used]


def pack_documents(
    docs: DataFrame,
    length: Column,
    capacities: tuple[int, ...] = SEQUENCE_LENGTHS,
    cost: Callable[[int], float] = attention_cost,
    id_col: str = "doc_id",
    items_per_task: int = 100_000,
) -> DataFrame:
    """Where each document stands in the packed sequences.

    ``length`` is a document's length in tokens, end mark included. One longer
    than the largest capacity is cut into pieces of that size and a rest.
    Returns a row for each piece: the document's id (``doc_id``), ``start`` and
    ``length`` of the piece in it, ``sequence_id``, ``sequence_length`` and
    ``position`` in the sequence. Every token is in exactly one piece.

    Pieces are dealt at random to groups of about ``items_per_task``, each
    packed on its own; with so many pieces to choose from, a group wastes no
    more than the whole would. Only lengths are shuffled, no texts. Lengths
    that are null or below 1 have no tokens, so these rows are left out; rows
    that share an id are packed one by one.
    """
    largest = max(capacities)
    measured = materialize(
        docs.select(F.col(id_col).alias("doc_id"), length.cast("long").alias("n"), F.monotonically_increasing_id().alias("row")),
        "document-lengths",
    )
    starts = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(largest).cast("long"))
    pieces = measured.where("n > 0").select("doc_id", "n", "row", F.explode(starts).alias("start"))
    pieces = pieces.select("doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(largest)).alias("length"), "row")
    count = measured.where("n > 0").agg(F.sum(F.ceil(F.col("n") / largest))).first()[0] or 0
    groups = -(-count // items_per_task) or 1
    dealt = pieces.select(F.pmod(F.xxhash64("row", "start"), F.lit(groups)).alias("group"), "doc_id", "start", "length")

    def pack(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(group)
        bins, offsets, lengths = best_fit(table["length"].to_pylist(), capacities, cost)
        bins = np.array(bins, np.int64)
        packed = table.drop_columns(["group"]).append_column("sequence_id", pa.array(bins + (table["group"][0].as_py() << 32)))
        packed = packed.append_column("sequence_length", pa.array(np.array(lengths, np.int64)[bins]))
        yield from packed.append_column("position", pa.array(offsets, pa.int64())).to_batches()

    zero = F.lit(0).cast("long")
    schema = pieces.select("doc_id", "start", "length", zero.alias("sequence_id"), zero.alias("sequence_length"), zero.alias("position"))
    return dealt.groupBy("group").applyInArrow(pack, schema.schema)


def _halved(tokens: Column) -> Column:
    """The tokens in two bytes each, or null if one of them doesn't fit; :func:`_widened` is the way back."""
    fits = (F.array_min(tokens) >= 0) & (F.array_max(tokens) < 1 << 16)
    return F.when(fits, F.transform(tokens, lambda t: (t - (1 << 15)).cast("short")))


def _widened(halved: Column, token_type: DataType) -> Column:
    return F.transform(halved, lambda t: (t + F.lit(1 << 15)).cast(token_type))


def pack_tokens(
    docs: DataFrame,
    capacities: tuple[int, ...] = SEQUENCE_LENGTHS,
    cost: Callable[[int], float] = attention_cost,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """The packed sequences with their tokens: the rows of :func:`pack_documents`, each with the token ``ids`` of its piece.

    ``ids_col`` holds a document's tokens, end mark included. The pieces of a
    sequence, by ``position``, are what a model trains on; those of a document,
    by ``start``, give its tokens again. Null and empty lists have no rows.

    Tokens are shuffled once, to meet their places. Those of a vocabulary of up
    to 65,536 take two bytes each on the way.
    """
    largest = max(capacities)
    row = F.monotonically_increasing_id().alias("row")
    starts = F.sequence(F.lit(0), F.size(ids_col) - 1, F.lit(largest))
    cut = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.slice(ids_col, i + 1, F.lit(largest)).alias("ids")))
    whole = docs.where(F.size(ids_col) > 0).select(F.col(id_col).alias("doc_id"), row, F.col(ids_col))
    pieces = materialize(whole.select("doc_id", "row", F.inline(cut)), "token-pieces")
    keyed = pieces.withColumn("piece", F.struct("row", "start"))
    packed = pack_documents(keyed, F.size("ids"), capacities, cost, id_col="piece").select(
        F.col("doc_id.row").alias("row"), F.col("doc_id.start").alias("start"), "length", "sequence_id", "sequence_length", "position"
    )
    halved = _halved(F.col("ids"))
    moved = pieces.select("doc_id", "row", "start", halved.alias("halved"), F.when(halved.isNull(), F.col("ids")).alias("ids"))
    ids = F.coalesce("ids", _widened(F.col("halved"), pieces.schema["ids"].dataType.elementType)).alias("ids")
    columns = ("doc_id", "start", "length", "sequence_id", "sequence_length", "position")
    return moved.join(packed, ["row", "start"]).select(*columns, ids)
