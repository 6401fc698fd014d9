"""Near-duplicate documents by SimHash fingerprints and ball hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.components import connected_components
from leadflow.session import materialize

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash: a bit is 1 if over half of the shingles' hashes have it set.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle is one shingle; without words, and
    for null, the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        part = words[start : min(start + _SHINGLES_AT_ONCE, n) + size - 1]
        hashes = [xxhash.xxh64_digest(b" ".join(s), _HASH_SEED) for s in zip(*(part[i:] for i in range(size)))]
        ones += np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, shingle_words: int, text_col: str = "text") -> DataFrame:
    """``docs`` with its text column replaced by the long ``fingerprint``."""
    kept = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(text_col)]
            columns = [batch.column(c) for c in kept] + [pa.array(prints, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "fingerprint"])

    schema = docs.select(*kept).withColumn("fingerprint", F.lit(0).cast("long")).schema
    return docs.select(*kept, text_col).mapInArrow(run, schema)


def _as_long(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def ball_variants(max_bits: int, blocks: int) -> list[tuple[int, int]]:
    """(mask, flip) of every variant that a fingerprint emits: ``(fingerprint & mask) ^ flip``.

    Two fingerprints within ``2 r`` bits meet in a variant within ``r`` bits
    of both. The half of an odd distance ``2 r + 1`` is not whole, so one
    block of bits at a time is left out: where the left-out block holds a
    differing bit, ``2 r`` remain. An even distance needs no such masks, but
    they bound how many fingerprints can share a variant, so both use them.
    """
    if max_bits not in (2, 3) or blocks < 2:
        raise ValueError("distances of 2 or 3 bits and at least 2 blocks are supported")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    variants = []
    for block, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = ((1 << 64) - 1) ^ ((1 << high) - (1 << low))
        tag = block << low
        flips = [0, *(1 << bit for bit in range(64) if mask >> bit & 1)]
        variants += [(_as_long(mask), _as_long(flip ^ tag)) for flip in flips]
    return variants


def _differing_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bits that differ; counted unsigned, as numpy counts the bits of a signed number's absolute value."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def _bucket_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the bucket's members exactly as all their pairs within ``max_bits`` do."""
    links, waiting = [], members
    while len(waiting) > 1:
        seed, frontier, waiting = waiting[0], [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            near = _differing_bits(waiting, frontier.pop()) <= max_bits
            found, waiting = waiting[near], waiting[~near]
            links += [(int(f), int(seed)) for f in found]
            frontier.extend(found)
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 3, blocks: int = 4) -> DataFrame:
    """Edges (node, neighbour) that connect the distinct longs of ``fingerprint`` within ``max_bits`` bits.

    The variants are shuffled by value and sorted; each run of equal variants
    is a bucket whose members are verified by their true distance. A bucket
    yields at most one link per member, never all pairs. With 64-bit
    fingerprints and 4 blocks it can hold 49 * 2**16 fingerprints at most, so
    one always fits in a task whatever the corpus size.
    """
    variants = F.array(*(F.struct(F.lit(m).alias("mask"), F.lit(f).alias("flip")) for m, f in ball_variants(max_bits, blocks)))
    emitted = prints.select("fingerprint", F.explode(variants).alias("v")).select(
        F.col("fingerprint").bitwiseAND(F.col("v.mask")).bitwiseXOR(F.col("v.flip")).alias("variant"), "fingerprint"
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, np.int64)
        keys, prints = empty, empty

        def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else empty
            sizes = np.diff(np.r_[starts, len(keys)])
            pairs = starts[sizes == 2]
            left, right = prints[pairs], prints[pairs + 1]
            near = _differing_bits(left, right) <= max_bits
            larger = [
                link
                for start, size in zip(starts[sizes > 2], sizes[sizes > 2])
                for link in _bucket_links(prints[start : start + size], max_bits)
            ]
            more = np.array(larger, np.int64).reshape(-1, 2)
            nodes = np.unique(np.r_[np.c_[right[near], left[near]], more], axis=0)
            return pa.RecordBatch.from_arrays([pa.array(nodes[:, 0]), pa.array(nodes[:, 1])], names=["node", "neighbour"])

        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy()]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield links(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield links(keys, prints)

    return (
        emitted.repartition("variant")
        .sortWithinPartitions("variant", "fingerprint")
        .mapInArrow(verify, "node long, neighbour long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` without its text, with ``fingerprint``, ``root_fingerprint`` (longs) and ``component_id``.

    Documents are linked where their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that a document
    reaches over links. Copies share a fingerprint and are folded before any
    link is looked for, so a group of copies costs one fingerprint. Null and
    wordless texts have fingerprint 0 and are linked like any other. Rows
    without an id are labelled too, but never give a component its id, which
    is null if none of its rows has one. Where ids are missing or repeat, two
    components can so have the same ``component_id``; ``root_fingerprint``, the
    smallest fingerprint of the component, always tells them apart. Repeated
    rows each come back; other columns pass through untouched. An empty table
    gives no rows.
    """
    prints = materialize(add_fingerprints(docs, shingle_words, text_col), "fingerprints")
    first = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = first.join(roots, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("reached_id"))
    reached = linked.join(smallest, "root").select("fingerprint", "root", "reached_id")
    component = first.join(reached, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("root_fingerprint"),
        F.coalesce("reached_id", "first_id").alias("component_id"),
    )
    # Written, so that the last join stands alone and Spark can split a fingerprint that many copies share.
    labelled = prints.join(materialize(component, "components"), "fingerprint")
    return labelled.select(*prints.columns, "root_fingerprint", "component_id")


def fingerprint_text(fingerprint: str = "fingerprint"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
