"""Token ids as ORC files: integer run lengths, row indexes and Bloom filters on document ids."""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.bpe import TextEncoder, byte_alphabet, id_lists

_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


@lru_cache(2)
def library_text_encoder(spec: str) -> TextEncoder:
    """Encodes with the tokenizers library, each distinct word once per cache."""

    def word_encoder(_, tokenizer):
        model, alphabet = tokenizer.model, byte_alphabet()
        # Words come normalised and split already, so the tokenizer's model alone is needed.
        return lambda word: array("I", [t.id for t in model.tokenize("".join([alphabet[b] for b in word.encode()]))]).tobytes()

    return TextEncoder(spec, word_encoder)


def write_token_ids(
    docs: DataFrame, spec: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the token ids of every text, with ``end_id`` behind them, in ascending id order to ``path``.

    Each file holds one range of ids, null first, and its rows are sorted; rows
    that share an id are ordered by a hash of their text, so that even an id on
    most rows spreads over files. A file has the columns ``shard`` (the place
    of its range), ``doc_id``, ``ids`` and ``end`` (tokens in the file up to and
    with this document). A null or empty text has the end id alone.

    A reader fetches single stripes, in parallel, and skips those whose ranges
    or Bloom filters on ``doc_id`` exclude the ids it looks for.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, end = library_text_encoder(spec), TaskContext.get().partitionId(), 0
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = id_lists([encoder(t.as_py()) + last for t in batch.column(1)])
            ends = end + ids.offsets.to_numpy()[1:].astype(np.int64)
            end = int(ends[-1]) if len(ends) else end
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(ends), pa.int32()), batch.column(0), ids, pa.array(ends)],
                names=["shard", "doc_id", "ids", "end"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    schema = rows.select(F.lit(0).alias("shard"), "doc_id", F.array(F.lit(0)).alias("ids"), F.lit(0).cast("long").alias("end"))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(encode, schema.schema).write.options(**_ORC_OPTIONS).orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Rows of :func:`write_token_ids`: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    Only the sums of the files meet in one place, one row for each file.
    """
    files = spark.read.orc(path)
    totals = files.groupBy("shard").agg(F.max("end").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    start = F.col("offset") + F.col("end") - F.size("ids")
    return files.join(F.broadcast(offsets), "shard").select("doc_id", start.alias("start"), "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Rows of :func:`read_token_ids` with ``n_tokens`` and ``ids_crc32`` in place of ``ids``.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            columns = [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    schema = tokens.select("doc_id", "start", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("ids_crc32"))
    return tokens.mapInArrow(run, schema.schema)
