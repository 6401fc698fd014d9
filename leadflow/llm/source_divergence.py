"""How far sources differ in their use of words, from joint tables of word frequencies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.session import materialize

# A share of 1 in units of a billionth.
UNIT = 1_000_000_000
# Terms and sources of one block of the matrix product.
_BLOCK_TERMS = 256
_BLOCK_SOURCES = 32

# Bytes of text whose terms a task counts at once.
_TEXT_AT_ONCE = 1 << 24

# UTF-8 bytes of terms: letters A to Z, which are lower-cased, and characters beyond ASCII. Others become blanks.
_TERM_BYTES = bytes(b + 32 * (b < 97) if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms counted by (lang, source) over parts of the texts that fit into memory."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            limit = (sizes[start - 1] if start else 0) + _TEXT_AT_ONCE
            end = max(start + 1, int(np.searchsorted(sizes, limit, side="right")))
            yield _count_part(batch.slice(start, end - start))
            start = end


def _count_part(part: pa.RecordBatch) -> pa.RecordBatch:
    _, offsets, data = part["text"].buffers()
    terms = pa.py_buffer((data or pa.py_buffer(b"")).to_pybytes().translate(_TERM_BYTES))
    words = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(part), offsets, terms, offset=part["text"].offset))
    doc, words = pc.list_parent_indices(words).to_numpy(), words.flatten()
    doc, words = doc[pc.not_equal(words, "").to_numpy(zero_copy_only=False)], words.filter(pc.not_equal(words, ""))
    words = words.dictionary_encode()
    n_terms, term = max(len(words.dictionary), 1), words.indices.to_numpy().astype(np.int64)

    keys, group = {}, np.empty(len(part), np.int64)
    for i, key in enumerate(zip(part["lang"].to_pylist(), part["source"].to_pylist())):
        group[i] = keys.setdefault(key, len(keys))
    found, n = np.unique(group[doc] * n_terms + term, return_counts=True)
    # Asked for counts, numpy sorts, which is faster here than its table of distinct values.
    held, _ = np.unique(doc.astype(np.int64) * n_terms + term, return_counts=True)
    # The same groups' terms in the same order, each counted once for a document.
    _, docs = np.unique(group[held // n_terms] * n_terms + held % n_terms, return_counts=True)
    langs, sources = (pa.array([key[i] for key in keys], pa.string()).take(pa.array(found // n_terms)) for i in (0, 1))
    columns = [langs, sources, words.dictionary.take(pa.array(found % n_terms)), pa.array(n), pa.array(docs)]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): a term's occurrences in a group and the documents that hold it."""
    counted = docs.select("lang", "source", "text").mapInArrow(
        _counted_terms, "lang string, source string, term string, n long, docs long"
    )
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column | str, total: str = "total", terms: str = "n_terms") -> Column:
    """The smoothed share of a term, 1 + floor(UNIT * (count + 2) / (total + 2 * terms)), in exact decimals."""
    return F.expr(f"1 + cast({UNIT} as decimal(10, 0)) * ({count} + 2) div (cast({total} as decimal(20, 0)) + 2 * {terms})")


def _distance(p: str, q: str) -> Column:
    """floor((p - q)^2 / (p + q)); shares are at most UNIT + 1, so the square fits a long."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _block_product(key: tuple, rows: pa.Table) -> pa.Table:
    """Sums of distances between the sources of a block, and the number of terms they cover.

    Each source's shares of the block's terms are its levels, and a level's
    indicator column says which terms have it. The product of these columns
    with all others counts the terms for each pair of levels; a pair's distance
    is then computed once, however many terms have it.
    """
    lang, _, low, high = (k.as_py() for k in key)
    sources, terms = rows["source"].combine_chunks().dictionary_encode(), rows["term"].combine_chunks().dictionary_encode()
    names, n_terms = sources.dictionary.to_pylist(), len(terms.dictionary)
    found = {"lang": [], "source": [], "other": [], "value": [], "covered": []}
    if n_terms and len(names) > 1:
        source, share = sources.indices.to_numpy(), rows["share"].to_numpy()
        blocks = np.zeros(len(names), np.int64)
        blocks[source] = rows["block"].to_numpy()
        absent = rows["term"].is_null().to_numpy()
        levels = np.zeros((n_terms, len(names)), np.int64)
        base = np.zeros(len(names), np.int64)
        base[source[absent]] = share[absent]
        levels[:] = base
        term = terms.indices.to_numpy(zero_copy_only=False)
        levels[term[~absent].astype(np.int64), source[~absent]] = share[~absent]

        values, starts, indicators = [], [0], []
        for column in levels.T:
            value, place = np.unique(column, return_inverse=True)
            indicator = np.zeros((n_terms, len(value)), np.float32)
            indicator[np.arange(n_terms), place] = 1
            values.append(value)
            indicators.append(indicator)
            starts.append(starts[-1] + len(value))
        every, all_values = np.concatenate(indicators, axis=1), np.concatenate(values)
        for i, name in enumerate(names):
            if blocks[i] != low:
                continue
            # At most 256 terms: 32-bit floats count them exactly.
            joint = (indicators[i].T @ every).astype(np.int64)
            p = values[i][:, None]
            price = (p - all_values) ** 2 // (p + all_values)
            sums = np.add.reduceat((joint * price).sum(axis=0), starts[:-1])
            for j, other in enumerate(names):
                if blocks[j] == high and (low < high or name < other):
                    for column, entry in zip(found.values(), (lang, name, other, int(sums[j]), n_terms)):
                        column.append(entry)
    kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.table([pa.array(v, k) for v, k in zip(found.values(), kinds)], names=list(found))


def _pair_sums(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, other, value, covered): distances summed over the terms that their blocks hold."""
    n_blocks = F.ceil(F.col("n_terms") / _BLOCK_TERMS).cast("int")
    n_columns = F.ceil(F.col("n_sources") / _BLOCK_SOURCES).cast("int")
    block = F.pmod(F.xxhash64("source"), n_columns).cast("int")
    of_terms = cells.withColumn("term_block", F.pmod(F.xxhash64("term"), n_blocks).cast("int"))
    # Every block also gets each source's share of a term that it lacks.
    lacking = groups.where("n_terms > 0").select(
        "*", F.lit(None).cast("string").alias("term"), F.col("base").alias("share"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("term_block"),
    )
    columns = ("lang", "source", "term", "share", "term_block", "n_sources")
    rows = of_terms.select(*columns).unionByName(lacking.select(*columns)).withColumn("block", block)
    paired = rows.withColumn("with", F.explode(F.sequence(F.lit(0), n_columns - 1)))
    keyed = paired.select(
        "lang", "term_block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
        "block", "source", "term", "share",
    )
    products = keyed.groupBy("lang", "term_block", "low", "high").applyInArrow(
        _block_product, "lang string, source string, other string, value long, covered long"
    )
    return products.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"), F.sum("covered").alias("covered"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How the sources of each language differ: (lang, source, part, item, value, rank).

    ``part`` 'pair' compares a source with each other one of its language:
    ``value`` is the distance of their term distributions, the sum of
    (p - q)^2 / (p + q) in billionths over all terms that at least
    ``min_docs`` documents of the language hold. ``part`` 'term' names the
    ``top_terms`` terms that a source uses most beyond its language's share.
    Ranks start at 1 with the largest value; equal values are ranked by item.
    Shares are smoothed, so an absent term still has one, and all arithmetic
    is on integers.

    ``docs`` needs ``text``, ``lang`` and ``source``; others are ignored. Nulls
    read as empty strings, so unlabelled texts form a language or source of
    their own. A source without terms is compared too; a language's only
    source has no pairs. Repeated rows count each time, and an empty table
    gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    of_term = Window.partitionBy("lang", "term")
    counts = (
        term_counts(docs)
        .withColumn("lang_count", F.sum("n").over(of_term)).withColumn("docs", F.sum("docs").over(of_term))
        .where(F.col("docs") >= min_docs).drop("docs")
    )
    # Written tables, so that Spark can split a join where one source has most rows.
    counts = materialize(counts, "term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    vocabulary = counts.groupBy("lang", "term").agg(F.first("lang_count").alias("n"))
    vocabulary = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_total"))
    sources = docs.select("lang", "source").distinct()
    groups = (
        sources.join(sources.groupBy("lang").agg(F.count("*").alias("n_sources")), "lang")
        .join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
        .na.fill(0, ["total", "n_terms", "lang_total"])
        .withColumn("base", F.when(F.col("n_terms") > 0, _share("0")))
    )
    groups = materialize(groups, "sources")
    cells = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n"))

    sums = materialize(_pair_sums(cells, groups), "source-pairs")
    mirrored = sums.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value", "covered")
    sums = sums.unionByName(mirrored)
    one = groups.select("lang", "source", "base", "n_terms")
    other = groups.select("lang", F.col("source").alias("other"), F.col("base").alias("other_base"))
    # Terms that neither block of a pair holds have the shares of an absent term on both sides.
    rest = F.expr("(n_terms - coalesce(covered, 0))") * _distance("base", "other_base")
    pairs = (
        one.join(other, "lang").where("source <> other").join(sums, ["lang", "source", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                F.coalesce(F.coalesce("value", F.lit(0)) + rest, F.lit(0)).alias("value"))
    )
    terms = (
        cells.withColumn("lang_share", _share("lang_count", "lang_total")).where("share > lang_share")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("share", "lang_share").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
