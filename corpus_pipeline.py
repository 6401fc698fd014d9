"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns what it keeps of ``docs``.
Its result is written before the next stage reads it, so a failure costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.bpe import encode_texts
from leadflow.llm.language_id import identify_languages, is_known_language, learn_filters
from leadflow.llm.line_dedup import remove_repeated_blocks
from leadflow.llm.packing import pack_tokens
from leadflow.llm.quality_rules import passes, text_measures
from leadflow.llm.queries import END_ID, tokenizer_spec
from leadflow.llm.simhash import near_duplicates
from leadflow.session import materialize


def _beside(docs: DataFrame, *columns: str) -> DataFrame:
    """Only ``columns``, with all others of ``docs`` in one struct, where no result of a stage can overwrite them."""
    others = [c for c in docs.columns if c not in columns]
    return docs.select(*columns, F.struct(*(others or [F.lit(0)])).alias("_others"))


def _restored(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that :func:`_beside` set apart in their first order, some of them with new values."""
    others = docs.schema["_others"].dataType.names
    return docs.select(*(changed.get(c, F.col("_others")[c] if c in others else F.col(c)).alias(c) for c in columns))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels, with missing labels filled in; texts without letters and noise go.

    A corpus without any label teaches no language, so all its documents stay.
    """
    filters = learn_filters(docs)
    if not filters.languages:
        return docs
    found = identify_languages(_beside(docs, "text"), filters, keep_text=True)
    lang = F.coalesce(F.col("_others.lang"), F.col("lang_pred"))
    return _restored(found.where(is_known_language()), docs.columns, lang=lang)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule that their language has."""
    return _restored(text_measures(_beside(docs, "text", "lang")).where(passes(lang_col="lang")).select("text", "lang", "_others"), docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the blocks that an earlier one holds; those that were nothing else go."""
    cleaned = remove_repeated_blocks(_beside(docs, "doc_id", "text")).where("n_removed = 0 or trim(text) <> ''")
    changed = {"n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("_others.n_chars"))} if "n_chars" in docs.columns else {}
    return _restored(cleaned, docs.columns, **changed)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id; ids may be missing or repeat."""
    text_hash = F.xxhash64("text")
    groups = near_duplicates(docs.select("doc_id", text_hash.alias("text_hash"), "text"), shingle_words=3, max_bits=3)
    kept = groups.groupBy("root_fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept"))
    # Equal structs may hold nulls. The join and the removal of repeated rows share these keys, so texts are shuffled once.
    key = F.struct("doc_id").alias("_id")
    first = kept.select("kept.*").select(key, F.col("text_hash").alias("_text_hash"))
    keyed = _beside(docs, "doc_id", "text").select(key, text_hash.alias("_text_hash"), "doc_id", "text", "_others")
    once = keyed.join(first, ["_id", "_text_hash"], "left_semi").dropDuplicates(["_id", "_text_hash", "text"])
    return _restored(once, docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: pieces of documents with their token ids and places, each document closed by an end mark."""
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_spec())
    return pack_tokens(encoded.withColumn("ids", F.concat("ids", F.array(F.lit(END_ID)))))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
