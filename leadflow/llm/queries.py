"""Jobs over a folder of tables: each reads its whole table and applies one operator to it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.bpe import encode_and_decode
from leadflow.llm.fill_in_middle import fill_in_middle, restored_text
from leadflow.llm.language_id import identify_languages, learn_filters
from leadflow.llm.line_dedup import remove_repeated_blocks
from leadflow.llm.packing import pack_documents
from leadflow.llm.personal_data import KINDS, find_personal_data, span_text
from leadflow.llm.quality_neighbours import fit_labelled_vectors, score_quality
from leadflow.llm.quality_rules import passes, text_measures
from leadflow.llm.simhash import fingerprint_text, near_duplicates
from leadflow.llm.source_divergence import source_divergence
from leadflow.llm.token_files import id_checksums, read_token_ids, write_token_ids
from leadflow.llm.vector_search import top_products
from leadflow.llm.warc import read_warc, write_warc
from leadflow.session import materialize, new_work_path

# The id that ends each document in the token files.
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_remainder(divisor: int, id_col: str = "doc_id") -> Column:
    """Remainder of the CRC-32 of the id as text, by which rows are held out from learning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def tokenizer_spec(folder: str | None = None) -> str:
    """The JSON of the word BPE tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def documents_without_repeated_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the blocks removed that an earlier document holds."""
    return remove_repeated_blocks(_table(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector with all others, in units of 1/256 per component."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    return top_products(vectors.withColumn("embedding", scaled), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    groups = near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", fingerprint_text().alias("fingerprint"), "component_id")


def documents_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, whether the base rules reject it, and whether all rules keep it."""
    measured = text_measures(_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(*columns, failed.alias("base_failed"), (~failed & passes(lang_col="lang")).alias("kept"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in sequences of 2,048 to 16,384 characters; each ends in one end mark."""
    length = F.length(F.coalesce("text", F.lit(""))) + 1
    return pack_documents(_table(spark, folder, "documents"), length)


def documents_by_labelled_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels of two thirds of the ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    learned = _id_remainder(3) != 1
    model = fit_labelled_vectors(docs.where(learned), _table(spark, folder, "labels").where(learned))
    scored = score_quality(docs, model)
    return scored.select("doc_id", (~learned).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the text they decode to."""
    encoded = encode_and_decode(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_spec())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the labels of three quarters of the ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _id_remainder(4) == 2
    found = identify_languages(docs.select("doc_id", "text"), learn_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages to web archives and describes each by the record read back."""
    path = new_work_path(spark, "warc")
    write_warc(_table(spark, folder, "pages"), path)
    records = read_warc(spark, path).withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload")
    records = materialize(records, "warc-records")
    sizes = records.where("record_type = 'response'").groupBy("digest").agg(F.max("payload_bytes").alias("size"))
    sizes = materialize(sizes, "payload-sizes")
    return records.join(sizes, "digest").select(
        "page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to ORC files and describes each document by what the files hold."""
    path = new_work_path(spark, "token-ids")
    write_token_ids(_table(spark, folder, "documents"), tokenizer_spec(), path, END_ID)
    return id_checksums(read_token_ids(spark, path))


def documents_with_middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's form and cuts for fill-in-middle training, and digests of the new and the restored text."""
    docs = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"), seed=7)
    new = F.col("middle")
    return docs.select(
        "doc_id",
        new["n_lines"].alias("n"),
        new["form"].alias("form"),
        new["prefix_chars"].alias("prefix_chars"),
        new["middle_chars"].alias("middle_chars"),
        F.sha2(new["text"].cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text(new["form"], new["text"]).cast("binary"), 256).alias("restored_sha256"),
    )


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and a digest of what fixed patterns find, and all spans with the learned ones."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: ~s["learned"])
    counts = [F.size(F.filter(plain, lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    digest = F.sha2(span_text(plain).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), span_text(F.col("personal_data")).alias("spans"))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and its most typical terms."""
    return source_divergence(_table(spark, folder, "documents"))
