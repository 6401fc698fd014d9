"""Text quality by the votes of the most similar labelled documents."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1024
_REPEATED = 0
_SHAPE_CACHE = 200_000
_DOCS_AT_ONCE = 256
_CASES = [(re.compile(r"[^\W\d_]*[a-zß-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_a]+"), "A"), (re.compile(r"\d+"), "0")]


class _Terms(dict):
    """The two term buckets of a word: its lower-cased form and its shape."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= _SHAPE_CACHE:
            self.clear()
        shape = word
        for pattern, letter in _CASES:
            shape = pattern.sub(letter, shape)
        bucket = lambda term: 1 + zlib.crc32(term.encode("utf-8", "surrogatepass")) % (_BUCKETS - 1)
        value = self[word] = bucket("word " + word.lower().strip(".,")), bucket("shape " + shape)
        return value


_terms = _Terms()


def term_vector(text: str | None) -> np.ndarray:
    """Square roots of the shares that each term bucket has of the whole text's words.

    Bucket 0 counts words that equal the word before them.
    """
    vector = np.zeros(_BUCKETS, np.float32)
    words = (text or "").split()
    if words:
        counts = Counter(words)
        buckets = np.array([_terms[w] for w in counts])
        weights = np.fromiter(counts.values(), np.float64, len(counts))
        vector += np.bincount(buckets[:, 0], weights, _BUCKETS) + np.bincount(buckets[:, 1], weights, _BUCKETS)
        vector[_REPEATED] = sum(map(eq, words, islice(words, 1, None)))
        vector = np.sqrt(vector / len(words), dtype=np.float32)
    return vector


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LabelledVectors:
    """Latent-semantic vectors of labelled documents; its size is bounded by the sample they come from."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each row's nearest vectors.

        Each row also gets one weak vote for the share of label 1 in the
        sample, which alone decides for texts without words.
        """
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(terms), prior)
        cosines = _unit(terms @ self.projection) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, 1).astype(np.float64) ** 4
        return ((weights * self.labels[nearest]).sum(1) + 0.01 * prior) / (weights.sum(1) + 0.01)


def fit_labelled_vectors(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4000,
    dimensions: int = 64,
    neighbours: int = 15,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LabelledVectors:
    """Latent-semantic vectors of ``sample_size`` labelled documents at most, chosen by a hash of their id.

    Only the sample's term vectors reach the driver, where their singular
    vectors are computed; 4000 documents take 16 MB. Labels are 0 or 1; others,
    and ids that carry both, are left out.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .join(docs.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
        .select("id", "label")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [term_vector(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(terms, pa.binary())], names=["id", "label", "terms"])

    found = texts.select("id", "label", "text").mapInArrow(vectors, texts.select("id", "label", F.lit(b"").alias("terms")).schema)
    rows = found.groupBy("id").agg(F.min("label").alias("label"), F.min("terms").alias("terms")).orderBy("id").collect()
    terms = np.frombuffer(b"".join(bytes(r.terms) for r in rows), np.float32).reshape(-1, _BUCKETS)
    rarity = np.log((1 + len(rows)) / (1 + (terms > 0).sum(0))) + 1
    _, directions = np.linalg.eigh((terms * rarity).T @ (terms * rarity))
    projection = (rarity[:, None] * directions[:, ::-1][:, :dimensions]).astype(np.float32)
    return LabelledVectors(projection, _unit(terms @ projection), np.array([r.label for r in rows]), neighbours)


def score_quality(docs: DataFrame, model: LabelledVectors, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with ``score`` (0 to 1, higher: label 1 is likelier).

    Each whole text is compared with all labelled vectors, in blocks of
    documents. Null and wordless texts, and all texts if nothing was labelled,
    score the share of label 1 in the sample (0.5 without one). Rows never
    meet; other columns pass through, except one called ``score``.
    """
    kept = [c for c in docs.columns if c not in (text_col, "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _DOCS_AT_ONCE):
                batch = whole.slice(start, _DOCS_AT_ONCE)
                scores = model.scores(np.array([term_vector(t.as_py()) for t in batch.column(text_col)]))
                columns = [batch.column(c) for c in kept] + [pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "score"])

    return docs.select(*kept, text_col).mapInArrow(run, docs.select(*kept).withColumn("score", F.lit(0.0)).schema)
