"""Language of a text by n-gram Bloom filters whose positions hold one bit for each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_N = 4
_POSITIONS_BITS = 20
# A language's own n-grams are in at least this share of its documents, relative to the language that has them most.
_OWN_SHARE = 0.3
# Shares of a language that are sampled apart before the whole is.
_SAMPLE_PARTS = 256
# Odd 64-bit multipliers: one for each letter of an n-gram, one for each position in the filter.
_LETTER_FACTORS = [np.uint64(0x9E3779B97F4A7C15 + 2 * 0x51ED270B2D * i) for i in range(_N)]
_POSITION_FACTORS = [np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)]


@lru_cache(1)
def _folded_letters() -> np.ndarray:
    """Each code point's lower-case letter; 0 for all that isn't a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the text's letter 4-grams; a run of other characters is one blank."""
    letters = _folded_letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not letters.any():
        return np.empty(0, np.uint64)
    letters = np.r_[np.uint32(0), letters, np.uint32(0)]
    letters = letters[np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0)]].astype(np.uint64)
    if len(letters) < _N:
        letters = np.r_[letters, np.zeros(_N - len(letters), np.uint64)]
    n = len(letters) - _N + 1
    hashes = np.zeros(n, np.uint64)
    for i, factor in enumerate(_LETTER_FACTORS):
        hashes += letters[i : i + n] * factor
    return hashes ^ (hashes >> np.uint64(29))


def _positions(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes * factor) >> np.uint64(64 - _POSITIONS_BITS) for factor in _POSITION_FACTORS]


@dataclass(frozen=True)
class LanguageFilters:
    """``bits[s, p]`` holds, for eight languages each, which filters have position ``p`` set."""

    languages: tuple[str, ...]
    bits: np.ndarray

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = tuple(sorted(ngrams))
        bits = np.zeros((-(-len(languages) // 8), 1 << _POSITIONS_BITS), np.uint8)
        for i, language in enumerate(languages):
            for positions in _positions(ngrams[language]):
                bits[i // 8, positions] |= np.uint8(1 << i % 8)
        return cls(languages, bits)

    def false_positives(self) -> np.ndarray:
        """Per language, the share of unknown n-grams that its filter takes for its own."""
        set_bits = np.unpackbits(self.bits[:, :, None], axis=2, bitorder="little").mean(axis=1).ravel()
        return set_bits[: len(self.languages)] ** len(_POSITION_FACTORS)

    def shares(self, text: str, false_positives: np.ndarray) -> np.ndarray | None:
        """Per language, the share of the text's n-grams that it has; None for a text without letters."""
        hashes = ngram_hashes(text)
        if not len(hashes):
            return None
        first, *others = _positions(hashes)
        counts = []
        for eight in self.bits:
            masks = eight[first]
            for positions in others:
                masks &= eight[positions]
            by_mask = np.bincount(masks, minlength=256)
            counts += [by_mask[np.arange(256) >> i & 1 == 1].sum() for i in range(8)]
        found = np.array(counts[: len(self.languages)]) / len(hashes)
        return np.clip((found - false_positives) / (1 - false_positives), 0, 1)


def learn_filters(
    docs: DataFrame,
    docs_per_language: int = 2000,
    ngrams_per_language: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageFilters:
    """Filters of each language's most common n-grams, learned from rows with a language and a text.

    At most ``docs_per_language`` documents, chosen by a hash of their id, and
    the n-grams that most of them hold are used, so what reaches the driver is
    bounded by the number of languages alone. An n-gram that is far more common
    in another language came with foreign passages or wrong labels and is left
    out; those common to several languages are in the filters of all.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    # First within shares of a language, so that a frequent one never meets in one task.
    chosen = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    chosen = chosen.withColumn("part", F.pmod(F.hash("id"), F.lit(_SAMPLE_PARTS)))
    for group in (("lang", "part"), ("lang",)):
        by_hash = Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= docs_per_language)
    sample = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).join(
        F.broadcast(chosen.select("id").distinct()), "id"
    )

    sizes = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, languages = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for language in sorted(set(languages)):
                own = [np.unique(ngram_hashes(t)) for t, x in zip(texts, languages) if x == language]
                values, counts = np.unique(np.concatenate(own), return_counts=True)
                shares = counts / sizes[language]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(values)), pa.array(values.view(np.int64)), pa.array(shares)],
                    names=["lang", "ngram", "share"],
                )

    common = Window.partitionBy("lang").orderBy(F.desc("share"), "ngram")
    rows = (
        sample.mapInArrow(ngrams, "lang string, ngram long, share double")
        .groupBy("lang", "ngram")
        .agg(F.sum("share").alias("share"))
        .withColumn("largest", F.max("share").over(Window.partitionBy("ngram")))
        .where(F.col("share") >= F.col("largest") * _OWN_SHARE)
        .withColumn("place", F.row_number().over(common))
        .where(F.col("place") <= ngrams_per_language)
        .groupBy("lang")
        .agg(F.collect_list("ngram").alias("ngrams"))
        .collect()
    )
    return LanguageFilters.build({r.lang: np.array(r.ngrams, np.int64).view(np.uint64) for r in rows})


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text", keep_text: bool = False
) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score``, and without its text unless ``keep_text`` is set.

    The language is the one that has most of the text's n-grams, the first by
    name if several do; the score is the share that it has, from 0 to 1, so it
    is low for noise and for languages that were not learned. A null text, one
    without letters and all texts if nothing was learned are ``und`` with score
    0. Whole texts are read and rows never meet; other columns pass through,
    but for those with the names of the results, which are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score") and (keep_text or c != text_col)]
    false_positives = filters.false_positives()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for text in batch.column(text_col):
                shares = filters.shares(text.as_py() or "", false_positives) if filters.languages else None
                best = int(shares.argmax()) if shares is not None else 0
                languages.append(UNDETERMINED if shares is None else filters.languages[best])
                scores.append(0.0 if shares is None else float(shares[best]))
            columns = [batch.column(c) for c in kept] + [pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.select(*dict.fromkeys([*kept, text_col])).mapInArrow(run, schema)


def is_known_language(min_score: float = 0.25) -> Column:
    """Whether :func:`identify_languages` found a learned language that explains enough of the text."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
