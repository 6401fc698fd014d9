"""Rule-based text quality: a threshold table compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: the space and the characters 9 to 13.
_SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
_NOT_SYMBOLS = r"[^#*$%&|<>]+"
_WINDOW = 8
_COUNTS = "_quality_counts"

# Frequent function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "he", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "elle", "est", "et", "la", "le", "les", "ou", "par", "pas", "pour", "que", "qui",
    "sur", "un", "une",
    "al", "como", "con", "del", "el", "es", "las", "los", "no", "por", "se", "su", "una", "y",
)


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= numerator / denominator <= high``; None leaves a side open."""

    name: str
    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        """Multiplies instead of dividing, so a denominator of 0 needs no case of its own."""
        value, unit = F.col(self.numerator), F.col(self.denominator) if self.denominator else F.lit(1)
        checks = [value >= unit * self.low] if self.low is not None else []
        checks += [value <= unit * self.high] if self.high is not None else []
        verdict = F.lit(True)
        for check in checks:
            verdict = verdict & check
        return verdict


RULES = (
    Rule("length", "n_words", low=20),
    Rule("repetition", "n_repeat_words", "n_words", high=0.3),
    Rule("word length", "word_chars", "n_words", low=2, high=20),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("exclamations", "n_exclamations", "n_words", high=0.2),
    Rule("stop words", "n_stop_words", "n_words", low=0.04),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _covered_words(positions: Column) -> Column:
    """Words under windows that start at the ascending ``positions``."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(positions) - 1),
        F.lit(_WINDOW),
        lambda total, i: total + F.least(F.lit(_WINDOW), F.get(positions, i) - F.get(positions, i - 1)),
    )


def _repeat_starts(windows: Column) -> Column:
    """Ascending positions of the window hashes that occur twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
    return _let(
        placed,
        lambda s: F.sort_array(
            F.transform(
                F.filter(
                    F.sequence(F.lit(0), F.size(s) - 1),
                    lambda i: same(s, i, i + 1) | ((i > 0) & same(s, i, F.greatest(i - 1, F.lit(0)))),
                ),
                lambda i: F.get(s, i)["i"],
            )
        ),
    )


def _pair_hashes(values: Column, distance: int) -> Column:
    """Hash of each element with the one ``distance`` behind it; past the end it is the element's own."""
    return F.zip_with(values, F.slice(values, distance + 1, F.size(values)), lambda x, y: F.xxhash64(x, y))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of 8 words found twice or more.

    Windows are compared by 64-bit hashes, built by doubling: pairs of words,
    pairs of pairs, pairs of fours.
    """
    eights = _let(_pair_hashes(words, 1), lambda twos: _let(_pair_hashes(twos, 2), lambda fours: _pair_hashes(fours, 4)))
    return F.when(F.size(words) <= _WINDOW, 0).otherwise(
        _let(
            F.slice(eights, 1, F.size(words) - (_WINDOW - 1)),
            lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_let(_repeat_starts(w), _covered_words)),
        )
    )


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that rules are made of, as long columns.

    ``n_words`` (runs of anything but ASCII white space), ``word_chars``
    (their code points), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_exclamations`` (words that hold two ``!`` in a row), ``n_stop_words``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line) and ``n_repeat_words`` (words in windows of 8 words that the
    text holds twice or more, the first occurrence included). A null or empty
    text has zero of each, a text is read whole however long it is, and rows
    never meet, so repeated rows count alike. Columns of these names are
    replaced; all others pass through.
    """
    text = F.coalesce(text_col, F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    of_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            F.size(F.filter(w, lambda x: F.lower(F.rtrim(x, F.lit(".,"))).isin(*STOP_WORDS))).alias("n_stop_words"),
            F.size(F.filter(w, lambda x: x.contains("!!"))).alias("n_exclamations"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )
    of_lines = _let(
        lines,
        lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")),
    )
    symbols = F.length(F.regexp_replace(text, _NOT_SYMBOLS, ""))
    counted = docs.withColumn(_COUNTS, F.struct(of_words.alias("words"), of_lines.alias("lines"), symbols.alias("n_symbols")))
    counts = F.col(_COUNTS)
    columns = {n: counts["words"][n] for n in ("n_words", "word_chars", "n_stop_words", "n_exclamations", "n_repeat_words")}
    columns |= {n: counts["lines"][n] for n in ("n_lines", "n_dup_lines")} | {"n_symbols": counts["n_symbols"]}
    return counted.withColumns({n: c.cast("long") for n, c in columns.items()}).drop(_COUNTS)


def passes(rules: tuple[Rule, ...] = RULES, lang_col: str | None = None) -> Column:
    """Whether a row of :func:`text_measures` passes every rule.

    With ``lang_col``, rules on stop words hold only for texts in
    ``STOP_WORD_LANGUAGES`` and those whose language is null: a clean text in
    another language has none of these words.
    """
    verdict = F.lit(True)
    for rule in rules:
        passed = rule.passes()
        if lang_col and rule.numerator == "n_stop_words":
            passed = passed | F.coalesce(~F.col(lang_col).isin(*STOP_WORD_LANGUAGES), F.lit(False))
        verdict = verdict & passed
    return verdict
