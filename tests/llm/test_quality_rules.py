import random
import re

from leadflow.llm.quality_rules import passes, text_measures

SPACE = r"[\x20\x09-\x0D]+"


def _expected(text):
    words = [w for w in re.split(SPACE, text or "") if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.sub(SPACE, "", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(covered),
    )


def test_counts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "# $%\n\n# $%\n", "\x1cé x 𝒳\r\nabc\x0bd", "a b c d e f g h", "a " * 9, "x y\n" * 40]
    for _ in range(120):
        words = [rng.choice("a b c the | ** é!!".split()) for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "  ", "\t"]) for w in words))
    phrase = " ".join(f"p{i}" for i in range(11))
    texts.append(f"{phrase} u v w {phrase} x {phrase[:-3]} " + " ".join(f"q{i}" for i in range(30_000)))
    df = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string").withColumnRenamed("n_words", "id")
    rows = {r.id: r for r in text_measures(df).collect()}
    for i, text in enumerate(texts[:-1]):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _expected(text), repr(text)
    assert rows[len(texts) - 1].n_repeat_words == 32


# The texts below are made up for the tests.
CLEAN = "The house on the hill was sold in the spring, and nobody in the village knew who had paid for it or why."


def test_verdicts(spark):
    texts = {
        "clean": CLEAN,
        "german": "Das Haus auf dem Hügel ist im Winter leer, und die Leute im Dorf wissen nicht, wer es von der Frau gekauft hat.",
        "short": "The house is sold.",
        "symbols": CLEAN.replace(" ", "### "),
        "shouting": CLEAN.upper().replace(" ", "!! "),
        "list": " | ".join(f"item{i}" for i in range(40)),
        "repeated": "the end of it all is near and here " * 6,
        "null": None,
    }
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    kept = {r.name for r in text_measures(df).where(passes()).collect()}
    assert kept == {"clean", "german"}
    assert text_measures(df.limit(0)).count() == 0


def test_stop_words_count_only_in_languages_that_have_a_list(spark):
    russian = "Дом на холме был продан весной, и никто в деревне не знал, кто за него заплатил, почему он стоял пустым и когда туда приедут люди."
    names = " ".join(f"item{i}" for i in range(40))
    rows = [("russian", russian, "ru"), ("clean", CLEAN, "en"), ("names", names, "en"), ("unlabelled names", names, None)]
    df = spark.createDataFrame(rows, "name string, text string, lang string")
    kept = {r.name for r in text_measures(df).where(passes(lang_col="lang")).collect()}
    assert kept == {"russian", "clean"}
