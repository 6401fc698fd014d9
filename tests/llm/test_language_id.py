import random

from leadflow.llm.language_id import identify_languages, learn_filters

# Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"aa": "ka to mi ra su", "bb": "ble thor ing wen", "cc": "ção lha nho gue", "dd": "шо ка мир да"}


def _text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def _docs(spark, rng, n, first=0):
    rows = [(first + i, _text(rng, lang, rng.randrange(5, 60)), lang) for i in range(n) for lang in [rng.choice(sorted(SYLLABLES))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    rng = random.Random(9)
    filters = learn_filters(_docs(spark, rng, 400))
    rows = identify_languages(_docs(spark, rng, 200, 1000), filters).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 196
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    rng = random.Random(10)
    docs = _docs(spark, rng, 200)
    filters = learn_filters(docs.unionByName(docs.selectExpr("doc_id", "text", "cast(null as string) lang")))
    assert filters.languages == tuple(sorted(SYLLABLES))
    rows = [(1, None), (2, ""), (3, "12 -- 3!"), (4, "x"), (5, _text(rng, "dd", 40_000)), (5, "kato. KATO"), (None, "qqqq zzzz jjjj")]
    df = spark.createDataFrame(rows, "score long, text string").withColumnRenamed("score", "id")
    got = {(r.id, r.lang_pred) for r in identify_languages(df, filters).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (5, "dd"), (5, "aa")} <= got
    assert next(r.score for r in identify_languages(df.where("id is null"), filters).collect()) < 0.1
    assert identify_languages(df.limit(0), filters).collect() == []
    nothing = learn_filters(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(df, nothing).collect()} == {"und"}


def test_more_than_eight_languages(spark):
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, " ".join("".join(rng.choice(letters[2 * k : 2 * k + 2]) for _ in range(5)) for _ in range(50)), f"l{k:02}")
            for i in range(240) for k in [i % 12]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.lang == r.lang_pred for r in identify_languages(df, learn_filters(df)).collect())
