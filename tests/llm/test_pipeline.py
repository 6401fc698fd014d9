import itertools
import random

from pyspark.sql import functions as F

import corpus_pipeline
from leadflow.llm.bpe import encode_texts
from leadflow.llm.queries import END_ID, tokenizer_spec

WORDS = "the of and in to was house river stone light garden winter letter market paper window summer table".split()


def test_each_stage_takes_effect(spark, tmp_path):
    """Made-up documents: prose, an exact copy, a near copy, noise, an empty text and a null."""
    rng = random.Random(20)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(("", "s", "er", "ing")) for _ in range(n))
    texts = {i: prose(300) for i in range(40)}
    texts[50] = texts[3]
    texts[51] = texts[4].replace(" ", "  ", 1) + " end"
    texts |= {60: "### " * 50, 61: "", 62: None, 63: "1234 5678 " * 20}
    rows = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {i: set() for i in range(4)}
    current = docs
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        current = stage(spark, current, str(tmp_path))
        assert current.columns == docs.columns
        kept[place] = {r.doc_id for r in current.select("doc_id").collect()}
    assert kept[0] == kept[1] == {*range(40), 50, 51}
    assert kept[2] == {*range(40), 51}
    assert kept[3] == {*range(40)} or kept[3] == {*range(40), 51}
    packed = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.start))
    assert {r.doc_id for r in packed} == kept[3]
    tokens = {i: [x for r in own for x in r.ids] for i, own in itertools.groupby(packed, key=lambda r: r.doc_id)}
    whole = encode_texts(current.select("doc_id", "text"), tokenizer_spec()).collect()
    assert tokens == {r.doc_id: [*r.ids, END_ID] for r in whole}


def test_unrelated_texts_stay_whatever_their_ids(spark, tmp_path):
    """Made-up documents: unrelated texts without an id or under one id, and a copy of each."""
    rng = random.Random(21)
    texts = [" ".join(f"{rng.choice(WORDS)}{rng.randrange(1000)}" for _ in range(200)) for _ in range(8)]
    rows = [(None if i < 4 else 7, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted((t, i) for i, t in rows)


def test_clean_texts_of_every_labelled_language_stay(spark, tmp_path):
    """Made-up Russian documents, every fifth without a label."""
    rng = random.Random(22)
    words = "дом река камень свет сад зима письмо рынок бумага окно лето стол город дорога весна".split()
    text = lambda: " ".join(rng.choice(words) + rng.choice(("", "а", "ом", "у")) for _ in range(100))
    rows = [(i, text(), "ru" if i % 5 else None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.known_languages, corpus_pipeline.good_quality):
        docs = stage(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.lang) for r in docs.collect()} == {(i, "ru") for i in range(20)}


def test_other_columns_pass_all_stages(spark, tmp_path):
    """Made-up documents, without labels, whose columns have the names of the stages' results."""
    rng = random.Random(23)
    text = lambda: " ".join(f"{rng.choice(WORDS)} {rng.choice(('the', 'of', 'and'))} {rng.randrange(1000)}" for _ in range(100))
    names = ("score", "lang_pred", "n_words", "n_lines", "n_removed", "earlier_ids", "fingerprint", "component_id")
    rows = [(i, text(), None, *(f"{name} {i}" for name in names)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    for labelled in (docs, docs.withColumn("lang", F.lit("en"))):
        current = labelled
        for _, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, str(tmp_path))
        assert sorted(current.collect()) == sorted(labelled.collect()) if labelled is not docs else current.count() == 12
        assert current.columns == docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_near_duplicates_shuffle_each_text_once(spark, tmp_path, shuffled_bytes):
    """Made-up documents of unrelated numbers."""
    rng = random.Random(24)
    rows = [(i, " ".join(str(rng.random()) for _ in range(2000))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    size = sum(len(t) for _, t in rows)
    assert size < shuffled_bytes(lambda: corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))) < 1.2 * size
