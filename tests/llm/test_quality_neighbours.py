import random

import numpy as np

from leadflow.llm.quality_neighbours import fit_labelled_vectors, score_quality, term_vector

WORDS = "the of and house river stone light garden winter letter market paper window summer table".split()


def _text(rng, good):
    """Made-up prose, or one of three kinds of made-up noise."""
    words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 120))]
    if good:
        return " ".join(words).capitalize() + "."
    kind = rng.randrange(3)
    return " ".join([w.upper() + "!!" for w in words] if kind == 0 else [w + "***" for w in words] if kind == 1 else [w for w in words for _ in range(6)])


def _docs(spark, rng, ids):
    rows = [(i, _text(rng, label), label) for i in ids for label in [int(rng.random() < 0.7)]]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_accuracy(spark):
    rng = random.Random(12)
    train = _docs(spark, rng, range(300))
    model = fit_labelled_vectors(train.drop("quality"), train.select("doc_id", "quality"), sample_size=250)
    assert model.vectors.shape == (250, 64)
    rows = score_quality(_docs(spark, rng, range(1000, 1200)), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in rows) >= 196
    assert all(0 <= r.score <= 1 for r in rows)


def test_scores_equal_brute_force(spark):
    rng = random.Random(13)
    train = _docs(spark, rng, range(60))
    model = fit_labelled_vectors(train, train.select("doc_id", "quality"), neighbours=5)
    terms = np.array([term_vector(_text(rng, i % 2)) for i in range(20)])
    for row, score in zip(terms, model.scores(terms)):
        latent = row @ model.projection
        cosines = [float(latent @ v / np.linalg.norm(latent)) for v in model.vectors]
        best = sorted(range(60), key=lambda i: -cosines[i])[:5]
        weights = [max(cosines[i], 0) ** 4 for i in best]
        expected = (sum(w * model.labels[i] for w, i in zip(weights, best)) + 0.01 * model.labels.mean()) / (sum(weights) + 0.01)
        assert abs(score - expected) < 1e-4


def test_odd_rows(spark):
    rng = random.Random(14)
    train = _docs(spark, rng, range(80))
    labels = train.select("doc_id", "quality")
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (3, None), (5, 7)], labels.schema)).unionByName(labels)
    model = fit_labelled_vectors(train, labels)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000), (3, "word " * 50_000)], "score long, text string")
    df = df.withColumnRenamed("score", "id")
    got = sorted((r.id, r.score) for r in score_quality(df, model).collect())
    assert got[0][1] == got[1][1] == model.labels.mean() and got[2] == got[3]
    assert score_quality(df.limit(0), model).collect() == []
    nothing = fit_labelled_vectors(train, labels.limit(0))
    assert {r.score for r in score_quality(df, nothing).collect()} == {0.5}
