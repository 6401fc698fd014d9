"""The jobs over a folder of tables: what they add to their operators, clause by clause, on rows made up for the tests."""

import hashlib
import re

from leadflow.llm import queries as Q

ROWS = [
    (1, "Mail a.b@c.example.com or call +1 (017) 555-7713.\nIP 10.0.0.1, not 10.0.0.256.\n", "en", "s"),
    (2, "", "en", "s"), (3, None, None, None), (4, "card 4111 1111 1111 1111\né 𝒳 <M>", "de", "t"),
    (5, "𝒳é 4111-1111-1111-1111 +49 30 1234567", "de", "t"), (6, "a b c " * 30, "en", "u"),
]


def _folder(spark, tmp_path):
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_with_the_middle_last(spark, tmp_path):
    rows = {r.doc_id: r for r in Q.documents_with_middle_last(spark, _folder(spark, tmp_path)).collect()}
    for doc_id, text, *_ in ROWS:
        text = text or ""
        lines, h = re.findall(r"[^\n]*\n|[^\n]+", text), _sha(f"7:{doc_id}")
        h = [int(h[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "plain" if not text or "<M>" in text else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        sizes = (None, None) if form == "plain" else (len(p), len(m))
        assert tuple(rows[doc_id]) == (doc_id, len(lines), form, *sizes, _sha(output), _sha(text))


def test_personal_data(spark, tmp_path):
    rows = {r.doc_id: r for r in Q.personal_data_in_documents(spark, _folder(spark, tmp_path)).collect()}
    expected = {
        1: ((1, 1, 0, 1), {"a.b@c.example.com": "email", "+1 (017) 555-7713": "phone", "10.0.0.1": "ip"}),
        4: ((0, 0, 1, 0), {"4111 1111 1111 1111": "card"}),
        5: ((0, 0, 1, 1), {"4111-1111-1111-1111": "card", "+49 30 1234567": "phone"}),
    }
    for doc_id, text, *_ in ROWS:
        counts, found = expected.get(doc_id, ((0, 0, 0, 0), {}))
        spans = ",".join(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for value, kind in found.items())
        assert tuple(rows[doc_id]) == (doc_id, *counts, _sha(spans), spans)


def test_sources_without_frequent_terms(spark, tmp_path):
    """No term is in ten documents, so all distances are 0 and pairs are ranked by name."""
    rows = {tuple(r) for r in Q.divergence_of_sources(spark, _folder(spark, tmp_path)).collect()}
    assert rows == {("en", "s", "pair", "u", 0, 1), ("en", "u", "pair", "s", 0, 1)}
