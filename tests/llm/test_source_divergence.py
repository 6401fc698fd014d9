import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from leadflow.llm import source_divergence as module
from leadflow.llm.source_divergence import source_divergence


def _expected(rows, min_docs, top_terms):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang, docs in held.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        whole = sum(groups.values(), Counter())

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        distance = lambda p, q: (p - q) ** 2 // (p + q)
        shares, of_lang = {s: share(c) for s, c in groups.items()}, share(whole)
        for s, p in shares.items():
            pairs = [(-sum(distance(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-distance(p[t], of_lang[t]), t.encode()) for t in kept if groups[s][t] and p[t] > of_lang[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out |= {(lang, s, part, item.decode(), -v, r) for r, (v, item) in enumerate(found, 1)}
    return out


def _rows(rng, n, n_sources):
    """Made-up texts whose sources prefer different words; one source has a third of all."""
    words = [f"{a}{b}" for a in ("Ab", "cd", "É", "𝒳", "zz", "q") for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(None, "en", "s0"), ("", "en", "silent"), ("12 3", None, None), ("only once", "fr", "a"), ("x", "fr", None)]
    for _ in range(n):
        s = 0 if rng.random() < 0.33 else rng.randrange(n_sources)
        text = " ".join(words[min(int(rng.expovariate(0.03) + s), len(words) - 1)] for _ in range(rng.randrange(60)))
        rows.append((text, rng.choice(("en", "en", "de", None)), f"s{s}"))
    return rows


def _check(spark, rows, min_docs=10):
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(4)
    found = source_divergence(df, min_docs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _expected(rows, min_docs, 10)


def test_equals_brute_force(spark):
    _check(spark, _rows(random.Random(8), 400, 6))
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_blocks_of_terms_and_sources_add_up(spark, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK_TERMS", 20)
    monkeypatch.setattr(module, "_BLOCK_SOURCES", 4)
    _check(spark, _rows(random.Random(9), 300, 12), min_docs=3)


def test_parts_of_a_batch_add_up(monkeypatch):
    rows = _rows(random.Random(10), 200, 3)
    batch = pa.table({c: [r[i] or "" for r in rows] for i, c in enumerate(("text", "lang", "source"))}).to_batches()
    totals = []
    for size in (1, 1000, 10**9):
        monkeypatch.setattr(module, "_TEXT_AT_ONCE", size)
        found = Counter()
        parts = list(module._counted_terms(iter(batch)))
        for r in (r for part in parts for r in part.to_pylist()):
            found[r["lang"], r["source"], r["term"], "n"] += r["n"]
            found[r["lang"], r["source"], r["term"], "docs"] += r["docs"]
        totals.append((len(parts), found))
    assert totals[0][0] > totals[1][0] > totals[2][0] == 1 and totals[0][1] == totals[1][1] == totals[2][1]
