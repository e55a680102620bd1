"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from glimmer.llm import lexical_search
from glimmer.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def ranking(docs, item, top=20):
    held = [(key, Counter(terms(text))) for key, text in docs]
    held = [(key, words) for key, words in held if words]
    n_docs, n_words = len(held), sum(sum(w.values()) for _, w in held)
    df = Counter(t for _, words in held for t in words)
    scores = []
    for key, words in held:
        m = 100 - 25 + (25 * sum(words.values()) * n_docs) // n_words
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * words[t] // (1000 * words[t] + 12 * m)) for t in terms(item) if words[t])
        if score > 0:
            scores.append((-score, key))
    return [(rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]


@pytest.mark.parametrize("bucket", [512, 7])
def test_search_matches_scores_one_by_one(spark, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    rng = random.Random(11)
    word = lambda: rng.choice(["Alpha", "été", "x9"]) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.6)) % 900}"
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(500 + i, docs[3][1]) for i in range(30)] + [(600, None), (601, ""), (602, "-- !"), (603, "ALPHA,alpha;été"), (604, "w1 " * 20000)]
    items = [(i, " ".join(word() for _ in range(rng.randrange(1, 30)))) for i in range(12)] + [(20, docs[3][1]), (21, None), (22, "..."), (23, "unheard"), (24, "alpha ALPHA w5")]
    rows = spark.createDataFrame([(k, t, 1, 1) for k, t in docs], "doc_id long, text string, score int, rank int").repartition(4)
    found = {}
    for r in search_documents(rows, spark.createDataFrame([*items, items[0]], "item_id long, text string")).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    for key, text in items:
        assert sorted(found.get(key, [])) == ranking(docs, text), text


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []
