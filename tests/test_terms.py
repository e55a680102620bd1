"""TF-IDF, summaries and word counts on worked examples."""

from __future__ import annotations

from pyspark.sql import functions as F

from glimmer.functions import text
from glimmer.operators import aggregates


def docs_of(spark, rows):
    df = spark.createDataFrame(rows, "g string, text string")
    return df.select("g", text.letter_terms(text.clean_text("text", [])).alias("tokens"))


def test_top_k_per_group_total_order(spark):
    df = spark.createDataFrame([("a", 3, "p2"), ("a", 3, "p1"), ("a", 1, "p3"), ("b", 5, "p9")],
                               "g string, n int, k string")
    got = [(r.g, r.k, r["rank"]) for r in aggregates.top_k_per_group(
        df, ["g"], [F.desc("n"), F.asc("k")], 2).orderBy("g", "rank").collect()]
    assert got == [("a", "p1", 1), ("a", "p2", 2), ("b", "p9", 1)]


def brute_force_phrases(docs, stop, threshold=30.0, max_words=200):
    """Plain-Python statement of the phrase rules, one group."""
    import math
    from collections import Counter

    def fold(counts):
        standard = {}
        out = Counter()
        for w, c in counts.items():
            base = w[:-1] if w.endswith("s") and not w.endswith("ss") and len(w) > 1 else None
            standard[w] = base if base is not None and base in counts else w
            out[standard[w]] += c
        return out, standard

    def ratio(both, c1, c2, n):
        table = [[both, max(0, c1 - both)], [max(0, c2 - both), max(0, n - c1 - c2 + both)]]
        total = sum(map(sum, table))
        return 2 * sum(o * math.log(o * total / (sum(table[i]) * (table[0][j] + table[1][j])))
                       for i in (0, 1) for j in (0, 1) if (o := table[i][j]))

    unigrams = Counter(w for d in docs for w in d if w not in stop)
    bigrams = Counter(f"{a} {b}" for d in docs for a, b in zip(d, d[1:]) if a not in stop and b not in stop)
    n = sum(unigrams.values())
    words, standard = fold(unigrams)
    orig = dict(words)
    phrases, _ = fold(bigrams)
    result = Counter(words)
    for phrase, c12 in phrases.items():
        a, b = phrase.split(" ")
        w1, w2 = standard[a], standard[b]
        c1, c2 = orig[w1], orig[w2]
        if ratio(c12, c1, c2, n) > threshold:
            result[w1] -= c12
            result[w2] -= c12
            result[phrase] = c12
    kept = sorted(((w, c) for w, c in result.items() if c > 0), key=lambda x: (-x[1], x[0]))[:max_words]
    return {w: c for w, c in kept}
