"""Laws for jobs without reference SQL, checked on the small and odd tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import norm
from glimmer.defaults import ENGLISH_STOP_WORDS, GROUP_KEYS
from glimmer.functions import text
from glimmer.plans import jobs


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_lines_partition_and_round_trip(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    accepted = jobs.ingest_review_lines(spark, root)
    rejected = jobs.review_line_rejects(spark, root)
    total = spark.read.parquet(f"{root}/review_lines.parquet").count()
    keys_a = {(r.file_name, r.line_no) for r in accepted.select("file_name", "line_no").collect()}
    keys_r = {(r.file_name, r.line_no) for r in rejected.select("file_name", "line_no").collect()}
    assert not keys_a & keys_r and len(keys_a) + len(keys_r) == total
    reloaded = jobs.reload_json_array_export(spark, root)
    assert rows(reloaded) == rows(accepted.drop("file_name", "line_no"))
    summary = jobs.export_review_json_arrays(spark, root).first()
    assert (summary.total_records, summary.rejected_lines) == (len(keys_a), len(keys_r))
    union = jobs.union_review_sources(spark, root)
    assert union.count() == spark.read.parquet(f"{root}/reviews.parquet").count() + len(keys_a)


def test_shards_cover_input(spark, odd_root):
    shards = jobs.shard_review_lines(spark, odd_root, max_lines=100).orderBy("first_line").collect()
    total = spark.read.parquet(f"{odd_root}/review_lines.parquet").count()
    assert sum(s.line_count for s in shards) == total
    assert all(s.line_count == 100 for s in shards[:-1]) and 0 < shards[-1].line_count <= 100
    assert [s.shard_name for s in shards] == [f"part_{i}.jsonl" for i in range(len(shards))]


def test_word_cloud_frequencies_brute_force(spark, odd_root):
    a = jobs._analysis(spark, odd_root)
    stripped = a.select(*GROUP_KEYS, text.strip_html("text").alias("t")).collect()
    stop = set(ENGLISH_STOP_WORDS)
    groups = {}
    for r in stripped:
        words = []
        for w in re.findall(r"\w[\w']*", r.t):
            w = w.lower()
            if w.endswith("'s"):
                w = w[:-2]
            if re.fullmatch(r"\d+", w) or w in stop:
                continue
            words.append(w)
        groups.setdefault((r.new_main_category, r.tag, r.sentiment), Counter()).update(words)
    expected = {}
    for g, counts in groups.items():
        folded = Counter()
        for w, c in counts.items():
            base = w[:-1]
            folded[base if w.endswith("s") and not w.endswith("ss") and base in counts else w] += c
        top = sorted(folded.items(), key=lambda x: (-x[1], x[0]))[:200]
        for w, c in top:
            expected[g + (w,)] = c
    got = {(r.category, r.tag, r.sentiment, r.term): r["count"]
           for r in jobs.word_cloud_frequencies(spark, odd_root).collect()}
    assert got == expected


def test_approximations_within_bounds(spark, small_root):
    a = jobs._analysis(spark, small_root)
    exact = {tuple(r[:3]): r.n for r in a.groupBy(*GROUP_KEYS).agg(
        F.countDistinct("user_id").alias("n")).collect()}
    approx = {tuple(r[:3]): r.distinct_reviewers
              for r in jobs.approx_distinct_reviewers_by_group(spark, small_root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    for r in jobs.approx_polarity_quantiles(spark, small_root).collect():
        assert r.p25 <= r.p50 <= r.p75
        if r.sentiment == "positive":
            assert r.p25 > 0.1
        if r.sentiment == "negative":
            assert r.p75 < -0.1
    for r in jobs.approx_review_length_quantiles(spark, small_root).collect():
        assert r.p50 <= r.p90
