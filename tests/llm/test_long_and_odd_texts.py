"""Long texts, hidden line breaks, and rows without ids.  All texts are made up, credentials included."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

import corpus_pipeline
from glimmer.llm.license_scan import scan_licenses
from glimmer.llm.quality_rules import apply_rules
from glimmer.llm.secret_scan import mask_secrets


def masked(text, spans, mask="[secret]"):
    out, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            out += text[at:start], mask
        at = max(at, end)
    return "".join([*out, text[at:]])


def test_masks_of_many_spans(spark):
    rng = random.Random(1)
    rows = []
    for i, count in enumerate([0, 1, 99, 100, 101, 350, 20_000]):
        text = "".join(rng.choices("aé𝄞 \n", k=10 * count + 5))
        spans = sorted((s, 0, min(len(text), s + rng.choice([1, 3, 40]))) for s in (rng.randrange(len(text)) for _ in range(count)))
        rows.append((i, text, spans))
    found = spark.createDataFrame([*rows, (99, None, [])], "doc_id int, text string, secrets array<struct<start:int,rule:int,end:int>>")
    began = time.perf_counter()
    got = {r.doc_id: r.text for r in mask_secrets(found).collect()}
    assert time.perf_counter() - began < 20
    assert got == {i: masked(text, spans) for i, text, spans in rows} | {99: None}


def test_notices_beside_each_other_and_over_lines(spark):
    notice = "Released under the MIT license"
    texts = [f"{notice}{notice}. {notice}", " * Licensed under the Apache\n *  License,\n *  version 2.0", "é  x\n\n# released under\n# the mitt license ok", "released\n" * 5]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(n.label, texts[r.doc_id][n.start : n.end]) for n in r.notices] for r in scan_licenses(rows).collect()}
    assert found[0] == [("mit", notice)] * 3
    assert found[1] == [("apache-2", texts[1][3:])]
    assert found[2] == [("mit", "released under\n# the mitt license")]
    assert found[3] == []


def test_few_words_in_texts_of_any_length(spark):
    rng = random.Random(3)
    poor = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("kl") + "xyz" for _ in range(n))
    rich = " ".join(f"{rng.choice('abcdefghij')}{''.join(rng.choices('klmnopq', k=4))}" for _ in range(30_000))
    rows = spark.createDataFrame([(1, poor(4999), "own"), (2, poor(5000), "own"), (3, poor(30_000), "own"), (4, rich, "own")], "doc_id int, body string, words string")
    found = {r.doc_id: r for r in apply_rules(rows, text_column="body").collect()}
    assert [found[i].kept for i in (1, 2, 3, 4)] == [False, False, False, True]
    assert all(r.words == "own" for r in found.values()) and "text" not in found[1].asDict()


def test_stages_judge_rows_and_not_ids(spark, tmp_path):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    item, copy = prose(), prose()
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"{prose()} {item}"), (None, prose()), (7, copy), (None, copy), (7, prose())], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).where(F.col("text").contains(item)).isEmpty()
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).count() == 4
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path))
    assert kept.count() == 4 and kept.where(F.col("text") == copy).count() == 1
