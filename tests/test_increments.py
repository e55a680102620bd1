"""Dropped files are added once, whatever the order and wherever a run stops.  All raw lines are made up."""

from __future__ import annotations

import json

import pytest

from compare import spark_rows
from glimmer.plans import increments, jobs, labelling
from glimmer.sources import files
from glimmer.sources.tables import read_tables


def test_drops_in_any_order_give_the_full_build(spark, odd_root, tmp_path, monkeypatch):
    products, reviews, lexicon, rules, lines = read_tables(spark, odd_root, "products", "reviews", "lexicon", "category_rules", "review_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    lines = lines.where(lines.file_name == names[0]).union(lines.limit(200).replace(names[0], "later.jsonl", "file_name"))
    base = str(tmp_path)
    add = lambda part: increments.append_drops(spark, base, part, products, lexicon, rules)
    increments.start_table(spark, base, labelling.stored_analysis(spark, odd_root))
    before = increments.table_rows(spark, base).count()
    add(lines.where("file_name = 'later.jsonl'"))

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(increments.commits, "commit", stop)
    with pytest.raises(OSError):
        add(lines)
    monkeypatch.undo()
    add(lines)
    add(lines.limit(50))
    increments.start_table(spark, base, labelling.stored_analysis(spark, odd_root))
    whole = reviews.select(*files.json_fields.REVIEW_COLUMNS).union(files.accepted_reviews(files.parse_review_lines(lines), keep=()))
    want = spark_rows(labelling.analysis_table(products, whole, lexicon, rules))
    table = increments.table_rows(spark, base)
    assert sorted(spark_rows(table.drop("dropped")), key=repr) == sorted(want, key=repr)
    grown = increments.growth(table).collect()
    assert sum(r.old_count for r in grown) == before and sum(r.review_count for r in grown) == len(want)
    assert all(r.old_count + r.added_count == r.review_count for r in grown)


def test_job_repeats_its_report(spark, small_root):
    first = sorted(map(tuple, increments.append_review_drops(spark, small_root).collect()))
    assert sorted(map(tuple, increments.append_review_drops(spark, small_root).collect())) == first
    old = {tuple(r[:3]): r[3] for r in first if r[3]}
    assert old == {tuple(r[:3]): r.review_count for r in jobs.group_review_counts(spark, small_root).collect()}


def test_labelling_from_raw_files(spark, small_root, tmp_path):
    lexicon, rules = read_tables(spark, small_root, "lexicon", "category_rules")
    product = {"main_category": "All Beauty", "title": "Serum", "price": "9.50", "categories": ["Beauty", "Skin Care"]}
    deep = tmp_path / "reviews" / "a" / "b"
    deep.mkdir(parents=True)
    (tmp_path / "products" / "c").mkdir(parents=True)
    (tmp_path / "products" / "c" / "p.jsonl").write_text(json.dumps(product | {"parent Asin": "P1"}) + "\n" + json.dumps(product | {"parent_asin": "P2", "parent Asin": "P9"}))
    review = lambda key, text: json.dumps({"parent_asin": key, "text": text, "rating": 5}, ensure_ascii=False)
    mark = "﻿"
    (deep / "one.jsonl").write_text(f"{mark}{review('P1', 'good')}\r\n{review('P2', 'soft box')}\r{mark}{review('P1', 'good')}\n", newline="")
    (tmp_path / "reviews" / "two.jsonl").write_text(f"{mark}{mark}{review('P1', 'good')}\n\n{review('P9', 'good')}", newline="")
    labelling.label_files(spark, str(tmp_path / "products"), str(tmp_path / "reviews"), lexicon, rules, str(tmp_path / "out"))
    found = spark.read.parquet(str(tmp_path / "out" / "analysis")).collect()
    assert sorted((r.parent_asin, r.text, r.product_name, r.price) for r in found) == [("P1", "good", "Serum", 9.5), ("P2", "soft box", "Serum", 9.5)]
    rejected = sorted((r.file_name, r.line_no) for r in spark.read.parquet(str(tmp_path / "out" / "rejected")).collect())
    assert rejected == [("one.jsonl", 2), ("two.jsonl", 0), ("two.jsonl", 1)]


def test_lines_that_end_the_parsers_array(spark):
    made = ['{"rating":5},0] }', '{"rating":5},0]}', '{"rating":5},{"rating":5}', '{"rating":5}] {}', '{"rating":5,"rating":4}', '{"text":"],0]"}']
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    rows = spark.createDataFrame([("a", i, line) for i, line in enumerate(made)], "file_name string, line_no bigint, line string")
    found = {r.line_no: r.rating for r in files.accepted_reviews(files.parse_review_lines(rows)).collect()}
    assert found == {4: 4.0, 5: None}
