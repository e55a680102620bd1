"""Sources and sinks: round trips and layouts in fresh folders."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from glimmer.functions import json_fields
from glimmer.sources import files


def lines_df(spark, lines, file_name="drop_000.jsonl"):
    return spark.createDataFrame([(file_name, i, l) for i, l in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_accept_and_reject_lines(spark):
    # Made-up raw lines for the test, including broken ones on purpose.
    lines = ['{"rating": 5, "text": "ok", "helpful_vote": "n/a"}', "", '{"rating": 1.0, "text": "x',
             '{"rating": "4.0", "title": 7, "timestamp": 1458059174963, "images": ["a"]}', "null", "[]",
             "{}", "﻿{}", "{'rating': 1}", '  {"text": "padded"}\t', '{"a": 1} trailing']
    parsed = files.parse_review_lines(lines_df(spark, lines))
    accepted = files.accepted_reviews(parsed).orderBy("line_no").collect()
    rejected = sorted(r.line_no for r in files.rejected_lines(parsed).collect())
    assert [r.line_no for r in accepted] == [0, 3, 6, 9]
    assert rejected == [1, 2, 4, 5, 7, 8, 10]
    first, third = accepted[0], accepted[1]
    assert (first.rating, first.text, first.helpful_vote) == (5.0, "ok", None)
    assert third.rating is None and third.title is None and third.images == ["a"]
    assert third.timestamp is not None
    assert accepted[3].text == "padded"


def test_shards_keep_every_line_in_order(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(25)]
    df = (lines_df(spark, lines[:13], "a.jsonl")
          .unionByName(lines_df(spark, lines[13:], "b.jsonl")))
    out = str(tmp_path / "shards")
    stats = {r.shard: (r.first_line, r.line_count) for r in files.shard_lines(df, out, 10).collect()}
    assert stats == {0: (0, 10), 1: (10, 10), 2: (20, 5)}
    files.name_partition_files(spark, out, "shard", [0, 1, 2], "part_{}.jsonl")
    read = []
    for n in range(3):
        with open(os.path.join(out, f"part_{n}.jsonl"), encoding="utf-8") as fh:
            content = fh.read().split("\n")[:-1]
        assert len(content) <= 10
        read.extend(content)
    assert read == lines


def test_json_array_round_trip(spark, tmp_path):
    lines = ['{"rating": 5.0, "text": "caf\\u00e9 ✓", "user_id": "u"}', '{"rating": 2, "text": null}', "bad"]
    parsed = files.parse_review_lines(lines_df(spark, lines))
    records = parsed.filter(F.col("_obj").isNotNull()).select(
        "file_name", "line_no", F.to_json("_obj").alias("record"))
    out = str(tmp_path / "arrays")
    files.write_json_arrays(records, out, bytes_per_file=1)
    texts = [open(p, encoding="utf-8").read() for p in glob.glob(out + "/**/part-*", recursive=True)]
    assert 1 <= len(texts) <= 2 and all(t.startswith("[") and t.rstrip().endswith("]") for t in texts)
    assert any("café ✓" in t for t in texts)
    back = files.read_json_arrays(spark, out).select(*json_fields.review_fields(F.col("_obj")))
    assert sorted((r.rating, r.text) for r in back.collect()) == [(2.0, None), (5.0, "café ✓")]
    same = files.read_array_lines(spark, out).select(*json_fields.review_fields(F.col("_obj")))
    assert sorted(same.collect(), key=repr) == sorted(back.collect(), key=repr)


def test_jsonl_round_trip_one_file(spark, tmp_path):
    df = spark.createDataFrame([(1, "é"), (2, None)], "id int, t string")
    out = str(tmp_path / "jsonl")
    files.write_jsonl(df, out, files=1)
    assert len(glob.glob(out + "/part-*")) == 1
    back = files.read_jsonl(spark, out, "id int, t string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_split_by_category_rerun_repairs_folders(spark, tmp_path):
    out = str(tmp_path / "split")
    schema = "new_main_category string, v int"
    first = spark.createDataFrame([("Sun Protection", 1), ("Makeup", 2), ("Makeup", 3), (None, 4)], schema)
    assert files.write_by_category(first, out) == ["Makeup", "Sun_Protection"]
    # a stopped run may leave a folder without its files
    os.makedirs(os.path.join(out, "Makeup", "_temporary"), exist_ok=True)
    for name in os.listdir(os.path.join(out, "Makeup")):
        if name.endswith(".parquet"):
            os.remove(os.path.join(out, "Makeup", name))
    second = spark.createDataFrame([("Makeup", 5), ("Sun Protection", 6)], schema)
    folders = files.write_by_category(second, out)
    back = files.read_by_category(spark, out, folders, second.schema)
    got = sorted((r.new_main_category, r.v, r.folder) for r in back.collect())
    assert got == sorted((r[0], r[1], r[0].replace(" ", "_")) for r in second.collect() if r[0])


def test_stored_rows_are_split_without_another_copy(spark, tmp_path, monkeypatch):
    spark.createDataFrame([("Makeup", 1), (None, 2)], "new_main_category string, v int").write.parquet(str(tmp_path / "rows"))
    monkeypatch.delattr(files, "materialize")
    stored = spark.read.parquet(str(tmp_path / "rows"))
    folders = files.write_by_category(stored, str(tmp_path / "split"), stored=True)
    assert [tuple(r) for r in files.read_by_category(spark, str(tmp_path / "split"), folders, stored.schema).collect()] == [("Makeup", 1, "Makeup")]


def test_names_that_share_or_escape_a_folder(spark, tmp_path):
    rows = spark.createDataFrame([("Sun Care", 1), ("Sun_Care", 2), ("Men's Care: 100%", 3)], "new_main_category string, v int")
    folders = files.write_by_category(rows.limit(2), str(tmp_path / "split"))
    assert folders == ["Sun_Care"]
    assert {(r[0], r[1]) for r in files.read_by_category(spark, str(tmp_path / "split"), folders, rows.schema).collect()} == {("Sun Care", 1), ("Sun_Care", 2)}
    named = rows.where("v <> 1").replace("Men's Care: 100%", "Men's Care 100%")
    files.write_csv_by_group(named, str(tmp_path / "csv"), ["new_main_category"], ["v"], ["v"])
    names = files.name_partition_files(spark, str(tmp_path / "csv"), "group", ["Sun_Care", "Men's_Care_100%"], "{}.csv")
    assert [open(tmp_path / "csv" / name).read() for name in names] == ["v\n2\n", "v\n3\n"]
    with pytest.raises(FileNotFoundError):
        files.name_partition_files(spark, str(tmp_path / "csv"), "group", ["other"], "{}")


def test_read_raw_lines(spark, tmp_path):
    folder = tmp_path / "drops"
    folder.mkdir()
    # Made-up drop files for the test, with a blank and a broken line.
    (folder / "review_drop_000000.jsonl").write_text('{"rating": 5}\n\n{"rating": \n', encoding="utf-8")
    (folder / "review_drop_000001.jsonl").write_text('{"text": "é"}', encoding="utf-8")
    (folder / "review_drop_000002.jsonl").write_text("{}\n\n", encoding="utf-8")
    (folder / "notes.txt").write_text("ignored", encoding="utf-8")
    rows = sorted(tuple(r) for r in files.read_raw_lines(spark, str(folder)).collect())
    assert rows == [("review_drop_000000.jsonl", 0, '{"rating": 5}'), ("review_drop_000000.jsonl", 1, ""),
                    ("review_drop_000000.jsonl", 2, '{"rating": '), ("review_drop_000001.jsonl", 0, '{"text": "é"}'),
                    ("review_drop_000002.jsonl", 0, "{}"), ("review_drop_000002.jsonl", 1, "")]
    parsed = files.parse_review_lines(files.read_raw_lines(spark, str(folder)))
    assert files.accepted_reviews(parsed).count() == 3 and files.rejected_lines(parsed).count() == 3


def test_shards_rank_lines_when_numbers_have_gaps(spark, tmp_path):
    df = spark.createDataFrame([("a", 0, "x0"), ("a", 5, "x5"), ("a", 9, "x9"), ("b", 3, "y3")],
                               "file_name string, line_no bigint, line string")
    out = str(tmp_path / "gaps")
    stats = {r.shard: (r.first_line, r.line_count) for r in files.shard_lines(df, out, 2).collect()}
    assert stats == {0: (0, 2), 1: (2, 2)}
    files.name_partition_files(spark, out, "shard", [0, 1], "part_{}.jsonl")
    with open(os.path.join(out, "part_1.jsonl"), encoding="utf-8") as fh:
        assert fh.read().split("\n")[:-1] == ["x9", "y3"]


def test_read_raw_lines_across_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    lines = [f'{{"n": {i}}}' if i % 9 else "" for i in range(400)]
    (folder / "review_drop_000000.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = files.read_raw_lines(spark, str(folder))
        got = sorted((r.line_no, r.line) for r in df.collect())
        assert df.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(lines))


def test_read_jsonl_tolerant(spark, tmp_path):
    folder = tmp_path / "tolerant"
    folder.mkdir()
    # Made-up lines for the test: two valid, one blank, one truncated.
    (folder / "a.json").write_text('{"rating": 4}\n\n{"text": "ok"}\n{"rating": \n', encoding="utf-8")
    rows, rejects = files.read_jsonl_tolerant(spark, str(folder))
    assert sorted((r.line_no, r.rating, r.text) for r in rows.collect()) == [(0, 4.0, None), (2, None, "ok")]
    assert sorted((r.file_name, r.line_no) for r in rejects.collect()) == [("a.json", 1), ("a.json", 3)]


def test_only_one_object_per_line_is_accepted(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    lines = ['{"rating":5}{"rating":4}', '{"rating":5},{"rating":4}', '{"rating":5,"rating":4}',
             '{"rating":5,"timestamp":9223372036854775807}', "{}", "[]", "null", " "]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = files.parse_review_lines(df)
    assert sorted(r.line_no for r in files.rejected_lines(parsed).collect()) == [0, 1, 5, 6, 7]
    got = {r.line_no: (r.rating, r.timestamp) for r in files.accepted_reviews(parsed).collect()}
    assert got == {2: (4.0, None), 3: (5.0, None), 4: (None, None)}


def test_large_json_arrays_reload_in_full(spark, tmp_path):
    records = spark.range(20_000).selectExpr("string(id % 3) AS file_name", "id AS line_no",
                                             """concat('{"title":\n"', repeat('x', 3000), id, ']"}') AS record""")
    out = str(tmp_path / "arrays")
    files.write_json_arrays(records, out)
    [path] = glob.glob(out + "/**/part-*", recursive=True)
    whole = json.load(open(path, encoding="utf-8"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    try:
        found = files.read_array_lines(spark, out)
        assert found.rdd.getNumPartitions() > 5
        titles = {r[0] for r in found.select(F.variant_get("_obj", "$.title", "string")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(whole) == len(titles) == 20_000 and titles == {r["title"] for r in whole}


def test_csv_quotes_are_doubled(spark, tmp_path):
    import csv
    files.write_csv_report(spark.createDataFrame([('a "b", c', 1)], "x string, n int"), str(tmp_path / "csv"))
    part = next((tmp_path / "csv").glob("part-*.csv"))
    assert list(csv.reader(part.open())) == [["x", "n"], ['a "b", c', "1"]]
