"""Streaming restarts without double counting, and streams against batch jobs."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from glimmer.plans import jobs
from glimmer.streaming import jobs as stream_jobs
from glimmer.streaming import merged


def copy_tables(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))


def test_stream_counts_resume_after_stop(spark, small_root, tmp_path):
    root = str(tmp_path / "tables")
    copy_tables(small_root, root, ["products", "lexicon", "category_rules"])
    reviews = spark.read.parquet(os.path.join(small_root, "reviews.parquet"))
    halves = reviews.randomSplit([0.5, 0.5], seed=3)
    folder = os.path.join(root, "reviews.parquet")
    halves[0].write.mode("overwrite").parquet(folder + "/part=0")
    first = {tuple(r[:3]): r.review_count for r in stream_jobs.stream_group_counts(spark, root).collect()}
    # Restart with more data arriving: the counts continue from the checkpoint.
    halves[1].write.mode("overwrite").parquet(folder + "/part=1")
    final = {tuple(r[:3]): r.review_count for r in stream_jobs.stream_group_counts(spark, root).collect()}
    expected = {tuple(r[:3]): r.review_count for r in jobs.group_review_counts(spark, root).collect()}
    assert final == expected
    assert sum(first.values()) < sum(final.values())
    # A rerun with nothing new changes nothing.
    again = {tuple(r[:3]): r.review_count for r in stream_jobs.stream_group_counts(spark, root).collect()}
    assert again == expected


def test_stream_label_rows_equal_batch(spark, small_root):
    streamed = stream_jobs.stream_label_reviews(spark, small_root)
    batch = jobs.build_analysis_table(spark, small_root)
    cols = [c for c in batch.columns if c != "polarity"]
    assert sorted(map(tuple, streamed.select(cols).collect()), key=repr) == \
        sorted(map(tuple, batch.select(cols).collect()), key=repr)


def test_stream_ingest_matches_batch(spark, odd_root):
    accepted = stream_jobs.stream_ingest_review_lines(spark, odd_root)
    rejected = stream_jobs.stream_rejected_lines(spark, odd_root)
    batch_accepted = jobs.ingest_review_lines(spark, odd_root)
    batch_rejected = jobs.review_line_rejects(spark, odd_root)
    assert sorted(map(tuple, accepted.collect()), key=repr) == sorted(map(tuple, batch_accepted.collect()), key=repr)
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, batch_rejected.collect()))


def test_merged_table_takes_each_batch_once(spark, tmp_path):
    base, total = str(tmp_path), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    for batch in range(20):
        rows = spark.createDataFrame([("all", 1), (f"k{batch % 3}", 1)], "k string, n bigint")
        merged.add_batch(spark, base, rows, batch, total)
        merged.add_batch(spark, base, rows, batch, total)
    found = {r.k: r.n for r in merged.current(spark, base, total, rows.schema).collect()}
    assert found == {"all": 20, "k0": 7, "k1": 7, "k2": 6}
    assert sorted(p[1] for p in merged.parts(spark, base)) == [0, 0, 0, 0, 1, 1]
    assert merged.current(spark, base + "/none", total, rows.schema).count() == 0


def test_late_versions_count_after_a_restart(spark, small_root, tmp_path):
    reviews, root = spark.read.parquet(os.path.join(small_root, "reviews.parquet")), str(tmp_path)
    voted = reviews.limit(50).withColumn("helpful_vote", F.col("helpful_vote") + 1)
    reviews.repartition(3).write.parquet(f"{root}/reviews.parquet/part=0")
    before = stream_jobs.stream_current_reviews(spark, root, max_files_per_trigger=1).collect()
    voted.write.parquet(f"{root}/reviews.parquet/part=1")
    after = stream_jobs.stream_current_reviews(spark, root, max_files_per_trigger=1).collect()
    assert len(after) == len(before)
    assert sum(r.versions for r in before) == reviews.count() and sum(r.versions for r in after) == reviews.count() + 50
    votes = {tuple(r[:3]): r.helpful_vote for r in after}
    assert all(votes[r.user_id, r.asin, r.timestamp] >= r.helpful_vote for r in voted.collect())
