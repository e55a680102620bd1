"""Releases are whole: reports agree, and a run that fails leaves the last release readable."""

from __future__ import annotations

import pytest

from compare import spark_rows
from glimmer.plans import jobs, labelling, reports
from glimmer.sources import commits


def test_reports_of_a_release_agree(spark, small_root, tmp_path, monkeypatch):
    counts = {r.report: r.row_count for r in jobs.publish_review_reports(spark, small_root).collect()}
    assert set(counts) == {reports.ANALYSIS, *reports.REPORTS}
    base = jobs.settings.job_dir(spark, "publish_review_reports", small_root)
    release = reports.read_release(spark, base)
    for name in ("group_review_counts", "tfidf_group_summary", "word_cloud_manifest"):
        assert counts[name] == counts["group_review_counts"]
        assert release[name].agg({"review_count": "sum"}).first()[0] == counts[reports.ANALYSIS]
    for name in ("group_review_counts", "tfidf_terms_by_group", "tfidf_group_summary", "tfidf_summary_by_rating", "word_cloud_frequencies", "word_cloud_manifest"):
        single = getattr(jobs, name)(spark, small_root)
        assert release[name].columns == single.columns
        blank = lambda rows: sorted([tuple("" if v is None else v for v in r) for r in rows], key=repr)
        assert blank(spark_rows(release[name])) == blank(spark_rows(single)), name

    # The next run stops half-way: readers still find the release before it.
    def stop(report, path):
        if "word_cloud" in path:
            raise OSError("disk full")
        report.write.csv(path)

    monkeypatch.setattr(reports.files, "write_csv_report", stop)
    with pytest.raises(OSError):
        jobs.publish_review_reports(spark, small_root)
    assert {name: df.count() for name, df in reports.read_release(spark, base).items()} == counts
    monkeypatch.undo()
    # A rerun replaces the release and repeats nothing.
    assert {r.report: r.row_count for r in jobs.publish_review_reports(spark, small_root).collect()} == counts
    assert len(commits.committed(spark, base)) == 2


def test_empty_release(spark, small_root, tmp_path):
    nothing = labelling.stored_analysis(spark, small_root).limit(0)
    reports.publish(spark, str(tmp_path), nothing)
    assert all(df.count() == 0 for df in reports.read_release(spark, str(tmp_path)).values())
    with pytest.raises(FileNotFoundError):
        reports.read_release(spark, str(tmp_path / "none"))


def test_labels_follow_the_input_files(spark, small_root, tmp_path):
    for name in ("products", "reviews", "lexicon", "category_rules"):
        spark.read.parquet(f"{small_root}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    once = jobs.group_review_counts(spark, str(tmp_path)).agg({"review_count": "sum"}).first()[0]
    reviews = spark.read.parquet(f"{small_root}/reviews.parquet")
    reviews.write.mode("append").parquet(str(tmp_path / "reviews.parquet"))
    assert jobs.group_review_counts(spark, str(tmp_path)).agg({"review_count": "sum"}).first()[0] == 2 * once
