"""The jobs: each is a function of (spark, table_root) returning a DataFrame.

``table_root`` is a folder holding the input tables as ``<name>.parquet``
(products, reviews, review_lines, tagged_reviews, lexicon, category_rules).
Jobs that also write datasets (JSON Lines, CSV reports, shards, exports,
per-category folders) write them under ``settings.job_dir``, a stable folder
per job and input, so a rerun replaces the previous output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from glimmer import defaults, settings
from glimmer.defaults import GROUP_KEYS
from glimmer.functions import text, word_lists
from glimmer.operators import aggregates, classify, prepare, quality, terms
from glimmer.plans import labelling, reports
from glimmer.plans.reports import as_category
from glimmer.sources import files
from glimmer.sources.tables import read_table, read_tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _written_jsonl(spark: SparkSession, df: DataFrame, path: str, files_count: int | None = None) -> DataFrame:
    """Write ``df`` as JSON Lines and return the written rows, read back with ``df``'s schema."""
    files.write_jsonl(df, path, files=files_count)
    return spark.read.schema(df.schema).json(path)


def _written_csv(df: DataFrame, path: str) -> DataFrame:
    """Compute a small report once, write it as one CSV file and return it."""
    report = settings.materialize(df)
    files.write_csv_report(report, path)
    return report


def _analysis(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return labelling.stored_analysis(spark, root).select(*labelling.ANALYSIS_COLUMNS, *extra)


# ------------------------------------------------------------------ raw lines

def shard_review_lines(spark: SparkSession, root: str, max_lines: int = 200_000) -> DataFrame:
    """Split the raw review drop into ordered shard files part_<n>.jsonl of at most max_lines lines."""
    out = settings.job_dir(spark, "shard_review_lines", root)
    stats = files.shard_lines(_t(spark, root, "review_lines"), out, max_lines)
    shards = [r.shard for r in stats.select("shard").collect()]
    files.name_partition_files(spark, out, "shard", shards, "part_{}.jsonl")
    return stats.select(F.concat(F.lit("part_"), F.col("shard"), F.lit(".jsonl")).alias("shard_name"),
                        F.col("first_line").cast("bigint"), F.col("line_count").cast("bigint"))


def _parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return files.parse_review_lines(_t(spark, root, "review_lines"))


def ingest_review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw lines into a table of accepted reviews and a quarantine table of every other line."""
    out = settings.job_dir(spark, "ingest_review_lines", root)
    parsed = _parsed_lines(spark, root)
    accepted = files.accepted_reviews(parsed)
    accepted.write.mode("overwrite").parquet(out + "/accepted")
    files.rejected_lines(parsed).write.mode("overwrite").parquet(out + "/rejected")
    return spark.read.schema(accepted.schema).parquet(out + "/accepted")


def review_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line that is not exactly one JSON object, with its file and line."""
    return files.rejected_lines(_parsed_lines(spark, root))


def export_review_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Merge decodable review objects into JSON array files; report rejects and totals."""
    out = settings.job_dir(spark, "export_review_json_arrays", root)
    parsed = _parsed_lines(spark, root)
    files.rejected_lines(parsed).select("file_name", "line_no", "line") \
        .write.mode("overwrite").json(out + "/rejected")
    records = parsed.filter(F.col("_obj").isNotNull()).select(
        "file_name", "line_no", F.to_json("_obj").alias("record"))
    files.write_json_arrays(records, out + "/arrays")
    return parsed.agg(F.count("_obj").alias("total_records"),
                      F.count_if(F.col("_obj").isNull()).alias("rejected_lines"))


def reload_json_array_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the JSON array export back with the declared review schema."""
    from glimmer.functions import json_fields
    out = settings.job_dir(spark, "export_review_json_arrays", root)
    export_review_json_arrays(spark, root)
    return files.read_array_lines(spark, out + "/arrays").select(*json_fields.review_fields(F.col("_obj")))


def union_review_sources(spark: SparkSession, root: str) -> DataFrame:
    """Crawled reviews and parsed review drops as one table, duplicates kept; the total is written beside it."""
    from glimmer.functions import json_fields
    crawled = _t(spark, root, "reviews").select(F.lit("reviews").alias("source"), *json_fields.REVIEW_COLUMNS)
    dropped = files.accepted_reviews(_parsed_lines(spark, root), keep=()) \
        .select(F.lit("review_lines").alias("source"), *json_fields.REVIEW_COLUMNS)
    merged = aggregates.merge_datasets(crawled, dropped)
    out = settings.job_dir(spark, "union_review_sources", root)
    total = Observation("merged")
    merged.observe(total, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(out)
    spark.createDataFrame([(total.get["rows"],)], "total_rows long").write.mode("overwrite").json(out + "-total")
    return spark.read.schema(merged.schema).parquet(out)


# ------------------------------------------------------------------ products

def clean_product_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Allowed products with the repaired key and the five fields later jobs use; written as JSON Lines."""
    cleaned = prepare.clean_products(_t(spark, root, "products"))
    return _written_jsonl(spark, cleaned, settings.job_dir(spark, "clean_product_metadata", root))


def product_price_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Allowed products whose price text is present but not a plain number."""
    kept = prepare.filter_categories(prepare.repair_key(_t(spark, root, "products")))
    return kept.filter(prepare.is_price_reject("price")).select(
        "parent_asin", F.col("price").alias("price_text"))


def derive_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned product row with its analysis category from the ordered rules."""
    return labelling.categorized_products(_t(spark, root, "products"),
                                          _t(spark, root, "category_rules")) \
        .select("parent_asin", "new_main_category")


def top_category_paths(spark: SparkSession, root: str, n: int = defaults.TOP_CATEGORY_PATHS) -> DataFrame:
    """Most frequent category path elements of cleaned products."""
    return aggregates.top_categories(prepare.clean_products(_t(spark, root, "products")), n)


def main_category_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw store-section values with their row counts and allow-list status."""
    return quality.main_category_profile(_t(spark, root, "products"))


def product_detail_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product rows carrying each details attribute name."""
    return quality.detail_key_counts(_t(spark, root, "products"))


def duplicate_product_listings(spark: SparkSession, root: str) -> DataFrame:
    """Product keys listed more than once."""
    return quality.duplicate_listings(_t(spark, root, "products"))


def price_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Price summary of cleaned products per derived category (null category included)."""
    products = labelling.categorized_products(_t(spark, root, "products"), _t(spark, root, "category_rules"))
    return products.groupBy("new_main_category").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.count("price").alias("priced_rows"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"))


# ------------------------------------------------------------------ reviews

def duplicate_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Review records crawled more than once, with their copy counts."""
    return quality.duplicate_reviews(_t(spark, root, "reviews"))


def unmatched_review_products(spark: SparkSession, root: str) -> DataFrame:
    """Review product keys that no product row carries, with the reviews each loses."""
    return quality.unmatched_review_keys(_t(spark, root, "products"), _t(spark, root, "reviews"))


def join_reviews_to_products(spark: SparkSession, root: str) -> DataFrame:
    """The joined review table, written as one JSON Lines file."""
    joined = labelling.joined_reviews(_t(spark, root, "products"), _t(spark, root, "reviews"))
    return _written_jsonl(spark, joined, settings.job_dir(spark, "join_reviews_to_products", root), 1)


def tag_review_aspects(spark: SparkSession, root: str) -> DataFrame:
    """Joined reviews with their keyword aspect; written as JSON Lines."""
    tagged = labelling.tagged_reviews(_t(spark, root, "products"), _t(spark, root, "reviews"))
    return _written_jsonl(spark, tagged, settings.job_dir(spark, "tag_review_aspects", root))


def aspect_keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Joined reviews containing each aspect keyword (all 33, zero counts included)."""
    joined = labelling.joined_reviews(_t(spark, root, "products"), _t(spark, root, "reviews"))
    return quality.keyword_hit_counts(joined)


def score_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Tagged (not 'other') joined reviews with polarity and sentiment; written as JSON Lines."""
    scored = labelling.scored_reviews(_t(spark, root, "products"), _t(spark, root, "reviews"),
                                      _t(spark, root, "lexicon"))
    return _written_jsonl(spark, scored, settings.job_dir(spark, "score_review_sentiment", root))


def regroup_free_tags(spark: SparkSession, root: str) -> DataFrame:
    """Manually tagged reviews, one row per tag mapped to an aspect group; written as JSON Lines."""
    grouped = quality.regrouped_tags(_t(spark, root, "tagged_reviews"))
    files.write_jsonl(grouped, settings.job_dir(spark, "regroup_free_tags", root))
    return grouped


def free_tag_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every raw free-form tag value, its aspect group and its frequency."""
    return quality.free_tag_counts(_t(spark, root, "tagged_reviews"))


def aspect_tag_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Keyword aspect of manually tagged reviews against their free-tag group."""
    grouped = quality.regrouped_tags(_t(spark, root, "tagged_reviews"))
    return (grouped.withColumn("keyword_tag", classify.aspect("text"))
            .groupBy("keyword_tag", F.col("tag").alias("tag_group"))
            .agg(F.count(F.lit(1)).alias("pair_count")))


def category_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned product rows and joined reviews claimed by each category rule (and by none)."""
    return quality.rule_coverage(_t(spark, root, "products"), _t(spark, root, "reviews"),
                                 _t(spark, root, "category_rules"))


def labelling_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each stage of the labelling job."""
    return quality.labelling_funnel(_t(spark, root, "products"), _t(spark, root, "reviews"), _t(spark, root, "category_rules"))


# ------------------------------------------------------------------ analysis table

def build_analysis_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole labelling job, run anew; reports of the same application read the table it writes."""
    return labelling.stored_analysis(spark, root, renew=True).select(*labelling.ANALYSIS_COLUMNS)


def _split(spark: SparkSession, root: str, job: str) -> DataFrame:
    out = settings.job_dir(spark, job, root)
    rows = _analysis(spark, root)
    folders = files.write_by_category(rows, out, stored=True)
    return (files.read_by_category(spark, out, folders, rows.schema)
            .groupBy("new_main_category", "folder")
            .agg(F.count(F.lit(1)).alias("review_count")))


def split_reviews_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Write the analysis table as one dataset per category; report rows per folder."""
    return _split(spark, root, "split_reviews_by_category")


def resume_category_split(spark: SparkSession, root: str) -> DataFrame:
    """Rerun the per-category write into a folder a stopped run may have left.

    Every category's folder is written anew, so the folders end as one clean
    run leaves them.
    """
    return _split(spark, root, "resume_category_split")


def aspect_counts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per category and aspect, without the lexicon."""
    rows = labelling.aspect_category_rows(_t(spark, root, "products"), _t(spark, root, "reviews"),
                                          _t(spark, root, "category_rules"))
    return as_category(aggregates.group_counts(rows, ["new_main_category", "tag"]))


def group_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per category, aspect and sentiment group."""
    return reports.group_counts(_analysis(spark, root))


def distinct_review_groups(spark: SparkSession, root: str) -> DataFrame:
    """The category, aspect and sentiment combinations that occur."""
    return aggregates.distinct_groups(_analysis(spark, root), GROUP_KEYS)


def search_review_text(spark: SparkSession, root: str, tag: str = "Packing",
                       pattern: str = "quickly") -> DataFrame:
    """Analysis rows with the given tag whose text matches the pattern, ignoring case."""
    found = prepare.search_reviews(_analysis(spark, root), pattern, tag=tag)
    return found.select("parent_asin", "new_main_category", "tag", "sentiment", "rating", "title", "text")


def sentiment_share_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Positive, neutral and negative counts and the positive share per category and aspect."""
    a = _analysis(spark, root)
    counted = a.groupBy(F.col("new_main_category").alias("category"), "tag").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"))
    return counted.withColumn("positive_share", F.col("positive") / F.col("review_count"))


def rating_sentiment_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Star rating (truncated) against text sentiment per category."""
    a = _analysis(spark, root).filter(F.col("rating").isNotNull())
    return a.groupBy(F.col("new_main_category").alias("category"),
                     F.col("rating").cast("int").alias("rating"), "sentiment") \
        .agg(F.count(F.lit(1)).alias("review_count"))


def product_aspect_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Each product's analysis reviews by aspect and sentiment."""
    return aggregates.group_counts(_analysis(spark, root),
                                   ["parent_asin", "new_main_category", "tag", "sentiment"])


def verified_sentiment_split(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of verified and unverified purchases per category (null is its own value)."""
    a = _analysis(spark, root)
    return a.groupBy(F.col("new_main_category").alias("category"), "verified_purchase", "sentiment") \
        .agg(F.count(F.lit(1)).alias("review_count"))


def _utc_date(ts: str) -> F.Column:
    # Calendar date in UTC whatever the session time zone.
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def monthly_review_trend(spark: SparkSession, root: str) -> DataFrame:
    """Analysis reviews per UTC calendar month, category and sentiment."""
    a = _analysis(spark, root, extra=("timestamp",))
    return a.groupBy(F.trunc(_utc_date("timestamp"), "month").alias("month"),
                     F.col("new_main_category").alias("category"), "sentiment") \
        .agg(F.count(F.lit(1)).alias("review_count"))


def top_negative_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per category and aspect, the k products with the most negative reviews."""
    neg = _analysis(spark, root).filter(F.col("sentiment") == "negative")
    counts = neg.groupBy("new_main_category", "tag", "parent_asin").agg(
        F.count(F.lit(1)).alias("negative_count"))
    ranked = aggregates.top_k_per_group(counts, ["new_main_category", "tag"],
                                        [F.desc("negative_count"), F.asc("parent_asin")], k)
    return ranked.select(F.col("new_main_category").alias("category"), "tag",
                         F.col("rank").cast("int"), "parent_asin", "negative_count")


def top_helpful_reviews_per_group(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most helpful reviews of every category, aspect and sentiment group."""
    order = [F.desc("helpful_vote")] + [F.asc_nulls_last(c) for c in
                                        ("user_id", "parent_asin", "text", "title")]
    ranked = aggregates.top_k_per_group(_analysis(spark, root), GROUP_KEYS, order, k)
    return ranked.select(F.col("new_main_category").alias("category"), "tag", "sentiment",
                         F.col("rank").cast("int"), "parent_asin", "user_id", "helpful_vote",
                         "title", "text")


def approx_distinct_reviewers_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reviewers per group (HyperLogLog++, 1% relative standard error)."""
    a = _analysis(spark, root)
    return as_category(a.groupBy(*GROUP_KEYS).agg(
        F.approx_count_distinct("user_id", rsd=0.01).alias("distinct_reviewers")))


def approx_polarity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated polarity quartiles per group."""
    a = _analysis(spark, root)
    q = F.percentile_approx("polarity", [0.25, 0.5, 0.75], 10_000)
    return as_category(a.groupBy(*GROUP_KEYS).agg(q.alias("_q"))).select(
        *reports.REPORT_KEYS, F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"))


def approx_review_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th-percentile text length per category and aspect."""
    a = _analysis(spark, root).withColumn("_len", F.length(F.coalesce("text", F.lit(""))))
    q = F.percentile_approx("_len", [0.5, 0.9], 10_000)
    return (a.groupBy(F.col("new_main_category").alias("category"), "tag").agg(q.alias("_q"))
            .select("category", "tag", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


# ------------------------------------------------------------------ text and terms

def _topic_tokens(df: DataFrame) -> F.Column:
    return word_lists.topic_tokens("text", defaults.ENGLISH_STOP_WORDS)


def clean_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Each analysis review's text cleaned for term reports (long stop list)."""
    a = _analysis(spark, root)
    return a.select("parent_asin", "user_id", "text",
                    text.clean_text("text", defaults.LONG_STOP_WORDS).alias("clean_text"))


def tokenize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Each analysis review's topic-model tokens (Spark's English stop list removed)."""
    a = _analysis(spark, root)
    return a.select("parent_asin", "new_main_category", "tag", "sentiment",
                    _topic_tokens(a).alias("tokens"))


def group_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Loose and strict file-name slugs of every analysis group."""
    groups = aggregates.distinct_groups(_analysis(spark, root), GROUP_KEYS)
    return groups.select(F.col("new_main_category").alias("category"), "tag", "sentiment",
                         text.group_slug(*GROUP_KEYS).alias("slug_loose"),
                         text.group_slug(*GROUP_KEYS, strict=True).alias("slug_strict"))


def tfidf_terms_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Top-20 TF-IDF terms of every group; one term,score CSV per group, best first."""
    docs = settings.materialize(reports.term_docs(_analysis(spark, root), GROUP_KEYS))
    scores = settings.materialize(reports.group_terms(docs))
    out = settings.job_dir(spark, "tfidf_terms_by_group", root)
    files.write_csv_by_group(scores, out, GROUP_KEYS, ["rank"], ["term", "score"])
    slugs = [r.group for r in scores.select(text.group_slug(*GROUP_KEYS).alias("group")).distinct().collect()]
    files.name_partition_files(spark, out, "group", slugs, "{}_tfidf.csv")
    return as_category(scores)


def tfidf_group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Review count and five best TF-IDF terms per group; written as one CSV."""
    docs = settings.materialize(reports.term_docs(_analysis(spark, root), GROUP_KEYS))
    return _written_csv(as_category(reports.term_summary(docs, GROUP_KEYS)), settings.job_dir(spark, "tfidf_group_summary", root))


def tfidf_summary_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """tfidf_group_summary with the integer star rating as a fourth key; written as one CSV."""
    rated = reports.with_star_rating(_analysis(spark, root))
    docs = settings.materialize(reports.term_docs(rated, reports.RATING_KEYS))
    return _written_csv(reports.term_summary(docs, reports.RATING_KEYS), settings.job_dir(spark, "tfidf_summary_by_rating", root))


def tfidf_cloud_weights(spark: SparkSession, root: str) -> DataFrame:
    """Top-100 TF-IDF terms per group (short stop list) with weights relative to the best term."""
    docs = reports.term_docs(_analysis(spark, root), GROUP_KEYS, defaults.SHORT_STOP_WORDS)
    scores = terms.tfidf_scores(docs, list(GROUP_KEYS), defaults.TFIDF_CLOUD_TERMS)
    weighted = terms.relative_weights(scores, GROUP_KEYS, "score")
    return as_category(weighted.select(*GROUP_KEYS, "term", "score", "weight"))


def tfidf_terms_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Top-20 TF-IDF terms of every product's analysis reviews."""
    docs = reports.term_docs(_analysis(spark, root), ["parent_asin"])
    scores = terms.tfidf_scores(docs, ["parent_asin"], defaults.TFIDF_TERMS)
    return scores.select("parent_asin", "term", "score", F.col("rank").cast("int"))


def word_cloud_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The 200 most frequent words of each group with plural folding and relative weights."""
    return reports.cloud_frequencies(_analysis(spark, root))


def word_cloud_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Word-cloud counts per group with two-word phrases (collocations) formed within reviews."""
    a = _analysis(spark, root)
    docs = a.select(*GROUP_KEYS, word_lists.cloud_words("text", ()).alias("words"))
    cloud = terms.word_cloud_phrases(docs, list(GROUP_KEYS), defaults.ENGLISH_STOP_WORDS)
    return as_category(cloud.select(*GROUP_KEYS, "term", "count", "weight", "is_phrase"))


def word_cloud_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every group with its review count and word-cloud file name; written as CSV."""
    return _written_csv(reports.cloud_manifest(_analysis(spark, root)), settings.job_dir(spark, "word_cloud_manifest", root))


def contrast_terms_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The words that set negative reviews apart from positive ones, per category and aspect."""
    told = _analysis(spark, root).filter(F.col("sentiment") != "neutral")
    docs = reports.term_docs(told, ["new_main_category", "tag", "sentiment"])
    scores = terms.contrast_terms(docs.withColumn("marked", F.col("sentiment") == "negative"), ["new_main_category", "tag"])
    return as_category(scores).select("category", "tag", "term", F.col("marked_docs").alias("negative_reviews"),
                                      F.col("other_docs").alias("positive_reviews"), "score")


def approx_top_words_by_category(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most frequent topic-model tokens of each category.

    Counts are exact: map-side partial aggregation makes an exact count as
    cheap as a sketch here, and zero error is within any error bound.
    """
    a = _analysis(spark, root)
    tokens = a.select(F.col("new_main_category").alias("category"), _topic_tokens(a).alias("tokens"))
    counts = (tokens.select("category", F.explode("tokens").alias("term"))
              .groupBy("category", "term").agg(F.count(F.lit(1)).alias("estimated_count")))
    top = aggregates.top_k_per_group(counts, ["category"], [F.desc("estimated_count"), F.asc("term")], k)
    return top.select("category", "term", "estimated_count")


# ------------------------------------------------------------------ releases

def publish_review_reports(spark: SparkSession, root: str) -> DataFrame:
    """Label all reviews and publish the analysis table and every standard report as one release; rows of each."""
    base = settings.job_dir(spark, "publish_review_reports", root)
    analysis = labelling.analysis_table(*read_tables(spark, root, "products", "reviews", "lexicon", "category_rules"))
    reports.publish(spark, base, analysis)
    counts = [df.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")) for name, df in reports.read_release(spark, base).items()]
    return settings.materialize(aggregates.merge_datasets(*counts))
