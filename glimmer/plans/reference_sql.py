"""Reference SQL (DuckDB) stating what the jobs compute, for tests.

Each ``*_SQL`` constant is one DuckDB query over the input tables registered
as views by name.  The constants are assembled from shared fragments
(product cleaning, category rules, aspect tag, lexicon polarity, text
cleaning) built from the same word lists the library uses, so a list is
stated once.  Tests run a job and its SQL over the same tables and compare.
"""

from __future__ import annotations

from glimmer.defaults import (ALLOWED_MAIN_CATEGORIES, ASPECT_KEYWORDS, ENGLISH_STOP_WORDS,
                              LONG_STOP_WORDS, SHORT_STOP_WORDS, TAG_GROUP_RULES)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list(words) -> str:
    return "[" + ", ".join(_q(w) for w in words) + "]"


_ALLOWED = "(" + ", ".join(_q(c) for c in ALLOWED_MAIN_CATEGORIES) + ")"

# Unicode white space (as Python's str.isspace) for RE2.
_WS = (r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")


def _hits(text: str, kws) -> str:
    return "(" + " + ".join(f"CAST(contains(lower({text}), {_q(k)}) AS INTEGER)" for k in kws) + ")"


def _aspect(text: str) -> str:
    q, pk, pc = (_hits(text, kws) for _, kws in ASPECT_KEYWORDS)
    return (f"(CASE WHEN {text} IS NULL THEN 'other' "
            f"WHEN {q} > 0 AND {q} >= {pk} AND {q} >= {pc} THEN 'Quality' "
            f"WHEN {pk} > 0 AND {pk} >= {pc} THEN 'Packaging' "
            f"WHEN {pc} > 0 THEN 'Packing' ELSE 'other' END)")


def _tag_group(tag: str) -> str:
    parts = []
    for name, words in TAG_GROUP_RULES:
        cond = " OR ".join(f"contains(lower({tag}), {_q(w)})" for w in words)
        parts.append(f"WHEN {cond} THEN {_q(name)}")
    return f"(CASE WHEN {tag} IS NULL THEN 'Other' " + " ".join(parts) + " ELSE 'Other' END)"


def _strip_html(text: str) -> str:
    markup = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[a-z/!?][^>]*>"
    out = f"regexp_replace(coalesce({text}, ''), {_q(markup)}, '', 'g')"
    for ent, ch in (("&quot;", '"'), ("&copy;", "©"), ("&middot;", "·"), ("&lt;", "<"), ("&gt;", ">")):
        out = f"replace({out}, {_q(ent)}, {_q(ch)})"
    return f"replace({out}, '&amp;', '&')"


def _clean_text(text: str, stop_words) -> str:
    norm = f"regexp_replace(lower({_strip_html(text)}), {_q('[^a-z' + _WS[1:-1] + ']')}, '', 'g')"
    words = f"list_filter(string_split_regex({norm}, {_q(_WS + '+')}), lambda x: x <> '')"
    return f"array_to_string(list_filter({words}, lambda x: NOT list_contains({_list(sorted(set(stop_words)))}, x)), ' ')"


_CLEAN_PRODUCTS = f"""
clean_products AS (
  SELECT coalesce(parent_asin, parent_asin_alt) AS parent_asin, title AS product_name, main_category,
         categories,
         CASE WHEN regexp_full_match(regexp_replace(price, '^{_WS}+|{_WS}+$', '', 'g'), '[0-9]+(\\.[0-9]+)?')
              THEN CAST(regexp_replace(price, '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE) END AS price
  FROM products WHERE main_category IN {_ALLOWED})"""

_CATEGORIZED = """
categorized AS (
  SELECT p.*, (SELECT r.category FROM category_rules r
               WHERE coalesce(list_bool_or(list_transform(p.categories, lambda e: contains(lower(e), r.pattern))), false)
               ORDER BY r.rule_no LIMIT 1) AS new_main_category
  FROM clean_products p)"""

_RULE_NO = """
ruled AS (
  SELECT p.*, (SELECT r.rule_no FROM category_rules r
               WHERE coalesce(list_bool_or(list_transform(p.categories, lambda e: contains(lower(e), r.pattern))), false)
               ORDER BY r.rule_no LIMIT 1) AS rule_no
  FROM clean_products p)"""

_JOINED = """
joined AS (
  SELECT p.parent_asin, p.product_name, p.main_category, p.categories, p.price,
         r.title, r.text, r.rating, r.user_id, r.helpful_vote, r.verified_purchase, r."timestamp"
  FROM clean_products p JOIN reviews r ON p.parent_asin = r.parent_asin)"""

_TAGGED = f"""
tagged AS (SELECT *, {_aspect('text')} AS tag FROM joined)"""

# Lexicon polarity: words with positions, window look-around, mean score per review.
_POLARITY = r"""
lex AS (
  SELECT word, avg(polarity) AS p,
         avg(CASE WHEN pos = 'RB' AND intensity <> 1 THEN intensity END) AS f
  FROM lexicon GROUP BY word),
scored_src AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM tagged WHERE tag <> 'other'),
runs AS (
  SELECT rid, unnest(rx) AS run, generate_subscripts(rx, 1) AS pos
  FROM (SELECT rid, regexp_extract_all(replace(lower(coalesce(text, '')), '’', ''''),
                                       '[\p{L}\p{Nd}'']+!?') AS rx FROM scored_src)),
words AS (
  SELECT rid, pos, ends_with(run, '!') AS b,
         CASE WHEN ends_with(run, '!') THEN left(run, length(run) - 1) ELSE run END AS w
  FROM runs),
ctx AS (
  SELECT words.rid, words.pos, words.w, words.b, lex.p, lex.f,
         lead(lex.p) OVER wi AS next_p, lag(lex.f) OVER wi AS prev_f,
         lag(words.w) OVER wi AS prev_w, lag(words.w, 2) OVER wi AS prev2_w
  FROM words LEFT JOIN lex ON words.w = lex.word
  WINDOW wi AS (PARTITION BY words.rid ORDER BY words.pos)),
word_scores AS (
  SELECT rid,
    CASE WHEN p IS NULL THEN NULL
         WHEN f IS NOT NULL AND next_p IS NOT NULL THEN NULL
         ELSE greatest(-1.0, least(1.0,
              p * coalesce(prev_f, 1.0)
                * CASE WHEN coalesce(prev_w IN ('no', 'not', 'never') OR ends_with(prev_w, 'n''t'), false)
                         OR prev_f IS NOT NULL AND coalesce(prev2_w IN ('no', 'not', 'never') OR ends_with(prev2_w, 'n''t'), false)
                       THEN -0.5 ELSE 1.0 END
                * CASE WHEN b THEN 1.25 ELSE 1.0 END)) END AS s
  FROM ctx),
polarities AS (SELECT rid, round(avg(s), 6) AS polarity FROM word_scores GROUP BY rid),
scored AS (
  SELECT t.* EXCLUDE (rid), coalesce(pp.polarity, 0.0) AS polarity,
         CASE WHEN coalesce(pp.polarity, 0.0) > 0.1 THEN 'positive'
              WHEN coalesce(pp.polarity, 0.0) < -0.1 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM scored_src t LEFT JOIN polarities pp ON t.rid = pp.rid)"""

# Category per joined row comes from the joined product row itself.
_JOINED_CAT = """
joined AS (
  SELECT p.parent_asin, p.product_name, p.main_category, p.categories, p.price, p.new_main_category,
         r.title, r.text, r.rating, r.user_id, r.helpful_vote, r.verified_purchase, r."timestamp"
  FROM categorized p JOIN reviews r ON p.parent_asin = r.parent_asin)"""

_ANALYSIS_FROM_SCORED = """
analysis AS (
  SELECT helpful_vote, main_category, parent_asin, price, product_name, rating, sentiment, tag, text,
         title, user_id, verified_purchase, new_main_category, polarity, "timestamp"
  FROM scored WHERE new_main_category IS NOT NULL)"""

_ANALYSIS_WITH = ("WITH " + ",".join([_CLEAN_PRODUCTS, _CATEGORIZED, _JOINED_CAT, _TAGGED, _POLARITY,
                                      _ANALYSIS_FROM_SCORED]))

_ANALYSIS_COLS = ("helpful_vote, main_category, parent_asin, price, product_name, rating, sentiment, tag, "
                  "text, title, user_id, verified_purchase, new_main_category, polarity")

CLEAN_PRODUCT_METADATA_SQL = f"WITH {_CLEAN_PRODUCTS} SELECT * FROM clean_products"

PRODUCT_PRICE_REJECTS_SQL = f"""
SELECT coalesce(parent_asin, parent_asin_alt) AS parent_asin, price AS price_text FROM products
WHERE main_category IN {_ALLOWED} AND price IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(price, '^{_WS}+|{_WS}+$', '', 'g'), '[0-9]+(\\.[0-9]+)?')"""

JOIN_REVIEWS_TO_PRODUCTS_SQL = f"""
WITH {_CLEAN_PRODUCTS}, {_JOINED}
SELECT parent_asin, product_name, main_category, categories, price, title, text, rating, user_id,
       helpful_vote, verified_purchase FROM joined"""

TOP_CATEGORY_PATHS_SQL = f"""
WITH {_CLEAN_PRODUCTS}
SELECT category, count(*) AS count FROM (SELECT unnest(categories) AS category FROM clean_products)
GROUP BY category ORDER BY count DESC, category ASC LIMIT 1000"""

TAG_REVIEW_ASPECTS_SQL = f"""
WITH {_CLEAN_PRODUCTS}, {_JOINED}, {_TAGGED}
SELECT parent_asin, product_name, main_category, categories, price, title, text, rating, user_id,
       helpful_vote, verified_purchase, tag FROM tagged"""

_REGROUPED = f"""
regrouped AS (
  SELECT parent_asin, user_id, "timestamp", rating, title, text, {_tag_group('t')} AS tag
  FROM (SELECT parent_asin, user_id, "timestamp", rating, title, text, unnest(tag) AS t FROM tagged_reviews)
  WHERE {_tag_group('t')} <> 'Other')"""

REGROUP_FREE_TAGS_SQL = f"WITH {_REGROUPED} SELECT * FROM regrouped"

DERIVE_PRODUCT_CATEGORY_SQL = f"""
WITH {_CLEAN_PRODUCTS}, {_CATEGORIZED} SELECT parent_asin, new_main_category FROM categorized"""

ASPECT_COUNTS_BY_CATEGORY_SQL = f"""
WITH {_CLEAN_PRODUCTS}, {_CATEGORIZED}, {_JOINED_CAT}, {_TAGGED}
SELECT new_main_category AS category, tag, count(*) AS review_count FROM tagged
WHERE tag <> 'other' AND new_main_category IS NOT NULL GROUP BY 1, 2"""

UNMATCHED_REVIEW_PRODUCTS_SQL = """
SELECT parent_asin, count(*) AS review_count FROM reviews r
WHERE parent_asin IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM products p WHERE coalesce(p.parent_asin, p.parent_asin_alt) = r.parent_asin)
GROUP BY parent_asin"""

DUPLICATE_PRODUCT_LISTINGS_SQL = f"""
SELECT coalesce(parent_asin, parent_asin_alt) AS parent_asin, count(*) AS listing_count,
       count(*) FILTER (WHERE main_category IN {_ALLOWED}) AS allowed_count
FROM products WHERE coalesce(parent_asin, parent_asin_alt) IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""

DUPLICATE_REVIEW_ROWS_SQL = """
SELECT parent_asin, user_id, "timestamp", rating, title, text, count(*) AS copies FROM reviews
GROUP BY rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote, verified_purchase
HAVING count(*) >= 2"""

MAIN_CATEGORY_PROFILE_SQL = f"""
SELECT main_category, count(*) AS product_rows, coalesce(main_category IN {_ALLOWED}, false) AS allowed
FROM products GROUP BY main_category"""

PRODUCT_DETAIL_KEYS_SQL = """
SELECT detail_key, count(*) AS product_rows
FROM (SELECT unnest(map_keys(details)) AS detail_key FROM products) GROUP BY detail_key"""

ASPECT_KEYWORD_HITS_SQL = f"""
WITH {_CLEAN_PRODUCTS}, {_JOINED},
kw(aspect, keyword) AS (VALUES {", ".join(f"({_q(a)}, {_q(k)})" for a, ks in ASPECT_KEYWORDS for k in ks)})
SELECT kw.aspect, kw.keyword,
       (SELECT count(*) FROM joined WHERE contains(lower(joined.text), kw.keyword)) AS review_count
FROM kw"""

FREE_TAG_MAPPING_SQL = f"""
SELECT t AS tag, {_tag_group('t')} AS tag_group, count(*) AS tag_count
FROM (SELECT unnest(tag) AS t FROM tagged_reviews) GROUP BY t"""

CATEGORY_RULE_COVERAGE_SQL = f"""
WITH {_CLEAN_PRODUCTS}, {_RULE_NO},
per_key AS (SELECT parent_asin, count(*) AS n FROM reviews WHERE parent_asin IS NOT NULL GROUP BY 1),
claims AS (SELECT rule_no, count(*) AS product_rows, coalesce(sum(n), 0) AS review_rows
           FROM ruled LEFT JOIN per_key USING (parent_asin) GROUP BY rule_no),
all_rules AS (SELECT rule_no, category FROM category_rules UNION ALL SELECT NULL, NULL)
SELECT a.rule_no, a.category, coalesce(c.product_rows, 0) AS product_rows,
       CAST(coalesce(c.review_rows, 0) AS BIGINT) AS review_rows
FROM all_rules a LEFT JOIN claims c ON a.rule_no IS NOT DISTINCT FROM c.rule_no"""

PRICE_BY_CATEGORY_SQL = f"""
WITH {_CLEAN_PRODUCTS}, {_CATEGORIZED}
SELECT new_main_category, count(*) AS product_rows, count(price) AS priced_rows,
       min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
FROM categorized GROUP BY new_main_category"""

SCORE_REVIEW_SENTIMENT_SQL = ("WITH " + ",".join([_CLEAN_PRODUCTS, _JOINED, _TAGGED, _POLARITY]) + """
SELECT parent_asin, product_name, main_category, categories, price, title, text, rating, user_id,
       helpful_vote, verified_purchase, tag, polarity, sentiment FROM scored""")

BUILD_ANALYSIS_TABLE_SQL = f"{_ANALYSIS_WITH} SELECT {_ANALYSIS_COLS} FROM analysis"

STREAM_LABEL_REVIEWS_SQL = BUILD_ANALYSIS_TABLE_SQL

GROUP_REVIEW_COUNTS_SQL = f"""{_ANALYSIS_WITH}
SELECT new_main_category AS category, tag, sentiment, count(*) AS review_count FROM analysis GROUP BY 1, 2, 3"""

STREAM_GROUP_COUNTS_SQL = GROUP_REVIEW_COUNTS_SQL

DISTINCT_REVIEW_GROUPS_SQL = f"""{_ANALYSIS_WITH}
SELECT DISTINCT new_main_category, tag, sentiment FROM analysis"""

SEARCH_REVIEW_TEXT_SQL = f"""{_ANALYSIS_WITH}
SELECT parent_asin, new_main_category, tag, sentiment, rating, title, text FROM analysis
WHERE tag = 'Packing' AND regexp_matches(text, 'quickly', 'i')"""

SENTIMENT_SHARE_BY_GROUP_SQL = f"""{_ANALYSIS_WITH}
SELECT new_main_category AS category, tag, count(*) AS review_count,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share
FROM analysis GROUP BY 1, 2"""

RATING_SENTIMENT_CROSSTAB_SQL = f"""{_ANALYSIS_WITH}
SELECT new_main_category AS category, CAST(trunc(rating) AS INTEGER) AS rating, sentiment,
       count(*) AS review_count
FROM analysis WHERE rating IS NOT NULL GROUP BY 1, 2, 3"""

PRODUCT_ASPECT_SENTIMENT_SQL = f"""{_ANALYSIS_WITH}
SELECT parent_asin, new_main_category, tag, sentiment, count(*) AS review_count FROM analysis
GROUP BY 1, 2, 3, 4"""

VERIFIED_SENTIMENT_SPLIT_SQL = f"""{_ANALYSIS_WITH}
SELECT new_main_category AS category, verified_purchase, sentiment, count(*) AS review_count
FROM analysis GROUP BY 1, 2, 3"""

MONTHLY_REVIEW_TREND_SQL = f"""{_ANALYSIS_WITH}
SELECT CAST(date_trunc('month', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS month,
       new_main_category AS category, sentiment, count(*) AS review_count
FROM analysis GROUP BY 1, 2, 3"""

STREAM_DAILY_REVIEW_COUNTS_SQL = f"""{_ANALYSIS_WITH}
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, new_main_category AS category,
       count(*) AS review_count
FROM analysis GROUP BY 1, 2"""

TOP_NEGATIVE_PRODUCTS_SQL = f"""{_ANALYSIS_WITH},
neg AS (SELECT new_main_category, tag, parent_asin, count(*) AS negative_count FROM analysis
        WHERE sentiment = 'negative' GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY new_main_category, tag
                                        ORDER BY negative_count DESC, parent_asin ASC) AS rank FROM neg)
SELECT new_main_category AS category, tag, CAST(rank AS INTEGER) AS rank, parent_asin, negative_count
FROM ranked WHERE rank <= 10"""

TOP_HELPFUL_REVIEWS_PER_GROUP_SQL = f"""{_ANALYSIS_WITH},
ranked AS (SELECT *, row_number() OVER (
             PARTITION BY new_main_category, tag, sentiment
             ORDER BY helpful_vote DESC, user_id ASC NULLS LAST, parent_asin ASC NULLS LAST,
                      text ASC NULLS LAST, title ASC NULLS LAST) AS rank FROM analysis)
SELECT new_main_category AS category, tag, sentiment, CAST(rank AS INTEGER) AS rank, parent_asin, user_id,
       helpful_vote, title, text
FROM ranked WHERE rank <= 3"""

ASPECT_TAG_AGREEMENT_SQL = f"""
WITH {_REGROUPED}
SELECT {_aspect('text')} AS keyword_tag, tag AS tag_group, count(*) AS pair_count FROM regrouped
GROUP BY 1, 2"""

LABELLING_FUNNEL_SQL = f"""{_ANALYSIS_WITH}
SELECT * FROM (
  SELECT 1 AS stage_no, 'products' AS stage, (SELECT count(*) FROM products) AS row_count
  UNION ALL SELECT 2, 'products_allowed', (SELECT count(*) FROM clean_products)
  UNION ALL SELECT 3, 'reviews', (SELECT count(*) FROM reviews)
  UNION ALL SELECT 4, 'joined', (SELECT count(*) FROM joined)
  UNION ALL SELECT 5, 'tagged', (SELECT count(*) FROM tagged WHERE tag <> 'other')
  UNION ALL SELECT 6, 'analysed', (SELECT count(*) FROM analysis))"""

GROUP_SLUGS_SQL = f"""{_ANALYSIS_WITH},
g AS (SELECT DISTINCT new_main_category, tag, sentiment FROM analysis)
SELECT new_main_category AS category, tag, sentiment,
       replace(concat_ws('_', new_main_category, tag, sentiment), ' ', '_') AS slug_loose,
       regexp_replace(concat_ws('_', new_main_category, tag, sentiment), '[^\\p{{L}}\\p{{Nd}}_]', '_', 'g')
         AS slug_strict
FROM g"""

WORD_CLOUD_MANIFEST_SQL = f"""{_ANALYSIS_WITH}
SELECT new_main_category AS category, tag, sentiment, count(*) AS review_count,
       replace(concat_ws('_', new_main_category, tag, sentiment), ' ', '_') || '.png' AS wordcloud_file
FROM analysis GROUP BY 1, 2, 3"""

CLEAN_REVIEW_TEXT_SQL = f"""{_ANALYSIS_WITH}
SELECT parent_asin, user_id, text, {_clean_text('text', LONG_STOP_WORDS)} AS clean_text FROM analysis"""


CONTRAST_TERMS_BY_SENTIMENT_SQL = f"""{_ANALYSIS_WITH},
docs AS MATERIALIZED (
  SELECT new_main_category AS category, tag, sentiment = 'negative' AS bad,
         list_distinct(regexp_extract_all({_clean_text('text', LONG_STOP_WORDS)}, '[a-z]{{2,}}')) AS terms
  FROM analysis WHERE sentiment <> 'neutral'),
sizes AS (SELECT category, tag, count(*) FILTER (bad) AS n, count(*) FILTER (NOT bad) AS p FROM docs GROUP BY ALL),
held AS (
  SELECT category, tag, term, count(*) FILTER (bad) AS a, count(*) FILTER (NOT bad) AS b
  FROM (SELECT category, tag, bad, unnest(terms) AS term FROM docs) GROUP BY ALL),
cells AS (
  SELECT *, unnest([[a, a + b, n], [b, a + b, p], [n - a, n + p - a - b, n], [p - b, n + p - a - b, p]]) AS c
  FROM held JOIN sizes USING (category, tag) WHERE n > 0 AND p > 0)
SELECT category, tag, term, a AS negative_reviews, b AS positive_reviews,
       round(2 * sum(CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * (n + p) / (c[2] * c[3])) ELSE 0 END)
             * (CASE WHEN a / n < b / p THEN -1 ELSE 1 END), 6) AS score
FROM cells GROUP BY category, tag, term, a, b, n, p"""


def _tfidf(keys: str, max_terms: int, stop_words, source: str = "analysis", where: str = "true") -> str:
    """Per-group TF-IDF over clean text: (keys..., term, score, rank)."""
    return f"""
docs AS MATERIALIZED (
  SELECT row_number() OVER () AS did, {keys},
         regexp_extract_all({_clean_text('text', stop_words)}, '[a-z]{{2,}}') AS toks
  FROM {source} WHERE {where}),
sizes AS (SELECT {keys}, count(*) AS n FROM docs GROUP BY ALL),
occ AS (SELECT did, {keys}, unnest(toks) AS term FROM docs),
per_doc AS (SELECT did, {keys}, term, count(*) AS c FROM occ GROUP BY ALL),
stats AS (SELECT {keys}, term, sum(c) AS tc, count(*) AS df FROM per_doc GROUP BY ALL),
vocab AS (
  SELECT s.*, ln((1 + z.n) / (1 + s.df)) + 1 AS idf, z.n
  FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY tc DESC, term ASC) AS r FROM stats) s
  JOIN sizes z USING ({keys}) WHERE r <= {max_terms}),
w AS (SELECT d.did, {", ".join("d." + k.strip() for k in keys.split(","))}, v.term, d.c * v.idf AS w, v.n
      FROM per_doc d JOIN vocab v USING ({keys}, term)),
normed AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY did)) AS nw FROM w),
scores AS (SELECT {keys}, term, sum(nw) / any_value(n) AS score FROM normed GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY round(score, 6) DESC, term ASC) AS rank
           FROM scores)"""


_GK = "new_main_category, tag, sentiment"

TFIDF_TERMS_BY_GROUP_SQL = (f"{_ANALYSIS_WITH}, " + _tfidf(_GK, 20, LONG_STOP_WORDS).lstrip() + """
SELECT new_main_category AS category, tag, sentiment, term, score, CAST(rank AS INTEGER) AS rank
FROM ranked""")

TFIDF_TERMS_BY_PRODUCT_SQL = (f"{_ANALYSIS_WITH}, " + _tfidf("parent_asin", 20, LONG_STOP_WORDS).lstrip() + """
SELECT parent_asin, term, score, CAST(rank AS INTEGER) AS rank FROM ranked""")

TFIDF_CLOUD_WEIGHTS_SQL = (f"{_ANALYSIS_WITH}, " + _tfidf(_GK, 100, SHORT_STOP_WORDS).lstrip() + f"""
SELECT new_main_category AS category, tag, sentiment, term, score,
       score / max(score) OVER (PARTITION BY {_GK}) AS weight FROM ranked""")

TFIDF_GROUP_SUMMARY_SQL = (f"{_ANALYSIS_WITH}, " + _tfidf(_GK, 20, LONG_STOP_WORDS).lstrip() + f""",
best AS (SELECT {_GK}, string_agg(term, ', ' ORDER BY rank) AS top_terms FROM ranked WHERE rank <= 5
         GROUP BY ALL)
SELECT z.new_main_category AS category, z.tag, z.sentiment, z.n AS review_count,
       coalesce(b.top_terms, '') AS top_terms
FROM sizes z LEFT JOIN best b USING ({_GK})""")

_RK = "new_main_category, rating, tag, sentiment"

TFIDF_SUMMARY_BY_RATING_SQL = (
    f"{_ANALYSIS_WITH}, rated AS (SELECT * EXCLUDE (rating), CAST(trunc(rating) AS INTEGER) AS rating "
    f"FROM analysis WHERE rating IS NOT NULL), "
    + _tfidf(_RK, 20, LONG_STOP_WORDS, source="rated").lstrip() + f""",
best AS (SELECT {_RK}, string_agg(term, ', ' ORDER BY rank) AS top_terms FROM ranked WHERE rank <= 5
         GROUP BY ALL)
SELECT z.new_main_category, z.rating, z.tag, z.sentiment, z.n AS review_count,
       coalesce(b.top_terms, '') AS top_terms
FROM sizes z LEFT JOIN best b USING ({_RK})""")

_STOP_ENGLISH = _list(sorted(set(ENGLISH_STOP_WORDS)))

_TOKENS = ("list_filter(list_filter(string_split_regex(lower(regexp_replace(" + _strip_html("text")
           + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')), '" + _WS + "'), lambda x: x <> ''), "
           "lambda x: NOT list_contains(" + _STOP_ENGLISH + ", x))")

TOKENIZE_REVIEWS_SQL = f"""{_ANALYSIS_WITH}
SELECT parent_asin, new_main_category, tag, sentiment, {_TOKENS} AS tokens FROM analysis"""

CORPUS_VOCABULARY_SQL = f"""{_ANALYSIS_WITH},
docs AS MATERIALIZED (SELECT row_number() OVER () AS did, {_TOKENS} AS toks FROM analysis),
occ AS (SELECT did, unnest(toks) AS term FROM docs),
stats AS (SELECT term, count(*) AS term_count, count(DISTINCT did) AS doc_freq FROM occ GROUP BY term),
ranked AS (SELECT *, row_number() OVER (ORDER BY term_count DESC, term ASC) - 1 AS term_index FROM stats)
SELECT term, CAST(term_index AS INTEGER) AS term_index, term_count, doc_freq FROM ranked
WHERE term_index < 262144"""

APPROX_TOP_WORDS_BY_CATEGORY_SQL = f"""{_ANALYSIS_WITH},
toks AS (SELECT new_main_category AS category, unnest({_TOKENS}) AS term FROM analysis),
counts AS (SELECT category, term, count(*) AS estimated_count FROM toks GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY estimated_count DESC, term ASC) AS r
           FROM counts)
SELECT category, term, estimated_count FROM ranked WHERE r <= 20"""

_CLOUD_WORDS = ("list_filter(list_filter(list_transform(regexp_extract_all(lower(" + _strip_html("text")
                + r"), '[\p{L}\p{N}_][\p{L}\p{N}_'']*'), "
                + "lambda t: CASE WHEN ends_with(t, '''s') THEN left(t, length(t) - 2) ELSE t END), "
                + r"lambda t: NOT regexp_full_match(t, '\p{Nd}+')), "
                + "lambda t: NOT list_contains(" + _STOP_ENGLISH + ", t))")

WORD_CLOUD_FREQUENCIES_SQL = f"""{_ANALYSIS_WITH},
toks AS (SELECT {_GK}, unnest({_CLOUD_WORDS}) AS term FROM analysis),
counts AS (SELECT {_GK}, term, count(*) AS c FROM toks GROUP BY ALL),
folded AS (
  SELECT c1.new_main_category, c1.tag, c1.sentiment,
         CASE WHEN c2.term IS NOT NULL THEN c2.term ELSE c1.term END AS term, c1.c
  FROM counts c1 LEFT JOIN counts c2
    ON c1.new_main_category = c2.new_main_category AND c1.tag = c2.tag AND c1.sentiment = c2.sentiment
   AND c2.term = left(c1.term, length(c1.term) - 1)
   AND ends_with(c1.term, 's') AND NOT ends_with(c1.term, 'ss') AND length(c1.term) > 1),
summed AS (SELECT {_GK}, term, sum(c) AS count FROM folded GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {_GK} ORDER BY count DESC, term ASC) AS r FROM summed)
SELECT new_main_category AS category, tag, sentiment, term, CAST(count AS BIGINT) AS count,
       count / max(count) OVER (PARTITION BY {_GK}) AS weight
FROM ranked WHERE r <= 200"""

SHARD_REVIEW_LINES_SQL = """
WITH pos AS (SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS p FROM review_lines)
SELECT 'part_' || CAST(p // 200000 AS VARCHAR) || '.jsonl' AS shard_name, min(p) AS first_line,
       count(*) AS line_count
FROM pos GROUP BY p // 200000"""

_LINE = "trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_IS_OBJECT = f"(CASE WHEN coalesce(json_valid({_LINE}), false) THEN json_type({_LINE}) = 'OBJECT' ELSE false END)"


def _json_field(name: str, kind: str) -> str:
    t = f"json_type({_LINE}, '$.{name}')"
    v = f"json_extract({_LINE}, '$.{name}')"
    if kind == "double":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({v} AS DOUBLE) END AS {name}"
    if kind == "bigint":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST({v} AS BIGINT) END AS {name}"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({_LINE}, '$.{name}') END AS {name}"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST({v} AS BOOLEAN) END AS {name}"
    if kind == "timestamp":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST({v} AS BIGINT)) END AS \"{name}\""
    if kind == "strings":
        return (f"CASE WHEN {t} = 'ARRAY' THEN list_transform(CAST(json_extract({_LINE}, '$.{name}[*]') AS JSON[]), "
                f"lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END) END AS {name}")
    raise ValueError(kind)


_REVIEW_FIELDS = ", ".join(_json_field(n, k) for n, k in (
    ("rating", "double"), ("title", "string"), ("text", "string"), ("images", "strings"),
    ("asin", "string"), ("parent_asin", "string"), ("user_id", "string"), ("timestamp", "timestamp"),
    ("helpful_vote", "bigint"), ("verified_purchase", "boolean")))

INGEST_REVIEW_LINES_SQL = f"""
SELECT file_name, line_no, {_REVIEW_FIELDS} FROM review_lines WHERE {_IS_OBJECT}"""

STREAM_INGEST_REVIEW_LINES_SQL = INGEST_REVIEW_LINES_SQL

REVIEW_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, line FROM review_lines WHERE NOT {_IS_OBJECT}"""

_REVIEW_COLUMNS = ('rating, title, text, images, asin, parent_asin, user_id, "timestamp", helpful_vote, '
                   'verified_purchase')

UNION_REVIEW_SOURCES_SQL = f"""
SELECT 'reviews' AS source, {_REVIEW_COLUMNS} FROM reviews
UNION ALL
SELECT 'review_lines' AS source, {_REVIEW_FIELDS} FROM review_lines WHERE {_IS_OBJECT}"""

EXPORT_REVIEW_JSON_ARRAYS_SQL = f"""
SELECT count(*) FILTER (WHERE {_IS_OBJECT}) AS total_records,
       count(*) FILTER (WHERE NOT {_IS_OBJECT}) AS rejected_lines
FROM review_lines"""

RELOAD_JSON_ARRAY_EXPORT_SQL = f"""
SELECT {_REVIEW_FIELDS} FROM review_lines WHERE {_IS_OBJECT}"""

SPLIT_REVIEWS_BY_CATEGORY_SQL = f"""{_ANALYSIS_WITH}
SELECT new_main_category, replace(new_main_category, ' ', '_') AS folder, count(*) AS review_count
FROM analysis GROUP BY 1, 2"""

RESUME_CATEGORY_SPLIT_SQL = SPLIT_REVIEWS_BY_CATEGORY_SQL

# Line tags become line breaks, and so does the white space after a sentence's end.
_SENTENCE_LINES = f"""regexp_replace({_strip_html("regexp_replace(text, '(?i)</?(?:br|p)(?:[\\s/][^>]*)?>', chr(10), 'g')")},
         '([.!?]){_WS}', '\\1' || chr(10), 'g')"""

LABEL_REVIEW_SENTENCES_SQL = f"""
WITH {_CLEAN_PRODUCTS}, {_CATEGORIZED},
pieces AS (
  SELECT parent_asin, user_id,
         list_filter(list_transform(string_split_regex({_SENTENCE_LINES}, '[\\r\\n]'),
                                    lambda s: regexp_replace(s, '^{_WS}+|{_WS}+$', '', 'g')), lambda s: s <> '') AS found
  FROM reviews),
numbered AS (SELECT parent_asin, user_id, unnest(found) AS text, generate_subscripts(found, 1) AS sentence_no FROM pieces),
joined AS (
  SELECT p.parent_asin, p.new_main_category, n.user_id, n.text, n.sentence_no
  FROM categorized p JOIN numbered n ON p.parent_asin = n.parent_asin WHERE p.new_main_category IS NOT NULL),
{_TAGGED}, {_POLARITY}
SELECT parent_asin, user_id, new_main_category, sentence_no, text AS sentence, tag, polarity, sentiment FROM scored"""

STREAM_CURRENT_REVIEWS_SQL = """
SELECT user_id, asin, "timestamp", parent_asin, rating, title, text, helpful_vote, versions
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, asin, "timestamp") AS versions,
             row_number() OVER (PARTITION BY user_id, asin, "timestamp"
                                ORDER BY helpful_vote DESC NULLS LAST, text DESC NULLS LAST, title DESC NULLS LAST,
                                         rating DESC NULLS LAST, parent_asin DESC NULLS LAST) AS place
      FROM reviews)
WHERE place = 1"""


# The reference SQL of every job that has one, by job name.
ORACLE_SQL = {
    "clean_product_metadata": CLEAN_PRODUCT_METADATA_SQL,
    "product_price_rejects": PRODUCT_PRICE_REJECTS_SQL,
    "join_reviews_to_products": JOIN_REVIEWS_TO_PRODUCTS_SQL,
    "top_category_paths": TOP_CATEGORY_PATHS_SQL,
    "tag_review_aspects": TAG_REVIEW_ASPECTS_SQL,
    "regroup_free_tags": REGROUP_FREE_TAGS_SQL,
    "derive_product_category": DERIVE_PRODUCT_CATEGORY_SQL,
    "aspect_counts_by_category": ASPECT_COUNTS_BY_CATEGORY_SQL,
    "unmatched_review_products": UNMATCHED_REVIEW_PRODUCTS_SQL,
    "duplicate_product_listings": DUPLICATE_PRODUCT_LISTINGS_SQL,
    "duplicate_review_rows": DUPLICATE_REVIEW_ROWS_SQL,
    "main_category_profile": MAIN_CATEGORY_PROFILE_SQL,
    "product_detail_keys": PRODUCT_DETAIL_KEYS_SQL,
    "aspect_keyword_hits": ASPECT_KEYWORD_HITS_SQL,
    "free_tag_mapping": FREE_TAG_MAPPING_SQL,
    "category_rule_coverage": CATEGORY_RULE_COVERAGE_SQL,
    "price_by_category": PRICE_BY_CATEGORY_SQL,
    "score_review_sentiment": SCORE_REVIEW_SENTIMENT_SQL,
    "build_analysis_table": BUILD_ANALYSIS_TABLE_SQL,
    "stream_label_reviews": STREAM_LABEL_REVIEWS_SQL,
    "group_review_counts": GROUP_REVIEW_COUNTS_SQL,
    "stream_group_counts": STREAM_GROUP_COUNTS_SQL,
    "distinct_review_groups": DISTINCT_REVIEW_GROUPS_SQL,
    "search_review_text": SEARCH_REVIEW_TEXT_SQL,
    "sentiment_share_by_group": SENTIMENT_SHARE_BY_GROUP_SQL,
    "rating_sentiment_crosstab": RATING_SENTIMENT_CROSSTAB_SQL,
    "product_aspect_sentiment": PRODUCT_ASPECT_SENTIMENT_SQL,
    "verified_sentiment_split": VERIFIED_SENTIMENT_SPLIT_SQL,
    "monthly_review_trend": MONTHLY_REVIEW_TREND_SQL,
    "stream_daily_review_counts": STREAM_DAILY_REVIEW_COUNTS_SQL,
    "top_negative_products": TOP_NEGATIVE_PRODUCTS_SQL,
    "top_helpful_reviews_per_group": TOP_HELPFUL_REVIEWS_PER_GROUP_SQL,
    "aspect_tag_agreement": ASPECT_TAG_AGREEMENT_SQL,
    "labelling_funnel": LABELLING_FUNNEL_SQL,
    "group_slugs": GROUP_SLUGS_SQL,
    "word_cloud_manifest": WORD_CLOUD_MANIFEST_SQL,
    "clean_review_text": CLEAN_REVIEW_TEXT_SQL,
    "contrast_terms_by_sentiment": CONTRAST_TERMS_BY_SENTIMENT_SQL,
    "tfidf_terms_by_group": TFIDF_TERMS_BY_GROUP_SQL,
    "tfidf_terms_by_product": TFIDF_TERMS_BY_PRODUCT_SQL,
    "tfidf_cloud_weights": TFIDF_CLOUD_WEIGHTS_SQL,
    "tfidf_group_summary": TFIDF_GROUP_SUMMARY_SQL,
    "tfidf_summary_by_rating": TFIDF_SUMMARY_BY_RATING_SQL,
    "tokenize_reviews": TOKENIZE_REVIEWS_SQL,
    "approx_top_words_by_category": APPROX_TOP_WORDS_BY_CATEGORY_SQL,
    "word_cloud_frequencies": WORD_CLOUD_FREQUENCIES_SQL,
    "shard_review_lines": SHARD_REVIEW_LINES_SQL,
    "ingest_review_lines": INGEST_REVIEW_LINES_SQL,
    "stream_ingest_review_lines": STREAM_INGEST_REVIEW_LINES_SQL,
    "review_line_rejects": REVIEW_LINE_REJECTS_SQL,
    "union_review_sources": UNION_REVIEW_SOURCES_SQL,
    "export_review_json_arrays": EXPORT_REVIEW_JSON_ARRAYS_SQL,
    "reload_json_array_export": RELOAD_JSON_ARRAY_EXPORT_SQL,
    "split_reviews_by_category": SPLIT_REVIEWS_BY_CATEGORY_SQL,
    "resume_category_split": RESUME_CATEGORY_SPLIT_SQL,
    "label_review_sentences": LABEL_REVIEW_SENTENCES_SQL,
    "stream_current_reviews": STREAM_CURRENT_REVIEWS_SQL,
}
