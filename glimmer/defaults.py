"""Word lists and rules the labelling and report jobs use by default.

Every list here is a parameter default: each operator takes its own list,
so a team can swap in another vocabulary without touching code.
"""

from __future__ import annotations

# Store sections kept by product cleaning; compared exactly (case and spaces matter).
ALLOWED_MAIN_CATEGORIES = ("All Beauty", "Health & Personal Care", "Premium Beauty")

# Aspect keywords for review text, in tie-break order (earlier aspect wins a tie).
# Matched as lower-case substrings; each keyword counts once per review.
ASPECT_KEYWORDS = (
    ("Quality", ("good", "excellent", "bad", "poor", "effective", "soft", "smooth",
                 "rough", "dandruff", "hair loss", "clean", "shiny", "healthy", "dry",
                 "oily")),
    ("Packaging", ("bottle", "cap", "label", "appearance", "design", "branding",
                   "color", "leak", "print")),
    ("Packing", ("box", "seal", "wrapped", "tape", "parcel", "delivery", "protection",
                 "damaged", "bubble wrap")),
)
NO_ASPECT = "other"

# Rules that fold free-form manual tags into aspect groups; first group with a
# substring hit in the lower-cased tag wins, anything else is OTHER_TAG_GROUP.
TAG_GROUP_RULES = (
    ("Quality", ("quality", "effective", "performance", "result", "durability",
                 "smooth", "long-lasting")),
    ("Packaging", ("packaging", "design", "box", "bottle", "presentation", "container")),
    ("Packing", ("packing", "shipping", "delivery", "wrap", "protection", "damaged")),
)
OTHER_TAG_GROUP = "Other"

# Sentiment thresholds on the rounded polarity; both are strict.
POSITIVE_THRESHOLD = 0.1
NEGATIVE_THRESHOLD = -0.1
# Words that flip (and halve) the next sentiment word; words ending in n't also do.
NEGATION_WORDS = ("no", "not", "never")
NEGATION_FACTOR = -0.5
EXCLAMATION_FACTOR = 1.25

# Short stop list (16 words) for the word-cloud TF-IDF weights.
SHORT_STOP_WORDS = ("a", "and", "but", "in", "is", "it", "its", "my", "of", "on", "so",
                    "that", "the", "this", "to", "was")

# Long stop list for the TF-IDF term reports: the short list plus shop and
# product words that say nothing about a group (85 words in all).
LONG_STOP_WORDS = SHORT_STOP_WORDS + (
    "after", "again", "all", "also", "am", "amazon", "are", "arrived", "as", "at",
    "bad", "be", "because", "been", "before", "best", "bottle", "box", "came",
    "conditioner", "did", "didnt", "do", "does", "doesnt", "even", "felt", "for",
    "from", "good", "got", "great", "hair", "has", "have", "im", "just", "like",
    "little", "made", "me", "money", "no", "not", "off", "one", "other", "product",
    "products", "put", "really", "shampoo", "skin", "sun", "sunscreen", "than", "too",
    "try", "up", "use", "very", "we", "what", "when", "while", "will", "with", "would",
    "your")

# Spark MLlib's default English stop words, as returned by
# pyspark.ml.feature.StopWordsRemover.loadDefaultStopWords("english") (181 words).
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers",
    "herself", "it", "its", "itself", "they", "them", "their", "theirs", "themselves",
    "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until",
    "while", "of", "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here",
    "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now",
    "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would")

# Report sizes.
TFIDF_TERMS = 20
TFIDF_CLOUD_TERMS = 100
SUMMARY_TERMS = 5
CLOUD_WORDS = 200
TOP_CATEGORY_PATHS = 1000
VOCABULARY_SIZE = 1 << 18
LDA_TOPICS = 5
LDA_ITERATIONS = 10
LDA_TERMS = 10
LDA_SEED = 7

# Group keys of the analysis reports.
GROUP_KEYS = ("new_main_category", "tag", "sentiment")
