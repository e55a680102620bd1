"""Column expressions for review text: markup removal, normalisation, tokens, slugs.

All of these are built-in Spark SQL expressions (regexp, higher-order array
functions), so they run inside the JVM on whole tables with no Python
worker.  Null text is treated as the empty string throughout.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from glimmer.functions.exprs import let

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# ASCII file, group, record and unit separators.  Spelt out so that Java and
# other regex engines agree on it.
WHITE_SPACE_CHARS = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS = "[" + WHITE_SPACE_CHARS + "]"
# The same characters as they are, and those of them that are ASCII.
WHITE_SPACE = "".join(chr(c) for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
ASCII_WS = r"[\t-\r\x1C-\x20]"

# Script and style blocks, comments, then any tag: '<' followed by a letter,
# '/', '!' or '?' up to the next '>'.  All begin with '<', which stands alone
# in front, so that other characters cost one comparison.
MARKUP_PATTERN = r"(?is)<(?:script\b.*?</script\s*>|style\b.*?</style\s*>|!--.*?-->|[a-z/!?][^>]*>)"

# Named entities decoded after markup removal; &amp; goes last so that
# "&amp;lt;" becomes "&lt;" and not "<".
NAMED_ENTITIES = (("&quot;", '"'), ("&copy;", "©"), ("&middot;", "·"),
                  ("&lt;", "<"), ("&gt;", ">"))

_NUMERIC_PIECES = r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|[^&]+|&"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def decode_numeric_entities(c: Column | str) -> Column:
    """Replace &#NNN; and &#xHH; references with the characters they name.

    The text is cut into entity and non-entity pieces; each entity becomes a
    UTF-32 code unit and is decoded (invalid code points and &#0; give
    U+FFFD).  Texts without '&#' pass through untouched, so the common case
    costs one substring search.
    """
    c = _col(c)
    pieces = F.regexp_extract_all(c, F.lit(_NUMERIC_PIECES), 0)

    def piece(p: Column) -> Column:
        digits = F.regexp_extract(p, r"^&#[xX]?([0-9a-fA-F]+);$", 1)
        code = (F.when(p.rlike("^&#[xX]"), F.conv(digits, 16, 10).cast("bigint"))
                 .when(p.rlike("^&#[0-9]"), digits.cast("bigint")))
        valid = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return (F.when(code.isNull(), p)
                 .when(valid, char)
                 .otherwise(F.lit("\ufffd")))

    return F.when(F.instr(c, "&#") > 0, F.array_join(F.transform(pieces, piece), "")).otherwise(c)


def strip_html(c: Column | str, separator: str = "") -> Column:
    """Remove script/style blocks, comments and tags, then decode entities.

    Remaining text nodes are joined with ``separator`` (none by default, so
    "end.<br />Next" becomes "end.Next").  &quot; &copy; &middot; &lt; and
    &gt; are decoded first, then numeric entities, then &amp; once.
    """
    out = F.regexp_replace(text_or_empty(c), MARKUP_PATTERN, separator)
    for entity, char in NAMED_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    out = decode_numeric_entities(out)
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def trim_space(c: Column | str) -> Column:
    """Trim white space (as defined by WS) from both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_ascii(c: Column) -> Column:
    """True for text whose characters take one byte each; simpler patterns do for it."""
    return F.octet_length(c) == F.char_length(c)


def normalize_text(c: Column | str) -> Column:
    """Lower-case, then delete everything that is not a to z or white space."""
    plain = F.regexp_replace(F.lower(_col(c)), r"[!-`{-\x7F\x00-\x08\x0E-\x1B]+", "")
    return let(plain, lambda t: F.when(is_ascii(t), t).otherwise(F.regexp_replace(t, f"[^a-z{WHITE_SPACE_CHARS}]+", "")))


def split_space(c: Column | str) -> Column:
    """Split at every white-space character, dropping empty tokens."""
    pieces = let(_col(c), lambda t: F.when(is_ascii(t), F.split(t, ASCII_WS)).otherwise(F.split(t, WS)))
    return F.filter(pieces, lambda t: t != "")


def without_words(tokens: Column, words: Iterable[str]) -> Column:
    """Drop tokens that are in ``words``, keeping order and repeats."""
    stop = sorted(set(words))
    if not stop:
        return tokens
    # A literal IN list becomes a hash-set lookup (InSet) in the optimizer.
    return F.filter(tokens, lambda t: ~t.isin(stop))


def clean_text(c: Column | str, stop_words: Iterable[str]) -> Column:
    """Text for term reports: strip markup, normalise, drop stop words, rejoin.

    Result words are separated by single spaces.
    """
    words = split_space(normalize_text(strip_html(c)))
    return F.array_join(without_words(words, stop_words), " ")


def letter_terms(c: Column | str) -> Column:
    """Runs of two or more letters a to z (the TF-IDF token rule on clean text)."""
    return F.regexp_extract_all(text_or_empty(c), F.lit("[a-z]{2,}"), 0)


def tokenize(c: Column | str) -> Column:
    """Topic-model tokens: strip markup, trim, lower-case, split at white space.

    Punctuation stays attached ("good," and "good" differ).
    """
    return split_space(F.lower(trim_space(strip_html(c))))


def remove_stop_words(tokens: Column | str, words: Iterable[str] | None = None) -> Column:
    """Drop stop words from a token array (Spark's English list by default)."""
    from glimmer.defaults import ENGLISH_STOP_WORDS
    return without_words(_col(tokens), ENGLISH_STOP_WORDS if words is None else words)


def cloud_words(c: Column | str, stop_words: Iterable[str] = ()) -> Column:
    """Word-cloud tokens of already de-marked text.

    A token is a word character (a Unicode letter, number or underscore)
    followed by word characters or apostrophes; it is lower-cased and loses a
    trailing 's; tokens made only of digits and stop words are dropped.
    """
    # Word characters as Python reads them: letters, numbers and underscore
    # (Java's Unicode \w would also take combining marks such as emoji selectors).
    raw = F.regexp_extract_all(F.lower(text_or_empty(c)), F.lit(r"[\p{L}\p{N}_][\p{L}\p{N}_']*"), 0)
    lowered = F.transform(raw, lambda t: F.when(t.endswith("'s"), F.left(t, F.length(t) - 2)).otherwise(t))
    kept = F.filter(lowered, lambda t: ~t.rlike(r"(?U)^\d+$"))
    return without_words(kept, stop_words)


def group_slug(*cols: Column | str, strict: bool = False) -> Column:
    """Join key values with '_' for file names.

    Loose form replaces each space by '_'; strict form replaces every
    character that is not a Unicode letter, a digit or '_' by '_'.
    """
    joined = F.concat_ws("_", *[_col(c) for c in cols])
    if strict:
        return F.regexp_replace(joined, r"[^\p{L}\p{Nd}_]", "_")
    return F.replace(joined, F.lit(" "), F.lit("_"))
