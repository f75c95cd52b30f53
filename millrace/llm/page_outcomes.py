"""Heuristic, text-based page labels for crawls without human review. Implemented entirely in Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scripts, styles, comments, tags and character references. An unclosed script, style or comment matches to end of page.
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*+>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
)
# Characters that are rare in prose and invalid in hostnames.
_SYMBOLS = "!#$%*|~^=+"


def label_page_quality(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    min_words: int = 20,
    max_symbols_per_word: float = 0.2,
) -> DataFrame:
    """Return each page's ``url`` and an ``is_bad`` flag, set if its visible text has too few words or too many symbols.

    Only word and symbol counts are used. There is no keyword lookup and a hostname counts like any other word, so a
    host's name cannot influence its reputation. A page exactly at a limit is not flagged. Empty pages are flagged,
    null HTML yields a null label, and duplicate rows are preserved.
    """
    visible_text = pages.select(
        F.col(url).alias("url"),
        F.regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
    )
    counts = visible_text.select(
        "url",
        _count(r"\S++").alias("words"),
        _count(rf"[\Q{_SYMBOLS}\E]").alias("symbols"),
    )
    word_count = F.col("words")
    is_bad = (word_count < min_words) | (
        F.col("symbols") > max_symbols_per_word * word_count
    )
    return counts.select("url", is_bad.alias("is_bad"))


def _count(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))
