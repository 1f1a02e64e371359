"""Text cleaning and tokenization. Whitespace always means the six ASCII whitespace characters."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning removes URLs, then everything except letters, apostrophes, hyphens and whitespace.
# Java matches an enumerated character class five times as fast as one that uses ranges.
URL_PATTERN = r"http\S+"
NON_LETTER_PATTERN = f"[^{string.ascii_letters}'{string.whitespace}-]"


def strip_urls(text: Column | str) -> Column:
    """Remove each lowercase ``http`` and the non-whitespace characters after it, even mid-word."""
    return F.regexp_replace(text, URL_PATTERN, "")


def strip_non_letters(text: Column | str) -> Column:
    """Remove all characters except ASCII letters, apostrophes, hyphens and whitespace."""
    return F.regexp_replace(text, NON_LETTER_PATTERN, "")


def is_matchable_term(term: Column) -> Column:
    """Check whether cleaning preserves every character of ``term``, so it can match a token."""
    return ~term.rlike(NON_LETTER_PATTERN)


def tokenize_message(text: Column | str) -> Column:
    """Split a message into lowercase tokens on spaces only; tabs and newlines stay in tokens."""
    return _tokenize(text, " ")


def tokenize_document(text: Column | str) -> Column:
    """Split a multiline document into lowercase tokens on any whitespace."""
    return _tokenize(text, r"\s")


def _tokenize(text: Column | str, separator: str) -> Column:
    cleaned = F.lower(strip_non_letters(strip_urls(text)))
    return F.array_remove(F.split(cleaned, separator), "")
