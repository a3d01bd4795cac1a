"""Cleaning and tokenising text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    split,
    substring,
)

# ASCII whitespace delimits tokens; the wider Unicode set is used for trimming.
ASCII_SPACES = "\t\n\x0b\x0c\r "
UNICODE_SPACES = ASCII_SPACES + (
    "\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A word is a run of two or more letters, numbers or underscores, in any script.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(UNICODE_SPACES))


def clean_text(text: Column | str, max_chars: int | None = None) -> Column:
    """Trim whitespace, then truncate to ``max_chars`` code points (``None`` for no limit)."""
    return truncate_text(strip(text), max_chars)


def truncate_text(text: Column, max_chars: int | None) -> Column:
    """Truncate text to ``max_chars`` code points (``None`` for no limit)."""
    return text if max_chars is None else substring(text, 1, max_chars)


def split_at_whitespace(text: Column | str) -> Column:
    """Lowercase the text and split on every ASCII whitespace character.

    Punctuation stays attached. Consecutive delimiters produce empty tokens, which encode verse
    layout in the hashed model; only trailing empty tokens are dropped.
    """
    return split(rtrim(lower(text), lit(ASCII_SPACES)), r"\s")


def extract_words(text: Column | str) -> Column:
    """Lowercase the text and extract its words, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def without_stop_words(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove stop words from an array of tokens, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))
