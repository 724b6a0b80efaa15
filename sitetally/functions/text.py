"""Tokenization, text normalization and search intent vocabularies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    create_map,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
)

# Words that indicate local search intent.
LOCAL_WORDS = (
    "near",
    "hour",
    "hours",
    "location",
    "open",
    "mall",
    "today",
    "close",
    "closest",
    "closed",
    "area",
    "service",
    "my",
    "store",
    "atm",
    "branch",
)
# Words that indicate a query is a question.
QUESTION_WORDS = (
    "who",
    "what",
    "where",
    "when",
    "how",
    "why",
    "mean",
    "meaning",
    "represent",
    "chart",
    "guide",
)


def words(text: Column) -> Column:
    """Lowercase the text and split on ASCII whitespace. Punctuation is kept, so `hours?` differs from `hours`."""
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)


def term(text: Column) -> Column:
    """Normalize a query or keyword for comparison: lowercase, trim and collapse whitespace."""
    return array_join(words(text), " ")


def has_word(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return 1 if any word of the text is in the vocabulary, else 0."""
    return arrays_overlap(words(text), lit(list(vocabulary))).cast("int")


def sorted_tokens(text: Column) -> Column:
    """Tokenize the lowercased text into runs of Unicode letters and digits, sorted by code point."""
    return sort_array(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def normalize_tokens(text: Column) -> Column:
    """Join the sorted tokens with spaces, discarding case, punctuation and word order."""
    return array_join(sorted_tokens(text), " ")


def ngrams(text: Column, size: int) -> Column:
    """Return all character n-grams of `size` code points, in order and including duplicates."""
    return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{size}}}))."), 1)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and newlines that `trim` would leave."""
    return regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def strip_non_ascii(text: Column) -> Column:
    """Remove all non-ASCII characters."""
    return regexp_replace(text, r"[^\x00-\x7F]+", "")


def map_values(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the text in a small static mapping; null if the key is missing."""
    if not mapping:
        return lit(None)
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))[text]
