"""Text normalization and tokenization for user questions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)


def normalize_question(query: Column | str = "query") -> Column:
    """Lowercase and trim the question, collapsing spaces, tabs and line breaks to single spaces.

    Null becomes an empty string. Most questions are already single-spaced and skip the regex.
    """
    text = coalesce(query, lit(""))
    has_extra_whitespace = reduce(
        or_, (text.contains(whitespace) for whitespace in ("  ", "\t", "\r", "\n"))
    )
    collapsed = when(
        has_extra_whitespace, regexp_replace(text, r"[ \t\r\n]+", " ")
    ).otherwise(text)
    return lower(trim(collapsed))


def tokenize(text: Column | str) -> Column:
    """Split text in any script into lowercase words and symbols; null yields an empty array."""
    token_pattern = lit(r"[\p{L}\p{M}\p{N}]+|\p{So}")
    return regexp_extract_all(lower(coalesce(text, lit(""))), token_pattern, 0)


def tokenize_casefolded(text: Column | str) -> Column:
    """Apply ``tokenize`` with case folding, so that e.g. the German sharp s matches SS."""
    return tokenize(upper(lower(text)))
