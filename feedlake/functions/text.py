"""Expressions for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image file extensions. Anchored with `\z` because `$` also matches before a trailing newline.
_IMAGE_URL = r"\.(jpg|jpeg|png|gif|webp)\z"


def has_text(text: Column | str) -> Column:
    """Check whether a string contains anything other than Unicode whitespace; false for null."""
    return F.isnotnull(text) & F.regexp_like(text, F.lit(r"\P{IsWhite_Space}"))


def is_filled(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty."""
    column = F.col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def content_type(url: Column | str) -> Column:
    """Classify a URL as 'text' (null or empty), 'image' (lowercase image extension) or 'link'."""
    is_image = F.regexp_like(url, F.lit(_IMAGE_URL))
    return F.when(~is_filled(url), "text").when(is_image, "image").otherwise("link")


def terms(text: Column | str, min_length: int = 3) -> Column:
    """Tokenize into lowercase alphanumeric terms, keeping order and duplicates; empty for null."""
    pattern = rf"[\p{{L}}\p{{Nd}}]{{{min_length},}}"
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(pattern), 0)
