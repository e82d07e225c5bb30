"""Null-safe predicates on tags and descriptions. A null input evaluates to false."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    exists,
    length,
    lit,
    transform,
    upper,
)

from airtally.config import TAG_ID, TAG_WORD


def has_tag_id(tag_ids: Column | str = "tag_ids", tag_id: str = TAG_ID) -> Column:
    return coalesce(array_contains(tag_ids, tag_id), lit(False))


def has_tag_word(tags: Column | str = "tags", word: str = TAG_WORD) -> Column:
    """Check whether any tag equals `word`, ignoring case. Tags are not trimmed."""
    upper_word = word.upper()

    def matches_word(tag: Column) -> Column:
        # Upper-casing never shortens a string, so a cheaper length check rules out most tags.
        return (length(tag) <= len(upper_word)) & (upper(tag) == upper_word)

    return coalesce(exists(tags, matches_word), lit(False))


def is_tagged(tag_id: str = TAG_ID, word: str = TAG_WORD) -> Column:
    """Check whether a stream row has the tag, matching by id or by word."""
    return has_tag_id(tag_id=tag_id) | has_tag_word(word=word)


def contains_word(text: Column | str, word: str = TAG_WORD) -> Column:
    """Check whether `text` contains `word` as a substring, ignoring case."""
    return coalesce(upper(text).contains(word.upper()), lit(False))


def normalise_tags(tags: Column | str = "tags") -> Column:
    """Upper-case and deduplicate an array of tags, dropping nulls."""
    return array_distinct(transform(array_compact(tags), lambda tag: upper(tag)))
