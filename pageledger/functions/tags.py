"""Tag sets with exact string matching. Order, duplicates and null elements are ignored; a null array is empty."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANNEL_PREFIX = "channel:"
STORY_PREFIX = "story:"
TOPIC_PREFIX = "topic:"


def tag_set(tags: Column | str = "tags") -> Column:
    """Return the distinct non-null tags in their original order. The result is never null."""
    # Unlike array_compact, array_except supports codegen, and it also removes duplicates.
    null_tag_array = F.array(F.lit(None).cast("string"))
    return F.coalesce(F.array_except(tags, null_tag_array), F.array())


def is_untagged(tags: Column | str = "tags") -> Column:
    """Check whether there are no non-null tags. An empty string counts as a tag."""
    return F.array_max(tags).isNull()


def has_tag(tag: Column | str, tags: Column | str = "tags") -> Column:
    """Check whether ``tags`` contains an exact match for ``tag``. The result is never null."""
    return F.coalesce(F.array_contains(tags, tag), F.lit(False))


def add_tag(tag: str, tags: Column | str = "tags") -> Column:
    """Return the tag set with ``tag`` added."""
    return F.array_union(tag_set(tags), F.array(F.lit(tag)))


def tags_starting_with(prefix: str, tags: Column | str = "tags") -> Column:
    """Return the distinct tags with the given prefix, such as ``channel:``."""
    return F.filter(tag_set(tags), lambda tag: tag.startswith(prefix))


def tag_list(tags: Column | str = "tags") -> Column:
    """Return the tag set as a ``|``-delimited string, sorted by code point."""
    return F.array_join(F.sort_array(tag_set(tags)), "|")


def normalize_tag(tag: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return F.translate(F.trim(tag), string.ascii_uppercase, string.ascii_lowercase)
