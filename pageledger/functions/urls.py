"""URL parsing and normalization. Input data is dirty, so these expressions never fail on a malformed URL."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_SECTION = r"^https?://([^/?#]*)(?:/([^/?#]*)/)?"


def host(url: Column | str = "url") -> Column:
    """Return the lowercase host, or an empty string unless the URL starts with ``http://`` or ``https://``."""
    return F.lower(F.regexp_extract(url, _HOST_AND_SECTION, 1))


def section(url: Column | str = "url") -> Column:
    """Return the first directory of the path with case preserved, or an empty string if there is none."""
    return F.regexp_extract(url, _HOST_AND_SECTION, 2)


def canonicalize_url(url: Column | str = "url") -> Column:
    """Lowercase the URL and strip its scheme, fragment and surrounding spaces."""
    return F.regexp_replace(
        F.lower(F.trim(F.substring_index(url, "#", 1))), r"\Ahttps?://", ""
    )


def url_merge_key(url: Column | str = "url") -> Column:
    """Return the URL deduplication key. Unlike ``canonicalize_url``, lowercase only ASCII letters in the host."""
    stripped_url = F.regexp_replace(
        F.substring_index(F.trim(url), "#", 1), r"(?i)\Ahttps?://", ""
    )
    host_name = F.regexp_extract(stripped_url, r"\A[^/?]*", 0)
    lowercase_host = F.translate(
        host_name, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.concat(lowercase_host, F.substr(stripped_url, F.length(host_name) + 1))


def tokenize_url(url: Column | str = "url") -> Column:
    """Split the URL into lowercase tokens of consecutive letters."""
    return F.regexp_extract_all(F.lower(url), F.lit(r"\p{L}+"), 0)
