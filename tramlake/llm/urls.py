"""Extract the URL components used to group pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

# Matches the scheme, credentials, host (group 1), port and first path directory (group 2).
_URL_PATTERN = (
    r"^\s*(?:[^:/?#]+:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host, or null if the URL has none."""
    return nullif(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))


def extract_section(url: Column | str) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(url, _URL_PATTERN, 2)
