"""Matching and normalising free text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def has(text: Column, *substrings: str) -> Column:
    """Return whether the text contains any of the substrings, ignoring case; null for null text."""
    return text.rlike(
        "(?i)" + "|".join(re.escape(substring) for substring in substrings)
    )


def search_term(keyword: Column) -> Column:
    """Lowercase a keyword and strip its match-type modifiers and extra spaces."""
    stripped = F.translate(F.lower(keyword), '+"[]', "")
    return F.trim(F.regexp_replace(stripped, " {2,}", " "))


def extract_url_path(url: Column) -> Column:
    """Extract a URL's path by removing the scheme, host, query string and fragment.

    Ad URLs contain unresolved ``{placeholders}`` and spaces, which ``parse_url`` rejects.
    """
    base_url = F.regexp_extract(url, r"\A[^?#]*", 0)
    return F.regexp_replace(base_url, r"(?s)\A.*?://[^/]*", "")


def landing_page(url: Column) -> Column:
    """Return the lowercased URL path without trailing slashes, or ``/`` for the home page."""
    path = F.rtrim(F.lower(extract_url_path(url)), F.lit("/"))
    return F.when(path == "", "/").otherwise(path)
