"""Title cleaning and matching keys, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space (Java regex classes, Unicode-aware).
_WS_RUN = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"
# A final four-digit year in parentheses.
_FINAL_YEAR = r"\((\d{4})\)$"
# A final " (dddd)" year, removed when building a match key.
_FINAL_YEAR_SUFFIX = r" \(\d{4}\)$"
# A trailing article written as "Name, The", moved to the front.
_TRAILING_ARTICLE = r"^(.*), (the|a|an)$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _EDGE_WS, "")


def collapse_ws(col: Column) -> Column:
    """Trim, and turn every inner run of white space into one space."""
    return strip_ws(F.regexp_replace(col, _WS_RUN, " "))


def clean_title(col: Column) -> Column:
    """Display title: trimmed, inner white space collapsed, otherwise unchanged."""
    return collapse_ws(col)


def title_year(clean: Column) -> Column:
    """The year of a final ``(YYYY)`` in a cleaned title, else NULL."""
    year = F.regexp_extract(clean, _FINAL_YEAR, 1)
    return F.when(year != "", year.cast("int"))


def title_key(col: Column) -> Column:
    """Matching key: lower case, spacing collapsed, final year dropped,
    a trailing ``, the`` / ``, a`` / ``, an`` moved to the front."""
    key = collapse_ws(F.lower(col))
    key = F.regexp_replace(key, _FINAL_YEAR_SUFFIX, "")
    key = F.regexp_replace(key, _TRAILING_ARTICLE, "$2 $1")
    return strip_ws(key)
