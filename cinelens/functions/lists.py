"""Parsing of delimited list fields (genres, crew) into clean sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelens.functions.text import strip_ws

# Marker the genre field uses for a movie without genres.
NO_GENRES = "(no genres listed)"
# Marker the crew file uses for "no people".
NO_PEOPLE = "\\N"


def _clean_tokens(tokens: Column, drop: list[str]) -> Column:
    trimmed = F.transform(tokens, strip_ws)
    kept = F.filter(trimmed, lambda t: ~t.isin(*drop))
    return F.array_sort(F.array_distinct(kept))


def genre_list(col: Column) -> Column:
    """Split on ``|``; trim and lower-case; drop empty and no-genre tokens;
    remove repeats; sort.  A NULL field gives an empty list."""
    tokens = F.split(F.lower(F.coalesce(col, F.lit(""))), r"\|")
    return _clean_tokens(tokens, ["", NO_GENRES])


def person_list(col: Column) -> Column:
    """Split a crew field on commas; trim; drop empty tokens; remove repeats;
    sort.  ``\\N`` or NULL gives an empty list."""
    field = F.coalesce(col, F.lit(NO_PEOPLE))
    tokens = F.split(field, ",")
    parsed = _clean_tokens(tokens, ["", NO_PEOPLE])
    return F.when(strip_ws(field) == NO_PEOPLE, F.array().cast("array<string>")).otherwise(
        parsed
    )
