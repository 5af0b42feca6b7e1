"""External title id parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelens.functions.text import strip_ws

# "tt" in either case, then 1 to 18 decimal digits and nothing else.
_TCONST = r"^[tT]{2}([0-9]{1,18})$"


def imdb_number(tconst: Column) -> Column:
    """``tt0000042`` -> 42; anything malformed -> NULL."""
    digits = F.regexp_extract(strip_ws(tconst), _TCONST, 1)
    return F.when(digits != "", digits.cast("bigint"))
