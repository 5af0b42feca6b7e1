"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

TABLES = ["rating_log", "movie_catalog", "id_links", "crew_credits", "genome_tags",
          "genome_scores", "profile_answers", "imdb_profiles", "title_profiles"]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def normalize(value):
    """A hashable, engine-neutral form: floats rounded, lists as tuples,
    structs and maps as sorted (name, value) pairs, naive UTC timestamps."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, int):
        return value
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, normalize(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(round(x, 3)) if isinstance(x, float) else repr(x)) for x in row)


def assert_same_rows(spark_rows, duck, *, label: str = "") -> None:
    left = sorted((normalize(tuple(r)) for r in spark_rows), key=_sort_key)
    right = sorted((normalize(tuple(r)) for r in duck), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} Spark rows vs {len(right)} SQL rows"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[:3]}"
