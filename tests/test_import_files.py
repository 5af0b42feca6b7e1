"""Text files with awkward content, written by Python's own CSV writer, and the tables made of them."""

from __future__ import annotations

import csv
import datetime

from cinelens.plans import ingest
from cinelens.session import work_path
from cinelens.sources.tables import read_table

# Made up for the test: quotes, separators, every kind of line break, white space and NULL beside empty text.
TITLES = ['Plain (1994)', 'Say "Hi", Bob', '"', '""', 'two\nlines', 'old\r\nbreak', 'return\rhere', ' spaces  ', '\ttabs\t', 'back\\slash\\', 'ends with \\"',
          '# no comment', '', None, 'Amélie 日本語 🎬', "it's, \\N, \\n", '-', '\\N']
TIMES = [datetime.datetime(2019, 5, 1, 12, 30, 0, 123456), datetime.datetime(2019, 5, 2)]


def write(path, header: list[str], rows: list[tuple], sep: str = ",") -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, delimiter=sep, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerow(header)
        writer.writerows(rows)


def dataset(folder) -> None:
    movies = [(n, title, None if n % 3 else "Drama|comedy") for n, title in enumerate(TITLES, 1)]
    write(folder / "movies.csv", ["movieId", "title", "genres"], movies)
    write(folder / "links.csv", ["movieId", "imdbId", "tmdbId"], [(1, 11, None), (2, 11, 5), (3, None, 6)])
    write(folder / "genome-scores.csv", ["movieId", "tagId", "relevance"], [(1, 1, 0.12345), (1, 2, 0.5), (1, 2, 0.5), (99, 1, 1.0)])
    write(folder / "data.tsv", ["tconst", "directors", "writers"],
          [("tt0000011", "nm2,nm1", "\\N"), ("TT0000011", "nm3", 'odd "name"\twith\nbreaks'), ("tt12", None, "")], sep="\t")
    write(folder / "ratings.csv", ["userId", "movieId", "rating", "ratedAt", "ingestedAt"],
          [(7, 1, 4.5, TIMES[0], TIMES[1]), (8, 1, 2.0, None, TIMES[1]), (9, 1, None, TIMES[0], TIMES[1]), (7, None, 3.0, TIMES[0], TIMES[1])])


def test_tables_hold_what_the_files_held(spark, tmp_path):
    dataset(tmp_path)
    tables = work_path(spark, "test_import", unique=True)
    described = {row.movie_id: row for row in ingest.import_dataset_files(spark, f"file://{tmp_path}", tables).collect()}
    assert {n: row.title for n, row in described.items()} == dict(enumerate(TITLES, 1))
    assert {tuple(row) for row in read_table(spark, tables, "movie_catalog").collect()} == {
        (n, title, None if n % 3 else "Drama|comedy") for n, title in enumerate(TITLES, 1)}
    assert {tuple(row) for row in read_table(spark, tables, "crew_credits").collect()} == {
        ("tt0000011", "nm2,nm1", "\\N"), ("TT0000011", "nm3", 'odd "name"\twith\nbreaks'), ("tt12", None, "")}
    log = {(row.user_id, row.movie_id): row for row in read_table(spark, tables, "rating_log").collect()}
    assert len(log) == 4 and log[9, 1].rating is None and log[8, 1].rated_at is None
    micros = read_table(spark, tables, "rating_log").selectExpr("unix_micros(rated_at) % 1000000 as m").where("m > 0").distinct().collect()
    assert [row.m for row in micros] == [123456]
    first, second, last = described[1], described[2], described[len(TITLES)]
    assert (first.directors, first.n_tags, first.n_ratings, first.mean_rating) == (["nm1", "nm2", "nm3"], 2, 2, 3.25)
    assert second.writers == ['odd "name"\twith\nbreaks'] and second.genres == []
    assert (last.genres, last.directors, last.n_tags, last.n_ratings, last.mean_rating) == (["comedy", "drama"], [], 0, 0, None)


def test_ratings_with_times_in_seconds(spark, tmp_path):
    dataset(tmp_path)
    write(tmp_path / "ratings.csv", ["userId", "movieId", "rating", "timestamp"], [(7, 1, 4.0, 86400), (7, 1, 2.0, 86399)])
    described = ingest.import_dataset_files(spark, f"file://{tmp_path}")
    assert described.where("movie_id = 1").first().mean_rating == 4.0
