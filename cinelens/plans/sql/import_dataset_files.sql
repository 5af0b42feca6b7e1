WITH valid AS (
    SELECT user_id, movie_id, rating, rated_at, ingested_at
    FROM rating_log
    WHERE movie_id IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
cur AS (
    SELECT user_id, movie_id, rating, rated_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, movie_id
            ORDER BY rated_at DESC NULLS LAST, ingested_at DESC, rating DESC) AS rn
        FROM valid)
    WHERE rn = 1
),
genres_t AS (
    SELECT movie_id, list_sort(list_distinct(list_filter(list_transform(string_split(lower(coalesce(genres, '')), '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> '(no genres listed)'))) AS genres FROM movie_catalog
),
crew_t AS (
    SELECT CASE WHEN regexp_matches(regexp_replace(tconst, '^\s+|\s+$', '', 'g'), '^[tT]{2}[0-9]{1,18}$') THEN CAST(substr(regexp_replace(tconst, '^\s+|\s+$', '', 'g'), 3) AS BIGINT) END AS imdb_id,
           CASE WHEN regexp_replace(coalesce(directors, chr(92) || 'N'), '^\s+|\s+$', '', 'g') = chr(92) || 'N' THEN []::VARCHAR[] ELSE list_sort(list_distinct(list_filter(list_transform(string_split(directors, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> chr(92) || 'N'))) END AS directors,
           CASE WHEN regexp_replace(coalesce(writers, chr(92) || 'N'), '^\s+|\s+$', '', 'g') = chr(92) || 'N' THEN []::VARCHAR[] ELSE list_sort(list_distinct(list_filter(list_transform(string_split(writers, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> chr(92) || 'N'))) END AS writers
    FROM crew_credits
),
links_t AS (
    SELECT imdb_id, movie_id FROM id_links WHERE imdb_id IS NOT NULL
),
mcrew AS (
    SELECT l.movie_id, c.directors, c.writers
    FROM links_t l JOIN crew_t c ON l.imdb_id = c.imdb_id
),
people AS (
    SELECT movie_id, list_sort(list_distinct(flatten(list(directors)))) AS directors, list_sort(list_distinct(flatten(list(writers)))) AS writers
    FROM mcrew GROUP BY movie_id
),
n_tags AS (
    SELECT movie_id, count(DISTINCT tag_id) AS n_tags FROM genome_scores GROUP BY movie_id
),
rated AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM cur GROUP BY movie_id
)
SELECT c.movie_id, c.title, g.genres, coalesce(p.directors, []) AS directors, coalesce(p.writers, []) AS writers,
       coalesce(t.n_tags, 0) AS n_tags, coalesce(r.n_ratings, 0) AS n_ratings, r.mean_rating
FROM movie_catalog c JOIN genres_t g USING (movie_id)
LEFT JOIN people p USING (movie_id) LEFT JOIN n_tags t USING (movie_id) LEFT JOIN rated r USING (movie_id)
