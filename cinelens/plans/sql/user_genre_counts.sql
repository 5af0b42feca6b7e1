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
u_means AS (
    SELECT user_id, avg(rating) AS mean FROM cur GROUP BY user_id
),
u_liked AS (
    SELECT s.user_id, s.movie_id, s.rating FROM cur s JOIN u_means m USING (user_id)
    WHERE s.rating >= m.mean - 1e-9
),
u_counts AS (
    SELECT user_id, genre, count(DISTINCT movie_id) AS n FROM (
        SELECT l.user_id, l.movie_id, unnest(g.genres) AS genre
        FROM u_liked l JOIN genres_t g USING (movie_id))
    GROUP BY user_id, genre
)
SELECT user_id, genre, n FROM u_counts
