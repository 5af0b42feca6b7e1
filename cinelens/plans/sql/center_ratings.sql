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
means AS (
    SELECT user_id, avg(rating) AS mean FROM cur GROUP BY user_id
),
centered AS (
    SELECT c.user_id, c.movie_id, c.rating - m.mean AS rating
    FROM cur c JOIN means m USING (user_id)
)
SELECT * FROM centered
