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
counts AS (
    SELECT movie_id, count(*) AS n FROM cur GROUP BY movie_id
),
top200 AS (
    SELECT movie_id, n FROM counts ORDER BY n DESC, movie_id LIMIT 200
),
offered AS (
    SELECT movie_id FROM top200 ORDER BY md5('42:' || movie_id), movie_id LIMIT 40
),
profile AS (
    SELECT user_id, movie_id, rating FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, movie_id
            ORDER BY answered_at DESC NULLS LAST, (rating IS NOT NULL) DESC, rating DESC) AS rn
        FROM profile_answers WHERE movie_id IN (SELECT movie_id FROM offered))
    WHERE rn = 1 AND rating IS NOT NULL
)
SELECT user_id, movie_id, rating FROM cur
UNION ALL
SELECT user_id, movie_id, rating FROM profile
