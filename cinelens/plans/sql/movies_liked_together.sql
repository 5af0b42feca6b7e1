WITH valid AS (
    SELECT user_id, movie_id, rating, rated_at, ingested_at
    FROM rating_log
    WHERE movie_id IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
cur AS (
    SELECT user_id, movie_id, rating
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, movie_id
            ORDER BY rated_at DESC NULLS LAST, ingested_at DESC, rating DESC) AS rn
        FROM valid)
    WHERE rn = 1
),
likes AS (
    SELECT c.user_id, c.movie_id
    FROM cur c JOIN (SELECT user_id, avg(rating) AS mean FROM cur GROUP BY user_id) m USING (user_id)
    WHERE c.rating >= m.mean - 1e-9 AND c.movie_id IN (SELECT movie_id FROM movie_catalog)
),
fans AS (
    SELECT movie_id, count(*) AS fans FROM likes GROUP BY movie_id
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_users
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
),
scored AS (
    SELECT p.*, round(p.n_users / sqrt(CAST(a.fans AS DOUBLE) * b.fans), 10) AS score
    FROM pairs p JOIN fans a ON a.movie_id = p.movie_id JOIN fans b ON b.movie_id = p.other_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, other_id) AS rank FROM scored
)
SELECT r.movie_id, CAST(r.rank AS INTEGER) AS rank, r.other_id, c.title AS other_title, r.n_users, r.score
FROM ranked r JOIN movie_catalog c ON c.movie_id = r.other_id
WHERE r.rank <= 20
