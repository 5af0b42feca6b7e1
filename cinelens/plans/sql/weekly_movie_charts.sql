WITH counts AS (
    SELECT CAST(date_trunc('week', rated_at) AS DATE) AS week, movie_id, count(DISTINCT user_id) AS n_users
    FROM rating_log
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
      AND rated_at IS NOT NULL AND movie_id IN (SELECT movie_id FROM movie_catalog)
    GROUP BY ALL
),
charts AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_users DESC, movie_id) AS rank
    FROM counts QUALIFY rank <= 20
)
SELECT a.week, a.rank, a.movie_id, c.title, a.n_users,
       (SELECT rank FROM charts b WHERE b.movie_id = a.movie_id AND b.week = a.week - 7) AS last_rank,
       (SELECT count(*) FROM charts b WHERE b.movie_id = a.movie_id AND b.week <= a.week) AS n_weeks,
       (SELECT min(rank) FROM charts b WHERE b.movie_id = a.movie_id AND b.week <= a.week) AS best_rank
FROM charts a JOIN movie_catalog c USING (movie_id)
