WITH valid AS (
    SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at
    FROM rating_log
    WHERE movie_id IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
),
events AS (
    SELECT user_id, movie_id, rated_at, rating FROM valid WHERE rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rated_at ORDER BY ingested_at DESC, rating DESC) = 1
),
of_user AS (
    SELECT e.user_id, e.movie_id, e.rated_at, v.movie_id AS other, v.rating
    FROM events e JOIN valid v
      ON v.user_id = e.user_id AND v.ingested_at < e.rated_at AND coalesce(v.rated_at < e.rated_at, true)
    QUALIFY row_number() OVER (PARTITION BY e.user_id, e.movie_id, e.rated_at, v.movie_id
                               ORDER BY v.rated_at DESC NULLS LAST, v.ingested_at DESC, v.rating DESC) = 1
),
users AS (
    SELECT user_id, movie_id, rated_at, count(*) AS n, avg(rating) AS mean, max(rating) FILTER (other = movie_id) AS previous
    FROM of_user GROUP BY ALL
),
moments AS (SELECT DISTINCT movie_id, rated_at FROM events),
of_movie AS (
    SELECT e.movie_id, e.rated_at, v.rating
    FROM moments e JOIN valid v
      ON v.movie_id = e.movie_id AND v.ingested_at < e.rated_at AND coalesce(v.rated_at < e.rated_at, true)
    QUALIFY row_number() OVER (PARTITION BY e.movie_id, e.rated_at, v.user_id
                               ORDER BY v.rated_at DESC NULLS LAST, v.ingested_at DESC, v.rating DESC) = 1
),
movies AS (SELECT movie_id, rated_at, count(*) AS n, avg(rating) AS mean FROM of_movie GROUP BY ALL)
SELECT e.user_id, e.movie_id, e.rated_at, e.rating, coalesce(u.n, 0) AS user_n, u.mean AS user_mean,
       coalesce(m.n, 0) AS movie_n, m.mean AS movie_mean, u.previous AS previous_rating
FROM events e LEFT JOIN users u USING (user_id, movie_id, rated_at) LEFT JOIN movies m USING (movie_id, rated_at)
