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
),
t_means AS (
    SELECT user_id, avg(rating) AS mean FROM profile GROUP BY user_id
),
t_liked AS (
    SELECT s.user_id, s.movie_id, s.rating FROM profile s JOIN t_means m USING (user_id)
    WHERE s.rating >= m.mean - 1e-9
),
t_counts AS (
    SELECT user_id, genre, count(DISTINCT movie_id) AS n FROM (
        SELECT l.user_id, l.movie_id, unnest(g.genres) AS genre
        FROM t_liked l JOIN genres_t g USING (movie_id))
    GROUP BY user_id, genre
),
u_norm AS (SELECT user_id, sqrt(sum(n * n)) AS norm FROM u_counts GROUP BY user_id),
t_norm AS (SELECT user_id, sqrt(sum(n * n)) AS norm FROM t_counts GROUP BY user_id),
dots AS (
    SELECT t.user_id AS target, u.user_id AS cand, sum(t.n * u.n) AS dot
    FROM t_counts t JOIN u_counts u USING (genre) GROUP BY 1, 2
),
sims AS (
    SELECT tn.user_id AS target, un.user_id AS cand,
           round(coalesce(d.dot, 0)::DOUBLE / (tn.norm * un.norm), 6) AS similarity
    FROM t_norm tn CROSS JOIN u_norm un
    LEFT JOIN dots d ON d.target = tn.user_id AND d.cand = un.user_id
    WHERE tn.user_id <> un.user_id
),
nearest AS (
    SELECT target, cand, similarity, row_number() OVER (
        PARTITION BY target ORDER BY similarity DESC, cand) AS rank
    FROM sims
),
nbr AS (SELECT * FROM nearest WHERE rank <= 4),
recs AS (
    SELECT DISTINCT n.target AS user_id, l.movie_id
    FROM nbr n JOIN u_liked l ON l.user_id = n.cand
)
SELECT r.user_id, r.movie_id, c.title FROM recs r JOIN movie_catalog c USING (movie_id)
