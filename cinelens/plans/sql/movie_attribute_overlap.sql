WITH genres_t AS (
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
scores_t AS (
    SELECT DISTINCT movie_id, tag_id, relevance FROM genome_scores
),
tags_t AS (
    SELECT movie_id, list(struct_pack(tag_id := tag_id, relevance := relevance) ORDER BY tag_id) AS tags
    FROM scores_t GROUP BY movie_id
),
feats AS (
    SELECT g.movie_id, g.genres, m.directors, m.writers, t.tags
    FROM genres_t g JOIN mcrew m USING (movie_id) JOIN tags_t t USING (movie_id)
),
seeds AS (
    SELECT DISTINCT movie_id FROM feats ORDER BY movie_id LIMIT 5
),
norms AS (
    SELECT movie_id, sqrt(sum(relevance * relevance)) AS nrm FROM scores_t GROUP BY movie_id
),
tag_dots AS (
    SELECT a.movie_id AS seed_id, b.movie_id, sum(a.relevance * b.relevance) AS dot
    FROM scores_t a JOIN scores_t b USING (tag_id)
    WHERE a.movie_id IN (SELECT movie_id FROM seeds)
    GROUP BY 1, 2
),
pairs AS (
    SELECT s.movie_id AS seed_id, f.movie_id,
           s.genres AS s_genres, f.genres, s.directors AS s_directors, f.directors,
           s.writers AS s_writers, f.writers
    FROM feats s JOIN feats f ON true
    WHERE s.movie_id IN (SELECT movie_id FROM seeds)
),
scored AS (
    SELECT p.seed_id, p.movie_id,
        CASE WHEN len(list_distinct(list_concat(p.s_genres, p.genres))) > 0
             THEN len(list_intersect(p.s_genres, p.genres))::DOUBLE
                  / len(list_distinct(list_concat(p.s_genres, p.genres))) END AS genre_score,
        CASE WHEN len(list_distinct(list_concat(p.s_directors, p.directors))) > 0
             THEN len(list_intersect(p.s_directors, p.directors))::DOUBLE
                  / len(list_distinct(list_concat(p.s_directors, p.directors))) END AS director_score,
        CASE WHEN len(list_distinct(list_concat(p.s_writers, p.writers))) > 0
             THEN len(list_intersect(p.s_writers, p.writers))::DOUBLE
                  / len(list_distinct(list_concat(p.s_writers, p.writers))) END AS writer_score,
        CASE WHEN na.nrm * nb.nrm > 0
             THEN coalesce(d.dot, 0) / (na.nrm * nb.nrm) END AS tag_score
    FROM pairs p
    LEFT JOIN norms na ON na.movie_id = p.seed_id
    LEFT JOIN norms nb ON nb.movie_id = p.movie_id
    LEFT JOIN tag_dots d ON d.seed_id = p.seed_id AND d.movie_id = p.movie_id
)
SELECT seed_id, movie_id, genre_score, director_score, writer_score FROM scored
