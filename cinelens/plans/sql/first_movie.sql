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
)
SELECT * FROM feats WHERE movie_id = (SELECT min(movie_id) FROM feats)
