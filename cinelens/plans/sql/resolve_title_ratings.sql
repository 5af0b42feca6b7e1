WITH keyed AS (
    SELECT movie_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(title), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), ' \(\d{4}\)$', ''), '^(.*), (the|a|an)$', '\2 \1'), '^\s+|\s+$', '', 'g') AS title_key FROM movie_catalog
),
keys AS (
    SELECT movie_id, title_key, count(*) OVER (PARTITION BY title_key) AS n_movies FROM keyed
),
lines_t AS (
    SELECT user_id,
           substr(line, 1, strpos(line, chr(9)) - 1) AS title,
           regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^\s+|\s+$', '', 'g') AS rating_text
    FROM title_profiles WHERE strpos(line, chr(9)) > 0
),
title_rows AS (
    SELECT l.user_id, k.movie_id, CAST(l.rating_text AS DOUBLE) AS rating
    FROM lines_t l JOIN keys k ON regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(l.title), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), ' \(\d{4}\)$', ''), '^(.*), (the|a|an)$', '\2 \1'), '^\s+|\s+$', '', 'g') = k.title_key
    WHERE k.n_movies = 1
      AND regexp_matches(l.rating_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
)
SELECT user_id, movie_id, rating FROM title_rows
