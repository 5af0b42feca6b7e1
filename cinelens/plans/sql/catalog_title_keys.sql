WITH keyed AS (
    SELECT movie_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(title), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), ' \(\d{4}\)$', ''), '^(.*), (the|a|an)$', '\2 \1'), '^\s+|\s+$', '', 'g') AS title_key FROM movie_catalog
),
keys AS (
    SELECT movie_id, title_key, count(*) OVER (PARTITION BY title_key) AS n_movies FROM keyed
)
SELECT movie_id, title_key, n_movies FROM keys
