WITH c AS (SELECT movie_id, regexp_replace(regexp_replace(title, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS title FROM movie_catalog)
SELECT movie_id, title,
       CASE WHEN regexp_matches(title, '\((\d{4})\)$')
            THEN CAST(regexp_extract(title, '\((\d{4})\)$', 1) AS INTEGER) END AS year
FROM c
