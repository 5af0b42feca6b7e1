WITH genres_t AS (
    SELECT movie_id, list_sort(list_distinct(list_filter(list_transform(string_split(lower(coalesce(genres, '')), '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> '(no genres listed)'))) AS genres FROM movie_catalog
)
SELECT * FROM genres_t
