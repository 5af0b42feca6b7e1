WITH imdb_rows AS (
    SELECT p.user_id, l.movie_id, p.rating
    FROM imdb_profiles p JOIN id_links l ON p.imdb_id = l.imdb_id
    WHERE p.rating IS NOT NULL AND l.imdb_id IS NOT NULL
)
SELECT * FROM imdb_rows
