SELECT imdb_id, movie_id FROM id_links WHERE imdb_id IS NOT NULL
