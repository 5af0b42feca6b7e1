SELECT CAST(2147483647 AS BIGINT) AS user_id, movie_id FROM movie_catalog
