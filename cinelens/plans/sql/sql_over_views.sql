SELECT user_id, movie_id, rating FROM rating_log
