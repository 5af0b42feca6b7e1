SELECT DISTINCT movie_id, tag_id, relevance FROM genome_scores
