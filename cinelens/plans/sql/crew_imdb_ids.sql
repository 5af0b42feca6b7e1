SELECT tconst, CASE WHEN regexp_matches(regexp_replace(tconst, '^\s+|\s+$', '', 'g'), '^[tT]{2}[0-9]{1,18}$') THEN CAST(substr(regexp_replace(tconst, '^\s+|\s+$', '', 'g'), 3) AS BIGINT) END AS imdb_id FROM crew_credits
