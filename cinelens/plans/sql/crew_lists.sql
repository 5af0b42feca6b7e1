SELECT tconst, CASE WHEN regexp_matches(regexp_replace(tconst, '^\s+|\s+$', '', 'g'), '^[tT]{2}[0-9]{1,18}$') THEN CAST(substr(regexp_replace(tconst, '^\s+|\s+$', '', 'g'), 3) AS BIGINT) END AS imdb_id,
       CASE WHEN regexp_replace(coalesce(directors, chr(92) || 'N'), '^\s+|\s+$', '', 'g') = chr(92) || 'N' THEN []::VARCHAR[] ELSE list_sort(list_distinct(list_filter(list_transform(string_split(directors, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> chr(92) || 'N'))) END AS directors,
       CASE WHEN regexp_replace(coalesce(writers, chr(92) || 'N'), '^\s+|\s+$', '', 'g') = chr(92) || 'N' THEN []::VARCHAR[] ELSE list_sort(list_distinct(list_filter(list_transform(string_split(writers, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '' AND x <> chr(92) || 'N'))) END AS writers
FROM crew_credits
