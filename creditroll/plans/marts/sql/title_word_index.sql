WITH names AS (
    SELECT content_id, primary_title AS name, true AS is_primary FROM stored_contents
    UNION ALL SELECT content_id, name, false FROM stored_titles),
words AS (SELECT *, lower(unnest(regexp_extract_all(name, '[\p{L}\p{N}]+'))) AS word FROM names)
SELECT word, count(DISTINCT content_id) AS contents,
       count(DISTINCT content_id) FILTER (is_primary) AS primary_contents,
       first(tconst ORDER BY num_votes DESC, tconst) AS top_tconst
FROM words JOIN stored_contents USING (content_id)
GROUP BY word
