SELECT nconst, character_name, count(*) AS contents, sum(num_votes)::BIGINT AS total_votes,
       first(tconst ORDER BY num_votes DESC, tconst) AS top_tconst
FROM (SELECT DISTINCT person_id, content_id, unnest(characters) AS character_name
      FROM stored_person_content)
JOIN stored_persons USING (person_id)
JOIN stored_contents USING (content_id)
WHERE character_name <> ''
GROUP BY nconst, character_name
HAVING count(*) >= 2
