SELECT tconst, batch_no, update_id, delivered.num_votes, content.num_votes AS stored_votes
FROM {{typed_updates}} delivered LEFT JOIN stored_contents content USING (tconst)
WHERE tconst LIKE 'tt%' AND title_type = 'movie' AND delivered.num_votes > 50000
  AND NOT coalesce(content.type = 'movie' AND content.num_votes > 50000, false)
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY batch_no, update_id) = 1
