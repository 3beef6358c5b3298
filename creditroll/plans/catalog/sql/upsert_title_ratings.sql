WITH newest AS (
    SELECT * FROM {{typed_updates}}
    WHERE tconst LIKE 'tt%' AND changed_at IS NOT NULL AND avg_rating IS NOT NULL
      AND num_votes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT tconst, coalesce(avg_rating, content.average_rating) AS average_rating,
       coalesce(newest.num_votes, content.num_votes) AS num_votes, changed_at,
       CASE WHEN content_id IS NULL THEN 'inserted'
            WHEN update_id IS NULL THEN 'unchanged'
            WHEN avg_rating = content.average_rating AND newest.num_votes = content.num_votes
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM stored_contents content FULL JOIN newest USING (tconst)
