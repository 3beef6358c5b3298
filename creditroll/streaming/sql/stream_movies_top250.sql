WITH newest AS (
    SELECT tconst, title_type AS type, primary_title, avg_rating AS average_rating, num_votes
    FROM {{typed_updates}}
    WHERE tconst LIKE 'tt%' AND changed_at IS NOT NULL AND title_type IS NOT NULL
      AND primary_title IS NOT NULL AND avg_rating IS NOT NULL AND num_votes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, update_id DESC) = 1),
titles AS (
    SELECT * FROM newest
    UNION ALL
    SELECT tconst, type, primary_title, average_rating, num_votes
    FROM stored_contents ANTI JOIN newest USING (tconst))
SELECT (row_number() OVER (ORDER BY average_rating DESC NULLS FIRST, tconst))::INTEGER AS rank,
       tconst, primary_title, average_rating, num_votes
FROM titles
WHERE type = 'movie' AND num_votes > 50000
QUALIFY rank <= 250
