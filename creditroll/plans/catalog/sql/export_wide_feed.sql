WITH genres AS (
    SELECT content_id, string_agg(genre, ',' ORDER BY genre) AS genres
    FROM {{contents_by_genre}} GROUP BY content_id),
glued AS (
    SELECT title_id, num_votes, title.name AS title, region, tconst, primary_title, genres, nconst,
           role AS category, credit.name AS primary_name
    FROM {{named_credits}} credit
    JOIN stored_titles title USING (content_id)
    LEFT JOIN genres USING (content_id))
SELECT title_id, title, region, tconst, primary_title, genres, num_votes, nconst, category,
       primary_name
FROM (SELECT title_id, num_votes, nullif(nullif(COLUMNS(* EXCLUDE (title_id, num_votes)), ''), '\N')
      FROM glued)
