WITH compared AS (
    SELECT tconst, s.type IS NOT NULL AS is_stored, f.type IS NOT NULL AS is_offered,
           list_filter([
               if(s.type IS DISTINCT FROM f.type, 'type', NULL),
               if(s.primary_title IS DISTINCT FROM f.primary_title, 'primary_title', NULL),
               if(s.original_title IS DISTINCT FROM f.original_title, 'original_title', NULL),
               if(s.runtime_minutes IS DISTINCT FROM f.runtime_minutes, 'runtime_minutes', NULL),
               if(s.average_rating IS DISTINCT FROM f.average_rating, 'average_rating', NULL),
               if(s.num_votes IS DISTINCT FROM f.num_votes, 'num_votes', NULL)
           ], lambda name: name IS NOT NULL AND s.type IS NOT NULL AND f.type IS NOT NULL)
               AS changed_columns
    FROM stored_contents s FULL JOIN {{normalise_contents}} f USING (tconst))
SELECT tconst,
       CASE WHEN NOT is_stored THEN 'feed_only'
            WHEN NOT is_offered THEN 'stored_only'
            WHEN len(changed_columns) > 0 THEN 'changed'
            ELSE 'same' END AS status,
       changed_columns
FROM compared
