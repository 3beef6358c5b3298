SELECT column_name,
       count(line_no) FILTER (cell IS NULL) AS null_cells,
       count(line_no) FILTER (cell = '') AS empty_cells,
       count(line_no) FILTER (cell = '\N') AS token_cells,
       min(line_no) FILTER (cell IS NULL OR cell IN ('', '\N')) AS first_line_no
FROM unnest(['ordering_x', 'title', 'is_original_title', 'tconst', 'title_type', 'primary_title',
             'original_title', 'runtime_minutes', 'avg_rating', 'num_votes', 'ordering_y', 'nconst',
             'category', 'primary_name', 'birth_year', 'primary_professions', 'known_for_titles'])
    AS required (column_name)
LEFT JOIN (FROM catalog_feed
           UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no))))
    USING (column_name)
GROUP BY column_name
