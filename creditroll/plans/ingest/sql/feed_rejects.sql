SELECT line_no,
       CASE WHEN tconst IS NULL THEN 'missing_tconst'
            WHEN tconst NOT LIKE 'tt%' THEN 'bad_tconst'
            WHEN title_type IS NULL THEN 'missing_title_type'
            WHEN primary_title IS NULL THEN 'missing_primary_title'
            WHEN title IS NULL THEN 'missing_title'
            WHEN nconst IS NULL THEN 'missing_nconst'
            WHEN primary_name IS NULL THEN 'missing_primary_name'
            WHEN category IS NULL THEN 'missing_category' END AS reason,
       tconst, nconst
FROM {{feed_cells}}
WHERE reason IS NOT NULL
