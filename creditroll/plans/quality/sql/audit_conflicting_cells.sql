WITH keyed AS (SELECT * FROM {{feed_cells}} WHERE tconst LIKE 'tt%'),
cells AS (
    SELECT 'title' AS entity, tconst AS natural_key, column_name, cell, line_no FROM keyed
    UNPIVOT (cell FOR column_name IN (title_type, primary_title, original_title, runtime_minutes,
                                      genres, avg_rating, num_votes))
    UNION ALL
    SELECT 'person', nconst, column_name, cell, line_no FROM keyed
    UNPIVOT (cell FOR column_name IN (primary_name, birth_year, death_year))
    WHERE nconst IS NOT NULL)
SELECT entity, natural_key, column_name,
       count(DISTINCT if(column_name IN ('runtime_minutes', 'avg_rating', 'num_votes', 'birth_year',
                                         'death_year'),
                         regexp_replace(cell, '\.0$', ''), cell)) AS distinct_values,
       arg_min(cell, line_no) AS first_cell, arg_max(cell, line_no) AS last_cell
FROM cells
GROUP BY ALL
HAVING distinct_values > 1
