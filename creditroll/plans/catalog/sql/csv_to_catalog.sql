WITH usable AS (
    SELECT * FROM {{csv_scan_by_header}}
    WHERE tconst LIKE 'tt%' AND title IS NOT NULL AND title_type IS NOT NULL
      AND primary_title IS NOT NULL AND nconst IS NOT NULL AND primary_name IS NOT NULL
      AND category IS NOT NULL),
genres AS (SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS name FROM usable),
declared AS (
    SELECT DISTINCT nconst, unnest(string_split(primary_professions, ',')) AS name FROM usable)
SELECT 'contents' AS table_name, count(DISTINCT tconst) AS row_count FROM usable
UNION ALL SELECT 'persons', count(DISTINCT nconst) FROM usable
UNION ALL SELECT 'person_content', count(DISTINCT [tconst, nconst]) FROM usable
UNION ALL SELECT 'titles', count(DISTINCT [tconst, title, coalesce(types, 'None'),
                                           coalesce(region, 'None'), coalesce(language, 'None')])
          FROM usable
UNION ALL SELECT 'genres', count(DISTINCT name) FROM genres
UNION ALL SELECT 'content_genre', count(*) FROM genres
UNION ALL SELECT 'professions', count(*)
          FROM (SELECT name FROM declared UNION SELECT category FROM usable)
UNION ALL SELECT 'person_profession', count(*) FROM declared
UNION ALL SELECT 'rejects', count(*) - (SELECT count(*) FROM usable)
          FROM {{csv_lines}} WHERE kind IN ('record', 'malformed')
