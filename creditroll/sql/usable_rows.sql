-- The typed feed rows that the catalogue can take.
SELECT * FROM {{typed_feed}}
WHERE tconst LIKE 'tt%' AND title IS NOT NULL AND title_type IS NOT NULL
  AND primary_title IS NOT NULL AND nconst IS NOT NULL AND primary_name IS NOT NULL
  AND category IS NOT NULL
