WITH updates AS {{typed_updates}}
SELECT 'content' AS kind, tconst AS natural_key, content_id AS stored_id
FROM stored_contents WHERE tconst IN (SELECT tconst FROM updates)
UNION ALL
SELECT 'person', nconst, person_id FROM stored_persons WHERE nconst IN (SELECT nconst FROM updates)
