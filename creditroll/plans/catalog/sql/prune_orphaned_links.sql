WITH stored (table_name, is_kept) AS (
    SELECT 'contents', true FROM stored_contents
    UNION ALL SELECT 'genres', true FROM stored_genres
    UNION ALL SELECT 'persons', true FROM stored_persons
    UNION ALL SELECT 'professions', true FROM stored_professions
    UNION ALL
    SELECT 'titles', content_id IN (SELECT content_id FROM stored_contents) FROM stored_titles
    UNION ALL
    SELECT 'content_genre', content_id IN (SELECT content_id FROM stored_contents)
                            AND genre_id IN (SELECT genre_id FROM stored_genres)
    FROM stored_content_genre
    UNION ALL
    SELECT 'person_profession', person_id IN (SELECT person_id FROM stored_persons)
                                AND profession_id IN (SELECT profession_id FROM stored_professions)
    FROM stored_person_profession
    UNION ALL
    SELECT 'person_content',
           person_id IN (SELECT person_id FROM stored_persons)
           AND content_id IN (SELECT content_id FROM stored_contents)
           AND person_profession_id IN (SELECT profession_id FROM stored_professions)
    FROM stored_person_content)
SELECT table_name, count(is_kept) AS rows_before, count(*) FILTER (is_kept) AS rows_after
FROM (SELECT unnest(['contents', 'genres', 'content_genre', 'titles', 'professions', 'persons',
                     'person_profession', 'person_content']) AS table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
