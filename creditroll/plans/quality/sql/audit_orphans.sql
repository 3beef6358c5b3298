WITH uses (table_name, column_name, missing_id, target) AS (
    SELECT 'titles', 'content_id', content_id, 'contents' FROM stored_titles
    UNION ALL SELECT 'content_genre', 'content_id', content_id, 'contents' FROM stored_content_genre
    UNION ALL SELECT 'content_genre', 'genre_id', genre_id, 'genres' FROM stored_content_genre
    UNION ALL SELECT 'person_profession', 'person_id', person_id, 'persons'
              FROM stored_person_profession
    UNION ALL SELECT 'person_profession', 'profession_id', profession_id, 'professions'
              FROM stored_person_profession
    UNION ALL SELECT 'person_content', 'content_id', content_id, 'contents'
              FROM stored_person_content
    UNION ALL SELECT 'person_content', 'person_id', person_id, 'persons' FROM stored_person_content
    UNION ALL SELECT 'person_content', 'person_profession_id', person_profession_id, 'professions'
              FROM stored_person_content),
ids (target, missing_id) AS (
    SELECT 'contents', content_id FROM stored_contents
    UNION ALL SELECT 'persons', person_id FROM stored_persons
    UNION ALL SELECT 'genres', genre_id FROM stored_genres
    UNION ALL SELECT 'professions', profession_id FROM stored_professions)
SELECT table_name, column_name, missing_id, count(*) AS orphan_rows
FROM uses ANTI JOIN ids USING (target, missing_id)
GROUP BY ALL
