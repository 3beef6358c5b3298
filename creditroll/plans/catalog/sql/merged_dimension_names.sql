-- The stored genres and professions and the feed's unknown ones, without their surrogate ids.
WITH names (dimension, name, is_new) AS (
    SELECT 'genre', name, false FROM stored_genres
    UNION ALL SELECT 'genre', genre, true FROM {{normalise_content_genre}}
    UNION ALL SELECT 'profession', name, false FROM stored_professions
    UNION ALL SELECT 'profession', profession, true FROM {{normalise_person_profession}}
    UNION ALL SELECT 'profession', category, true FROM {{usable_rows}})
SELECT dimension, name, bool_and(is_new) AS is_new FROM names GROUP BY dimension, name
