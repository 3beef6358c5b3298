WITH persons AS (
    SELECT nconst, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS name_key, birth_year,
           (SELECT count(*) FROM stored_person_content
            WHERE person_id = person.person_id) AS credits
    FROM stored_persons person)
SELECT nconst, name_key, birth_year,
       count(*) OVER (PARTITION BY name_key, birth_year) AS group_size, credits,
       first(nconst) OVER (PARTITION BY name_key, birth_year ORDER BY credits DESC, nconst)
           AS keep_nconst
FROM persons
WHERE name_key <> '' AND birth_year IS NOT NULL
QUALIFY group_size >= 2
