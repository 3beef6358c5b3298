WITH usable AS {{usable_rows}},
crews AS (
    SELECT tconst, unnest(string_split(directors, ',')) AS nconst, 'director' AS crew_role
    FROM usable
    UNION SELECT tconst, unnest(string_split(writers, ',')), 'writer' FROM usable)
SELECT tconst, nconst, crew_role, coalesce(stored.name, delivered.name) AS name,
       credit.profession AS credited_role
FROM crews
LEFT JOIN stored_persons stored USING (nconst)
LEFT JOIN {{normalise_persons}} delivered USING (nconst)
LEFT JOIN {{normalise_person_content}} credit USING (tconst, nconst)
WHERE nconst <> ''
