SELECT declared.name AS profession, role AS role_name, count(DISTINCT person_id) AS persons,
       count(content_id) AS credits
FROM stored_persons
LEFT JOIN (SELECT DISTINCT * FROM stored_person_profession
           JOIN stored_professions USING (profession_id)) declared USING (person_id)
LEFT JOIN {{named_credits}} USING (person_id)
GROUP BY ALL
