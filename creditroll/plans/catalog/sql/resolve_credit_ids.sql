SELECT update_id, content_id, person_id, profession_id,
       CASE WHEN person_id IS NULL THEN 'unknown_person'
            WHEN content_id IS NULL THEN 'unknown_content'
            WHEN profession_id IS NULL THEN 'unknown_profession'
            ELSE 'resolved' END AS status
FROM {{typed_updates}}
LEFT JOIN stored_contents USING (tconst)
LEFT JOIN stored_persons USING (nconst)
LEFT JOIN stored_professions role ON role.name = category
