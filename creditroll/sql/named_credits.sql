-- The credits whose person, content and role are all stored.
SELECT credit.*, person.nconst, person.name, role.name AS role, content.* EXCLUDE content_id
FROM stored_person_content credit
JOIN stored_persons person USING (person_id)
JOIN stored_contents content USING (content_id)
JOIN stored_professions role ON role.profession_id = credit.person_profession_id
