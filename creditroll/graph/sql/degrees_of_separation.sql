WITH RECURSIVE
neighbours AS (
    SELECT DISTINCT a.person_id, b.person_id AS other
    FROM stored_person_content a JOIN stored_person_content b USING (content_id)),
reached (person_id, degree, via_person_id) USING KEY (person_id) AS (
    (SELECT person_id, 0, NULL::BIGINT FROM stored_person_content
     GROUP BY person_id ORDER BY count(*) DESC, person_id LIMIT 1)
    UNION ALL
    SELECT other, min(degree) + 1, min(person_id) FROM reached JOIN neighbours USING (person_id)
    WHERE other NOT IN (SELECT person_id FROM recurring.reached)
    GROUP BY other)
SELECT * FROM (SELECT DISTINCT person_id FROM stored_person_content)
LEFT JOIN reached USING (person_id)
