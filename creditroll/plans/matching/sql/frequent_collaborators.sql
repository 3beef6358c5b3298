WITH credits AS (
    SELECT person_id, content_id, count(*) OVER (PARTITION BY person_id) AS career
    FROM stored_person_content)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_contents,
       count(*) / (a.career + b.career - count(*)) AS jaccard
FROM credits a JOIN credits b ON a.content_id = b.content_id AND a.person_id < b.person_id
GROUP BY a.person_id, b.person_id, a.career, b.career
HAVING count(*) >= 3
