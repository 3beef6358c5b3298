WITH credits AS (
    SELECT person_id, content_id, count(*) OVER (PARTITION BY content_id) AS crew
    FROM stored_person_content),
pairs AS (
    SELECT a.content_id, b.content_id AS similar_id, count(*) AS shared_persons,
           count(*) / (a.crew + b.crew - count(*)) AS jaccard
    FROM credits a JOIN credits b ON a.person_id = b.person_id AND a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.crew, b.crew)
SELECT content_id,
       (row_number() OVER (PARTITION BY content_id
                           ORDER BY jaccard DESC, similar_id))::INTEGER AS rank,
       similar_id, shared_persons, jaccard
FROM pairs
WHERE shared_persons >= 2 AND jaccard >= 0.5
QUALIFY rank <= 5
