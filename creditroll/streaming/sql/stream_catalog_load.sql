SELECT tconst, nconst, batch_no, category AS profession, job AS person_job,
       coalesce(list_contains(string_split(known_for_titles, ','), tconst), false) AS is_known_for
FROM {{typed_updates}}
ANTI JOIN (SELECT tconst, nconst FROM stored_person_content
           JOIN stored_persons USING (person_id) JOIN stored_contents USING (content_id))
    USING (tconst, nconst)
WHERE tconst LIKE 'tt%' AND title IS NOT NULL AND title_type IS NOT NULL
  AND primary_title IS NOT NULL AND nconst IS NOT NULL AND primary_name IS NOT NULL
  AND category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst, nconst ORDER BY batch_no, update_id DESC) = 1
