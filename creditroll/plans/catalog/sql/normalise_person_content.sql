SELECT tconst, nconst, category AS profession, job AS person_job,
       string_split(characters[3:-3], '","') AS characters,
       coalesce(list_contains(string_split(known_for_titles, ','), tconst), false) AS is_known_for
FROM {{usable_rows}}
QUALIFY line_no = max(line_no) OVER (PARTITION BY tconst, nconst)
