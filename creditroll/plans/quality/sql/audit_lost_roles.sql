SELECT tconst, nconst, profession AS kept_role, list_sort(list(DISTINCT category)) AS lost_roles
FROM {{usable_rows}} JOIN {{normalise_person_content}} USING (tconst, nconst)
WHERE category <> profession
GROUP BY ALL
