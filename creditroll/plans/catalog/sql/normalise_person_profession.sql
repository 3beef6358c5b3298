SELECT DISTINCT nconst, unnest(string_split(primary_professions, ',')) AS profession
FROM {{usable_rows}}
