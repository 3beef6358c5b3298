SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM {{usable_rows}}
