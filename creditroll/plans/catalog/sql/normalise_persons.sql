SELECT nconst, primary_name AS name, birth_year, death_year
FROM {{usable_rows}}
QUALIFY line_no = max(line_no) OVER (PARTITION BY nconst)
