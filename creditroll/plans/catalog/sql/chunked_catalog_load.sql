WITH chunks AS (
    SELECT line_no, ((row_number() OVER (ORDER BY line_no) - 1) // 100000 + 1)::INTEGER AS chunk_no
    FROM catalog_feed)
SELECT nconst, chunk_no, primary_name AS name, birth_year, death_year
FROM {{usable_rows}} JOIN chunks USING (line_no)
QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY chunk_no, line_no DESC) = 1
