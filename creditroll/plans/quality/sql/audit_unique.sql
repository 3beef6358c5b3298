WITH usable AS (
    SELECT * EXCLUDE line_no FROM {{feed_cells}} SEMI JOIN {{usable_rows}} USING (line_no)),
copies (key_name, n) AS (
    SELECT 'contents', count(*) FROM usable GROUP BY tconst
    UNION ALL SELECT 'persons', count(*) FROM usable GROUP BY nconst
    UNION ALL SELECT 'person_content', count(*) FROM usable GROUP BY tconst, nconst
    UNION ALL SELECT 'titles', count(*) FROM usable
              GROUP BY tconst, title, coalesce(types, 'None'), coalesce(region, 'None'),
                       coalesce(language, 'None')
    UNION ALL SELECT 'whole_row', n FROM (SELECT *, count(*) AS n FROM usable GROUP BY ALL)
    UNION ALL SELECT unnest(['contents', 'persons', 'person_content', 'titles', 'whole_row']), NULL)
SELECT key_name, count(n) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows, coalesce(max(n), 0) AS max_rows
FROM copies GROUP BY key_name
