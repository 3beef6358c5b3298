WITH feed AS {{feed_cells}},
listed (column_name, missing_key, owner, line_no, kind) AS (
    SELECT 'directors', unnest(string_split(directors, ',')), tconst, line_no, 'person' FROM feed
    UNION ALL
    SELECT 'writers', unnest(string_split(writers, ',')), tconst, line_no, 'person' FROM feed
    UNION ALL
    SELECT 'known_for_titles', unnest(string_split(known_for_titles, ',')), nconst, line_no, 'title'
    FROM feed),
known (kind, missing_key) AS (
    SELECT 'person', nconst FROM feed UNION SELECT 'person', nconst FROM stored_persons
    UNION SELECT 'title', tconst FROM feed UNION SELECT 'title', tconst FROM stored_contents)
SELECT column_name, missing_key, count(DISTINCT owner) AS referrers, min(line_no) AS first_line_no
FROM listed ANTI JOIN known USING (kind, missing_key)
WHERE missing_key <> ''
GROUP BY ALL
