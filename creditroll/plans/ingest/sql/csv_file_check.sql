WITH lines AS {{csv_lines}},
expected AS (
    SELECT ['ordering_x', 'title', 'region', 'language', 'types', 'attributes', 'isOriginalTitle',
            'tconst', 'titleType', 'primaryTitle', 'originalTitle', 'runtimeMinutes', 'genres',
            'averageRating', 'numVotes', 'directors', 'writers', 'ordering_y', 'nconst', 'category',
            'job', 'characters', 'primaryName', 'birthYear', 'deathYear', 'primaryProfession',
            'knownForTitles'] AS names),
headers AS (
    SELECT file_name, line AS header,
           CASE WHEN is_well_formed AND fields = names THEN 'expected'
                WHEN is_well_formed AND list_sort(fields) = list_sort(names) THEN 'reordered'
                ELSE 'different' END AS header_status
    FROM (SELECT *, (SELECT names FROM expected) AS names FROM lines WHERE kind = 'header'))
SELECT file_name, header_status,
       count(*) FILTER (kind = 'record') AS records,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       count(*) FILTER (kind = 'record' AND line = header) AS repeated_headers
FROM lines JOIN headers USING (file_name)
GROUP BY ALL
