WITH mentions AS (
    SELECT file_name, line_id, cells[8] AS tconst, unnest(string_split(cells[13], ',')) AS genre,
           try_cast(regexp_extract(cells[15], '^([0-9]{1,9})(\.0)?$', 1) AS BIGINT) AS num_votes
    FROM {{csv_records}})
SELECT genre, sum(num_votes)::BIGINT AS num_votes
FROM (SELECT * FROM mentions
      QUALIFY row_number() OVER (PARTITION BY genre, tconst ORDER BY file_name, line_id) = 1)
GROUP BY genre
