WITH titles AS (
    SELECT coalesce(region, 'None') AS region, content_id, name <> primary_title AS is_renamed
    FROM stored_titles JOIN stored_contents USING (content_id)),
markets AS (
    SELECT region, count(*) AS titles, count(DISTINCT content_id) AS contents,
           count(DISTINCT content_id) FILTER (is_renamed) AS renamed_contents
    FROM titles GROUP BY region)
SELECT *, contents / (SELECT count(*) FROM stored_contents) AS coverage,
       (SELECT tconst FROM stored_contents
        WHERE content_id NOT IN (SELECT content_id FROM titles WHERE region = markets.region)
        ORDER BY num_votes DESC, tconst LIMIT 1) AS top_missing_tconst
FROM markets
