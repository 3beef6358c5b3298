WITH observed AS (
    SELECT tconst, changed_at, avg_rating FROM {{typed_updates}}
    WHERE tconst LIKE 'tt%' AND changed_at IS NOT NULL AND avg_rating IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY tconst, changed_at)),
starts AS (
    SELECT * FROM observed
    QUALIFY avg_rating IS DISTINCT FROM
            lag(avg_rating) OVER (PARTITION BY tconst ORDER BY changed_at))
SELECT tconst, (row_number() OVER timeline)::INTEGER AS version, avg_rating AS average_rating,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY tconst ORDER BY changed_at)
