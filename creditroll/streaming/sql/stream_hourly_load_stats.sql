SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS updates,
       count(*) FILTER (tconst IS NULL OR tconst NOT LIKE 'tt%') AS bad_keys,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_updates,
       max(received_at) AS last_received_at
FROM {{typed_updates}}
WHERE changed_at IS NOT NULL
GROUP BY hour_start
