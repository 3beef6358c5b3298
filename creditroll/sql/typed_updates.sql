-- Each update once, with nulls for missing cells and with its rating and votes converted.
SELECT DISTINCT update_id, batch_no, received_at, changed_at,
       nullif(nullif(COLUMNS(* EXCLUDE (update_id, batch_no, received_at, changed_at, num_votes,
                                        avg_rating)), ''), '\N'),
       try_cast(regexp_extract(num_votes, '^([0-9]{1,9})(\.0)?$', 1) AS BIGINT) AS num_votes,
       try_cast(regexp_extract(avg_rating, '^[0-9]{1,9}(\.[0-9]+)?$') AS DOUBLE) AS avg_rating
FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                        make_timestamp(epoch_us(changed_at)) AS changed_at)
      FROM feed_updates)
