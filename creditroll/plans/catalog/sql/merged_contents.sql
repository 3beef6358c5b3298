-- The stored contents and the feed's unknown ones, without their surrogate ids.
SELECT * EXCLUDE content_id, false AS inserted FROM stored_contents
UNION ALL
SELECT *, true FROM {{normalise_contents}} ANTI JOIN stored_contents USING (tconst)
