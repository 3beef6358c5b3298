-- The feed with nulls for its missing cells.
SELECT line_no, nullif(nullif(COLUMNS(* EXCLUDE line_no), ''), '\N') FROM catalog_feed
