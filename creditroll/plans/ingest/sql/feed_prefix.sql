SELECT * FROM catalog_feed ORDER BY line_no LIMIT 100000
