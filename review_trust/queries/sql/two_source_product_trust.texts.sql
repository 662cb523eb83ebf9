SELECT review_body FROM clean UNION ALL SELECT review_body FROM json_review_ingest
