SELECT review_body FROM json_review_ingest
