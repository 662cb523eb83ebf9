SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY n DESC, doc_id NULLS LAST) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept,
       sha256(bare) AS text_sha256
FROM (
    SELECT doc_id,
           length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
