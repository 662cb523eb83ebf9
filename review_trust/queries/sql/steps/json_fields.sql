-- The fields of the well-formed JSON objects, where they have the right type.
SELECT
    CASE json_type(line -> 'user_id') WHEN 'VARCHAR' THEN line ->> 'user_id' END AS customer_id,
    CASE json_type(line -> 'asin') WHEN 'VARCHAR' THEN line ->> 'asin' END AS product_id,
    CASE json_type(line -> 'parent_asin') WHEN 'VARCHAR' THEN line ->> 'parent_asin' END
        AS product_parent,
    CASE json_type(line -> 'title') WHEN 'VARCHAR' THEN line ->> 'title' END AS review_headline,
    CASE json_type(line -> 'text') WHEN 'VARCHAR' THEN line ->> 'text' END AS review_body,
    CASE WHEN json_type(line -> 'rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(line ->> 'rating' AS DOUBLE)
    END AS rating,
    CASE WHEN json_type(line -> 'helpful_vote') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(line ->> 'helpful_vote' AS BIGINT)
    END AS votes,
    CASE WHEN json_type(line -> 'timestamp') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(line ->> 'timestamp' AS BIGINT)
    END AS millis,
    CASE (line -> 'verified_purchase')::TEXT WHEN 'true' THEN 'Y' WHEN 'false' THEN 'N' END
        AS verified_purchase
FROM (SELECT try_cast(line_text AS JSON) AS line FROM json_reviews)
WHERE json_type(line) = 'OBJECT'
