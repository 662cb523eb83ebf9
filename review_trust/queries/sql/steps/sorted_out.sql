-- Every raw row with the reason why cleaning drops it, if it does.
SELECT
    *,
    CASE
        WHEN product_id IS NULL THEN 'no_product'
        WHEN marketplace IS DISTINCT FROM 'US' THEN 'not_us'
        WHEN written_on IS NULL THEN 'bad_date'
        WHEN numbers[1] IS NULL THEN 'bad_rating'
    END AS reason
FROM typed
