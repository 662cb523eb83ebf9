SELECT
    array_to_string(categories[:depth], ' > ') AS category_path,
    depth::INT AS path_depth,
    count(*) AS review_count,
    avg(own_score) AS trust_score
FROM (
    SELECT own_score, categories, unnest(range(1, len(categories) + 1)) AS depth
    FROM json_scored JOIN newest_listings USING (product_parent)
)
WHERE list_count(categories[:depth]) = depth
GROUP BY ALL
