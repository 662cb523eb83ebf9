-- Per product, how many values each label has and which is the commonest.
SELECT
    product_id,
    count(DISTINCT product_parent) AS parent_count,
    count(DISTINCT product_title) AS title_count,
    count(DISTINCT category) AS category_count,
    first(product_parent ORDER BY parent_uses DESC, product_parent) AS main_parent,
    first(product_title ORDER BY title_uses DESC, product_title) AS main_title,
    first(category ORDER BY category_uses DESC, category) AS main_category
FROM (
    SELECT
        *,
        count(product_parent) OVER (PARTITION BY product_id, product_parent) AS parent_uses,
        count(product_title) OVER (PARTITION BY product_id, product_title) AS title_uses,
        count(category) OVER (PARTITION BY product_id, category) AS category_uses
    FROM (SELECT *, nullif(product_category, 'unknown') AS category FROM clean)
)
GROUP BY product_id
