WITH RECURSIVE
    owned AS (
        SELECT DISTINCT product_id, product_parent FROM clean WHERE product_parent IS NOT NULL
    ),
    reach (product_parent, relative) AS (
        SELECT product_parent, product_parent FROM owned
        UNION
        SELECT far.product_parent, relative
        FROM reach JOIN owned AS near USING (product_parent) JOIN owned AS far USING (product_id)
        WHERE relative < far.product_parent
    ),
    members AS (SELECT product_parent, min(relative) AS family_id FROM reach GROUP BY ALL)
SELECT product_parent, family_id, family_parents, family_reviews, family_score
FROM members
JOIN (
    SELECT
        family_id,
        count(DISTINCT product_parent) AS family_parents,
        count(*) AS family_reviews,
        avg(own_score) AS family_score
    FROM scored JOIN members USING (product_parent)
    GROUP BY family_id
) USING (family_id)
