SELECT *, parent_asin AS product_parent
FROM product_listings
QUALIFY listing_id = max(listing_id) OVER (PARTITION BY parent_asin)
