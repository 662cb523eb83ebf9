SELECT * FROM product_labels WHERE parent_count > 1 OR title_count > 1 OR category_count > 1
