-- Categories and product tags as source rows.
SELECT 'categories' AS table_name, id AS row_id, 0 AS second_key, NULL::BIGINT AS row_time,
       ['id', 'name', 'parent_id'] AS names, [id::VARCHAR, name, parent_id::VARCHAR] AS raws
FROM categories
UNION ALL
SELECT 'product_tags', product_id, tag_id, NULL, ['product_id', 'tag_id'],
       [product_id, tag_id]::VARCHAR[]
FROM product_tags
