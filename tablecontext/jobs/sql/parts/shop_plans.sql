-- The shop's keys and layers as the jobs without a catalog declare them.
SELECT *, 'PostgreSQL' AS source_system, if(len(primary_key) = 0, 'view', 'table') AS kind
FROM (VALUES
    ('customers', 'memory', NULL, ['id'], [{'names': ['referred_by'], 'target': 'customers'}]),
    ('categories', 'knowledge', NULL, ['id'], [{'names': ['parent_id'], 'target': 'categories'}]),
    ('products', 'knowledge', NULL, ['id'], [{'names': ['category_id'], 'target': 'categories'}]),
    ('product_tags', 'knowledge', NULL, ['product_id', 'tag_id'],
     [{'names': ['product_id'], 'target': 'products'}, {'names': ['tag_id'], 'target': 'tags'}]),
    ('shop_orders', 'episode', 'placed_at', ['id'],
     [{'names': ['customer_id'], 'target': 'customers'},
      {'names': ['gift_sku'], 'target': 'products'}]),
    ('order_items', 'knowledge', NULL, ['order_id', 'product_id'],
     [{'names': ['order_id'], 'target': 'shop_orders'},
      {'names': ['product_id'], 'target': 'products'}]),
    ('order_summary', 'knowledge', NULL, [], [])
) declared(table_name, layer, time_column, primary_key, links)
