WITH routed(table_name, layer, time_column) AS (VALUES
    ('products', 'memory', NULL), ('customers', 'episode', 'created_at'),
    ('categories', 'episode', NULL), ('shop_orders', 'knowledge', NULL)),
plans AS (
    FROM (SELECT * EXCLUDE (layer, time_column) FROM ({{catalog_plans}}))
    JOIN routed USING (table_name))
SELECT id, table_name, source_layer, filename, collection, text, len(relations) AS edge_count
FROM ({{planned_items}})
