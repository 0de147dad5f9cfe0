-- Order items as source rows.
SELECT 'order_items' AS table_name, order_id AS row_id, product_id AS second_key,
       NULL::BIGINT AS row_time, ['order_id', 'product_id', 'quantity', 'unit_cents'] AS names,
       [order_id, product_id, quantity, unit_cents]::VARCHAR[] AS raws
FROM order_items
